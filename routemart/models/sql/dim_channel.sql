SELECT code AS channel_code, code_name AS channel_name, group_code AS channel_group_code
FROM code_lists WHERE list_name = 'channel' GROUP BY ALL
