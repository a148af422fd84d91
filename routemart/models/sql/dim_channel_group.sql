SELECT group_code AS channel_group_code, group_name AS channel_group_name
FROM code_lists WHERE list_name = 'channel' GROUP BY ALL
