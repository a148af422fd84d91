SELECT DISTINCT * RENAME (
    sub_channel_description AS sub_channel_name,
    trade_channel_description AS trade_channel_name,
    channel AS channel_code)
FROM channel_code_mapping
