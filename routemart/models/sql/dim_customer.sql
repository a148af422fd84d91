SELECT * EXCLUDE (routeid) FROM (
    SELECT DISTINCT sid AS customer_code_sid, userid AS customer_code, username AS customer_name,
        subchannel AS sub_channel_code, ranking AS ranking_code, region AS region_code, country,
        street, suburb, city, housenumber AS house_number, longitude, latitude, isactive,
        create_date, change_date, __active AS __is_active, __start_date, __end_date, routeid
    FROM home_records WHERE is_customer = '1')
