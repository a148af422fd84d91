SELECT * EXCLUDE (province, routeid) FROM (
    SELECT DISTINCT sid AS vendor_code_sid, userid AS vendor_code, username AS vendor_name, street,
        suburb, city, region AS region_code, country, keyaccount AS key_account,
        housenumber AS house_number, category, longitude, latitude, isactive, create_date,
        change_date, __active AS __is_active, __start_date, __end_date, province, routeid
    FROM home_records WHERE is_vendor = '1')
