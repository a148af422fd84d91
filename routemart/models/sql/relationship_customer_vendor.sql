SELECT DISTINCT
    userid || '|' || vendor_code || strftime(since, '|%Y%m%d') || strftime(until, '|%Y%m%d') AS rel_customer_vendor_code,
    sid AS customer_code_sid, vendor_code_sid, since AS __start_date, until AS __end_date,
    (until >= DATE '2021-04-01')::INT AS __is_active
FROM (
    SELECT userid, sid, vendor_code, vendor_code_sid,
        greatest(c.__start_date, p.__start_date) AS since, least(c.__end_date, p.__end_date) AS until
    FROM home_records c
    JOIN dim_vendor p ON p.vendor_code = c.vendorid
    WHERE c.is_customer = '1' AND c.isactive = '1'
        AND (c.__start_date BETWEEN p.__start_date AND p.__end_date
            OR p.__start_date BETWEEN c.__start_date AND c.__end_date))
