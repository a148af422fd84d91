SELECT DISTINCT concat_ws('|', userid, vendor_code, route_code, since, until) AS rel_code,
    sid AS customer_code_sid, vendor_code_sid, route_code_sid, since AS __start_date, until AS __end_date,
    (until >= DATE '2021-04-01')::INT AS __is_active
FROM (
    SELECT userid, sid, vendor_code, vendor_code_sid, route_code, route_code_sid,
        greatest(c.__start_date, v.__start_date) AS supplied_since,
        least(c.__end_date, v.__end_date) AS supplied_until,
        greatest(supplied_since, r.__start_date) AS since, least(supplied_until, r.__end_date) AS until
    FROM home_records c
    JOIN dim_vendor v ON v.vendor_code = c.vendorid
    JOIN dim_route r ON r.route_code = c.routeid
    WHERE c.is_customer = '1' AND c.isactive = '1'
        AND (c.__start_date BETWEEN v.__start_date AND v.__end_date
            OR v.__start_date BETWEEN c.__start_date AND c.__end_date)
        AND (supplied_since BETWEEN r.__start_date AND r.__end_date
            OR r.__start_date BETWEEN supplied_since AND supplied_until))
