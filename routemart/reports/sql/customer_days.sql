-- The version of each customer that applies on every calendar day and on the run date.
SELECT DISTINCT ON (d_date, userid) d_date, userid AS customer_code, region, subchannel, ranking, routeid,
    vendorid, isactive, __start_date AS version_start
FROM home_records
JOIN (SELECT d_date FROM dim_date UNION SELECT DATE '2021-04-01') ON d_date BETWEEN __start_date AND __end_date
WHERE is_customer = '1'
ORDER BY __start_date DESC, __end_date DESC, region DESC NULLS LAST, subchannel DESC NULLS LAST,
    ranking DESC NULLS LAST, routeid DESC NULLS LAST, vendorid DESC NULLS LAST, isactive DESC NULLS LAST
