-- Each rep's distinct states per day.
SELECT DISTINCT sales_rep_code AS sr_code, d_date, sales_rep_name AS sr_name, email AS email_sr,
    tsm_code_sid, route_code_sid
FROM org_chart_daily o
LEFT JOIN dim_tsm t ON t.tsm_code = o.tsm_code AND d_date BETWEEN t.__start_date AND t.__end_date
LEFT JOIN dim_route r ON r.route_code = o.route_id_pace AND d_date BETWEEN r.__start_date AND r.__end_date
WHERE sales_rep_code IS NOT NULL
