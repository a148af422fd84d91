SELECT DISTINCT year, month, week, eoweek, is_last_week, d.d_date, sol_date, c.region_code, ranking_code,
    channel_code, customer_code, vendor_code, route_code, 1 AS is_service
FROM fact_visit_plan p
JOIN relationship USING (rel_code)
JOIN dim_customer c USING (customer_code_sid)
JOIN dim_vendor USING (vendor_code_sid)
JOIN dim_route r USING (route_code_sid)
JOIN dim_subchannel USING (sub_channel_code)
JOIN dim_date_sol d ON d.sol_date = p.d_date
WHERE p.active = '1' AND c.isactive = '1' AND r.is_active = 'Yes'
    AND ranking_code IN (SELECT ranking_code FROM dim_ranking)
    AND channel_code IN (SELECT channel_code FROM dim_channel)
