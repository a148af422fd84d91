SELECT __export_date AS export_date, routeid, outcome, count(*) AS plans
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM home_records c WHERE is_customer = '1' AND userid = '00' || customerid
            AND __export_date BETWEEN __start_date AND __end_date) THEN 'unknown_customer'
        WHEN NOT EXISTS (SELECT 1 FROM home_records c WHERE is_customer = '1' AND userid = '00' || customerid
            AND __export_date BETWEEN __start_date AND __end_date AND c.routeid = p.routeid) THEN 'wrong_route'
        WHEN NOT list_has_any(['1'], [visitmonday, visittuesday, visitwednesday, visitthursday, visitfriday,
            visitsaturday, visitsunday]) THEN 'no_weekday'
        WHEN coalesce(active, '') <> '1' THEN 'plan_inactive'
        WHEN NOT EXISTS (
            SELECT 1 FROM relationship b JOIN dim_customer USING (customer_code_sid) JOIN dim_route USING (route_code_sid)
            WHERE customer_code = '00' || customerid AND route_code = routeid
                AND __export_date BETWEEN b.__start_date AND b.__end_date) THEN 'no_relationship'
        WHEN NOT EXISTS (SELECT 1 FROM dim_route WHERE route_code = routeid AND is_active = 'Yes'
            AND __export_date BETWEEN __start_date AND __end_date) THEN 'route_unused'
        ELSE 'usable' END AS outcome
    FROM (SELECT DISTINCT * FROM visit_plan_append) p)
GROUP BY ALL
