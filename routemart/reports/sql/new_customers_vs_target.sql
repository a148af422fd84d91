WITH credited AS (
    SELECT year, month, routeid AS route_code, count(*) AS customers
    FROM (SELECT customer_code, min(create_date) AS d_date FROM dim_customer GROUP BY ALL)
    JOIN dim_date USING (d_date)
    JOIN customer_point_in_time USING (customer_code, eomonth)
    WHERE isactive = '1' GROUP BY ALL
), targets AS (
    SELECT year, month, route_id AS route_code,
        max(try_cast(target_new_customer AS INT)) FILTER (regexp_full_match(target_new_customer, '[0-9]{1,9}')) AS target
    FROM org_chart_daily JOIN dim_date USING (d_date) WHERE d_date = eomonth GROUP BY ALL
)
SELECT year, month, route_code, target, coalesce(customers, 0) AS new_customers, (new_customers >= target)::INT AS is_met
FROM credited FULL JOIN targets USING (year, month, route_code) WHERE route_code IS NOT NULL
