SELECT *, active / served AS active_rate, achieving / served AS achieving_rate,
    rank() OVER (PARTITION BY year, month, region_code ORDER BY active / served DESC)::INT AS region_rank
FROM (
    SELECT s.year, s.month, s.region_code, s.route_code, count(DISTINCT customer_code) AS served,
        count(DISTINCT customer_code) FILTER (is_active = 1) AS active,
        count(DISTINCT customer_code) FILTER (is_pass_ranking = 1) AS achieving
    FROM daily_service_customer s
    LEFT JOIN daily_active_customer USING (d_date, customer_code)
    LEFT JOIN daily_achieve_ranking USING (d_date, customer_code)
    WHERE d_date IN (SELECT eomonth FROM dim_date) GROUP BY ALL)
