SELECT year, month, basis, sum(is_service_customer)::BIGINT AS served, sum(is_active_customer)::BIGINT AS active,
    sum(is_achieve_ranking_customer)::BIGINT AS achieving, sum(mtd_qty)::BIGINT AS quantity,
    sum(mtd_nsr)::DECIMAL(28, 2) AS nsr
FROM (
    SELECT *, 'published' AS basis FROM daily_customer_performance WHERE customer_code IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'counted_once' AS basis FROM customer_performance_count_once)
JOIN dim_date USING (d_date)
WHERE d_date = eomonth GROUP BY ALL
