WITH served AS (
    SELECT DISTINCT d_date, customer_code, 1 AS is_served FROM daily_service_customer
), active AS (
    SELECT DISTINCT d_date, customer_code, 1 AS is_active
    FROM served_sales_to_date
    JOIN dim_qty_condition ON d_date BETWEEN start_date AND end_date AND quantity >= qty_condition
), ranked AS (
    SELECT DISTINCT d_date, customer_code, 1 AS is_ranked
    FROM achieve_segment_count_once
    GROUP BY d_date, customer_code, region_code, channel_code, ranking_code HAVING min(is_pass_segment) = 1
), segments AS (
    SELECT d_date, customer_code, list(assessment_segment_code) AS passed
    FROM achieve_segment_count_once WHERE is_pass_segment = 1 GROUP BY ALL
), ordered AS (
    SELECT order_date AS d_date, customer_code, sum(quantity) AS quantity, sum(nsr) AS nsr
    FROM (SELECT DISTINCT * EXCLUDE (sku_group_code) FROM sales_enriched) GROUP BY ALL
)
SELECT d_date, customer_code, coalesce(is_served, 0) AS is_service_customer,
    coalesce(is_active, 0) AS is_active_customer, coalesce(is_ranked, 0) AS is_achieve_ranking_customer,
    if(list_contains(passed, 'COR'), 1, 0) AS is_achieve_cor_customer,
    if(list_contains(passed, 'REG'), 1, 0) AS is_achieve_reg_customer,
    if(list_contains(passed, 'STR'), 1, 0) AS is_achieve_str_customer,
    if(list_contains(passed, 'EDR'), 1, 0) AS is_achieve_edr_customer,
    coalesce(sum(quantity) OVER so_far, 0)::BIGINT AS mtd_qty,
    coalesce(sum(nsr) OVER so_far, 0)::DECIMAL(28, 2) AS mtd_nsr
FROM dim_date
JOIN (SELECT DISTINCT customer_code FROM served) ON true
LEFT JOIN served USING (d_date, customer_code)
LEFT JOIN active USING (d_date, customer_code)
LEFT JOIN ranked USING (d_date, customer_code)
LEFT JOIN segments USING (d_date, customer_code)
LEFT JOIN ordered USING (d_date, customer_code)
WINDOW so_far AS (PARTITION BY customer_code, year, month ORDER BY d_date)
