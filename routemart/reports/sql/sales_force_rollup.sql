WITH staffing AS (
    SELECT DISTINCT ON (d_date, route_id) d_date, route_id, asm_code, tsm_code, sales_rep_code
    FROM org_chart_daily ORDER BY asm_code DESC NULLS LAST, tsm_code DESC NULLS LAST, sales_rep_code DESC NULLS LAST
)
SELECT year, month,
    CASE grouping(asm_code, tsm_code, sales_rep_code)
        WHEN 0 THEN 'rep' WHEN 1 THEN 'tsm' WHEN 3 THEN 'asm' ELSE 'total' END AS level,
    asm_code, tsm_code, sales_rep_code, sum(quantity)::BIGINT AS quantity, sum(nsr)::DECIMAL(28, 2) AS nsr,
    count(DISTINCT customer_code) AS customers, count(DISTINCT (customer_code, vendor_code, order_no)) AS order_count
FROM sales_as_ordered LEFT JOIN staffing ON d_date = order_date AND route_id = routeid
GROUP BY year, month, ROLLUP (asm_code, tsm_code, sales_rep_code)
