WITH totals AS (
    SELECT d_date, sol_date, customer_code, product_code,
        sum(quantity * service_rows)::BIGINT AS quantity_cumulative,
        sum(nsr * service_rows)::DECIMAL(28, 2) AS nsr_cumulative
    FROM (SELECT DISTINCT * EXCLUDE (sku_group_code) FROM visible_sales) GROUP BY ALL
)
SELECT d_date AS cumulative_date, rel_code, product_code_sid, quantity_cumulative, nsr_cumulative
FROM totals t
LEFT JOIN dim_customer c ON c.customer_code = t.customer_code AND sol_date BETWEEN c.__start_date AND c.__end_date
LEFT JOIN relationship b ON b.customer_code_sid = c.customer_code_sid AND sol_date BETWEEN b.__start_date AND b.__end_date
LEFT JOIN dim_product p ON p.product_code = t.product_code AND d_date BETWEEN p.__start_date AND p.__end_date
