WITH judged AS (
    SELECT vendor_code, quantity, nsr, CASE
        WHEN NOT EXISTS (SELECT 1 FROM dim_date WHERE d_date = order_date) THEN 'no_calendar_day'
        WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = l.customer_code
            AND order_date BETWEEN c.__start_date AND c.__end_date) THEN 'no_customer'
        WHEN NOT EXISTS (SELECT 1 FROM relationship_customer_vendor b JOIN dim_customer c USING (customer_code_sid)
            WHERE c.customer_code = l.customer_code
            AND order_date BETWEEN b.__start_date AND b.__end_date) THEN 'no_vendor_bridge'
        WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = l.product_code
            AND order_date BETWEEN p.__start_date AND p.__end_date) THEN 'no_product'
        ELSE 'attributed' END AS outcome
    FROM sales_latest_lines l
    UNION ALL
    SELECT vendor_code, quantity, nsr, 'superseded'
    FROM (SELECT * FROM exported_sales EXCEPT ALL SELECT * FROM sales_latest_lines)
)
SELECT vendor_code, outcome, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(nsr), 0)::DECIMAL(28, 2) AS nsr
FROM judged GROUP BY ALL
