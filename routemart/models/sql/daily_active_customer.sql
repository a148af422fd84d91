WITH conditions AS (
    SELECT d_date, qty_condition, count(*) OVER (PARTITION BY d_date) AS on_day
    FROM dim_date JOIN dim_qty_condition ON d_date BETWEEN start_date AND end_date
)
SELECT DISTINCT d_date, customer_code, 1 AS is_active
FROM served_sales_to_date JOIN conditions USING (d_date)
WHERE quantity * service_rows * on_day >= qty_condition
