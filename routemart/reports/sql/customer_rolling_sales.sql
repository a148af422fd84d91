SELECT customer_code, d_date,
    coalesce(sum(nsr) FILTER (d_date - order_date < 7), 0)::DECIMAL(28, 2) AS nsr_7d,
    coalesce(sum(nsr) FILTER (d_date - order_date < 28), 0)::DECIMAL(28, 2) AS nsr_28d,
    coalesce(sum(quantity) FILTER (d_date - order_date < 28), 0)::BIGINT AS qty_28d,
    count(*) FILTER (d_date - order_date < 28) AS order_days_28d,
    min(d_date - order_date)::INT AS days_since_order
FROM (SELECT customer_code, order_date, sum(nsr) AS nsr, sum(quantity) AS quantity FROM sales_latest_lines GROUP BY ALL)
JOIN dim_date ON d_date >= order_date
WHERE customer_code IS NOT NULL GROUP BY customer_code, d_date
