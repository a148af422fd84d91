SELECT d_date, customer_code, sku_group_code, sum(quantity)::BIGINT AS quantity,
    sum(nsr)::DECIMAL(28, 2) AS nsr, service_rows
FROM visible_sales GROUP BY ALL
