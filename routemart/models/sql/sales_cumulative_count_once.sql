SELECT d_date, customer_code, product_code, sum(quantity)::BIGINT AS quantity, sum(nsr)::DECIMAL(28, 2) AS nsr
FROM (SELECT DISTINCT * EXCLUDE (sku_group_code) FROM visible_sales) GROUP BY ALL
