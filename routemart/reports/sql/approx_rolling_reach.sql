SELECT product_code AS sku_code, d_date, count(DISTINCT customer_code) AS reach
FROM purchases JOIN dim_date ON d_date BETWEEN order_date AND order_date + 27
WHERE product_code IS NOT NULL GROUP BY ALL
