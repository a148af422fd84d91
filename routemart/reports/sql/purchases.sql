-- Exported rows in which a named customer orders something on a readable date.
SELECT * FROM exported_sales WHERE customer_code IS NOT NULL AND quantity > 0 AND order_date IS NOT NULL
