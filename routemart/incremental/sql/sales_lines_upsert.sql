SELECT l.*, CASE WHEN s.export_date IS NULL THEN 'inserted' WHEN l.export_date > s.export_date THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM sales_latest_lines l
LEFT JOIN (
    SELECT [order_no, customer_code, vendor_code, product_code, is_gift, quantity::VARCHAR] AS line,
        max(export_date) AS export_date
    FROM exported_sales WHERE export_date <= DATE '2021-03-28' GROUP BY ALL
) s ON s.line IS NOT DISTINCT FROM [order_no, customer_code, vendor_code, product_code, is_gift, quantity::VARCHAR]
