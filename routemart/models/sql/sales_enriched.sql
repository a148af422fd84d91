SELECT year, month, week, eoweek, order_date, settle_date, order_no, customer_code, sku_group_code,
    product_code, quantity, nsr
FROM int_sales_settled
LEFT JOIN relationship_customer_vendor USING (rel_customer_vendor_code)
LEFT JOIN dim_customer USING (customer_code_sid)
LEFT JOIN dim_product USING (product_code_sid)
LEFT JOIN dim_date ON d_date = order_date
GROUP BY ALL
