WITH direct AS (
    SELECT order_no, customer_code, vendor_code, product_code, is_gift, quantity, order_date, nsr,
        (SELECT max(customer_code_sid) FROM dim_customer d WHERE d.customer_code = l.customer_code
            AND order_date BETWEEN __start_date AND __end_date) AS customer_code_sid,
        (SELECT max(vendor_code_sid) FROM dim_vendor d WHERE d.vendor_code = l.vendor_code
            AND order_date BETWEEN __start_date AND __end_date) AS vendor_code_sid,
        (SELECT max(product_code_sid) FROM dim_product d WHERE d.product_code = l.product_code
            AND order_date BETWEEN __start_date AND __end_date) AS product_code_sid
    FROM sales_latest_lines l
), routed AS (
    SELECT *, (SELECT max(route_code_sid) FROM relationship_customer_route d
        WHERE d.customer_code_sid = l.customer_code_sid
            AND order_date BETWEEN __start_date AND __end_date) AS route_code_sid
    FROM direct l
)
SELECT *, (SELECT max(sr_code_sid) FROM dim_sales_rep d WHERE d.route_code_sid = l.route_code_sid
    AND order_date BETWEEN __start_date AND __end_date) AS sr_code_sid
FROM routed l
