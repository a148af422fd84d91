SELECT DISTINCT ON (order_no, customer_code, vendor_code, product_code, is_gift, quantity) *
FROM exported_sales
ORDER BY export_date DESC, settle_date DESC NULLS LAST, invoice_date DESC NULLS LAST,
    invoice_code DESC NULLS LAST, order_date DESC NULLS LAST, nsr DESC NULLS LAST
