SELECT *, count(DISTINCT quantity) OVER item AS quantities_seen
FROM exported_sales
WINDOW item AS (PARTITION BY order_no, customer_code, vendor_code, product_code, is_gift)
QUALIFY row_number() OVER (item
    ORDER BY export_date DESC, settle_date DESC NULLS LAST, invoice_date DESC NULLS LAST,
        invoice_code DESC NULLS LAST, order_date DESC NULLS LAST, nsr DESC NULLS LAST,
        quantity DESC NULLS LAST) = 1
