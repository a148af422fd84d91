-- Every exported sales row under the warehouse's names, with real dates.
SELECT order_code AS order_no, customer_code, vendor_code, sku_code AS product_code, isgift AS is_gift,
    quantity_sold AS quantity, dates[1] AS order_date, dates[2] AS settle_date, invoice_code,
    dates[3] AS invoice_date, net_revenue AS nsr, __export_date AS export_date
FROM (
    SELECT *, [if(regexp_full_match(t, '\d\d-\d\d-\d{4}') AND t NOT LIKE '%0000', try_strptime(t, '%d-%m-%Y')::DATE, NULL)
               FOR t IN [order_date, settlement_date, invoice_date]] AS dates
    FROM sales_data)
