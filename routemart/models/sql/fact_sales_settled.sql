SELECT COLUMNS('^rel_'), order_no, invoice_code, COLUMNS('_date$') FROM int_sales_settled GROUP BY ALL
