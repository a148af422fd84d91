WITH old_lines AS (
    SELECT DISTINCT ON (order_no, customer_code, vendor_code, product_code, is_gift, quantity) *
    FROM exported_sales WHERE export_date <= DATE '2021-02-28'
    ORDER BY export_date DESC, settle_date DESC NULLS LAST, invoice_date DESC NULLS LAST,
        invoice_code DESC NULLS LAST, order_date DESC NULLS LAST, nsr DESC NULLS LAST
)
SELECT customer_code, d.d_date,
    coalesce(sum(quantity) FILTER (is_old), 0)::BIGINT AS old_qty,
    coalesce(sum(quantity) FILTER (NOT is_old), 0)::BIGINT AS new_qty,
    coalesce(sum(nsr) FILTER (is_old), 0)::DECIMAL(28, 2) AS old_nsr,
    coalesce(sum(nsr) FILTER (NOT is_old), 0)::DECIMAL(28, 2) AS new_nsr
FROM (SELECT *, true AS is_old FROM old_lines UNION ALL SELECT *, false FROM sales_latest_lines)
JOIN dim_date o ON o.d_date = order_date
JOIN dim_date d ON d.eomonth = o.eomonth AND d.d_date BETWEEN order_date AND DATE '2021-02-28'
WHERE customer_code IS NOT NULL
GROUP BY customer_code, d.d_date HAVING old_qty <> new_qty OR old_nsr <> new_nsr
