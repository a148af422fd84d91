-- Every pair of a served day and an enriched line of that customer and month that counts on it.
SELECT d.d_date, d.sol_date, d.service_rows, s.*
FROM (
    SELECT customer_code, year, month, d_date, sol_date, eoweek, is_last_week, count(*) AS service_rows
    FROM daily_service_customer GROUP BY ALL) d
JOIN sales_enriched s USING (customer_code, year, month)
WHERE s.order_date <= d.d_date AND (d.is_last_week = 1 OR s.settle_date <= d.eoweek)
