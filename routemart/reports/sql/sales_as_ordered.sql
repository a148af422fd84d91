-- Lines ordered within the calendar, with zero for missing amounts and the customer's version of that day.
SELECT year, month, eoweek, l.* REPLACE (coalesce(quantity, 0) AS quantity, coalesce(nsr, 0) AS nsr),
    region, ranking, routeid, vendorid
FROM sales_latest_lines l
JOIN dim_date d ON d.d_date = order_date
LEFT JOIN customer_days c ON c.customer_code = l.customer_code AND c.d_date = order_date
