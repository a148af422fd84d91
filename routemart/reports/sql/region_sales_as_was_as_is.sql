SELECT year, month, s.region AS region_then, s.ranking AS ranking_then, c.region AS region_now,
    c.ranking AS ranking_now, count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(nsr)::DECIMAL(28, 2) AS nsr
FROM sales_as_ordered s
LEFT JOIN customer_days c ON c.customer_code = s.customer_code AND c.d_date = DATE '2021-04-01'
GROUP BY ALL
