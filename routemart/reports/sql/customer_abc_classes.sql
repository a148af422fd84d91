SELECT year, month, customer_code, nsr, place, held::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN held - nsr < 0.80 * total THEN 'A' WHEN held - nsr < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER by_revenue AS place, (sum(nsr) OVER by_revenue)::DECIMAL(28, 2) AS held,
        (sum(nsr) OVER (PARTITION BY year, month))::DECIMAL(28, 2) AS total
    FROM (
        SELECT year, month, customer_code, sum(nsr)::DECIMAL(28, 2) AS nsr
        FROM sales_as_ordered WHERE customer_code IS NOT NULL GROUP BY ALL HAVING sum(nsr) > 0)
    WINDOW by_revenue AS (PARTITION BY year, month ORDER BY nsr DESC, customer_code))
