WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month, region_code ORDER BY nsr DESC, product_code)::INT AS place
    FROM (
        SELECT year, month, region AS region_code, product_code, sum(nsr)::DECIMAL(28, 2) AS nsr,
            sum(quantity)::BIGINT AS quantity
        FROM sales_as_ordered WHERE region IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL)
)
SELECT r.year, r.month, r.region_code, r.place, r.product_code, r.nsr, r.quantity, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.region_code = r.region_code AND p.product_code = r.product_code
    AND p.year * 12 + p.month = r.year * 12 + r.month - 1
WHERE r.place <= 10
