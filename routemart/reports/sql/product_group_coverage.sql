WITH outlets AS (
    SELECT *, count(*) OVER market AS served, greatest(revenue, 0) AS weight, sum(greatest(revenue, 0)) OVER market AS whole
    FROM (SELECT DISTINCT year, month, region_code, channel_code, customer_code FROM daily_service_customer)
    LEFT JOIN (SELECT year, month, customer_code, sum(nsr) AS revenue FROM sales_enriched GROUP BY ALL)
        USING (year, month, customer_code)
    WINDOW market AS (PARTITION BY year, month, region_code, channel_code)
), bought AS (
    SELECT year, month, customer_code, sku_group_code
    FROM sales_enriched WHERE sku_group_code IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0
)
SELECT year, month, region_code, channel_code, sku_group_code, served, count(*) AS buyers,
    buyers / served AS numeric_coverage, sum(weight)::DOUBLE / nullif(whole, 0)::DOUBLE AS weighted_coverage
FROM outlets JOIN bought USING (year, month, customer_code)
GROUP BY year, month, region_code, channel_code, sku_group_code, served, whole
