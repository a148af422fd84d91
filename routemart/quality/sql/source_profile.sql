WITH cells AS (
    SELECT 'sales_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'visit_plan_append' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM visit_plan_append)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_changelog' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (longitude + 0 AS longitude, latitude + 0 AS latitude) FROM user_changelog))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'org_chart' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM org_chart)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sku_master' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sku_master)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND NOT regexp_full_match(value, ' *')) AS padded_count,
    count(DISTINCT value) AS distinct_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('sales_data', 'visit_plan_append', 'user_changelog', 'org_chart', 'sku_master')
GROUP BY ALL
