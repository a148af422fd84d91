-- A row belongs to the period opened by the latest day, up to its own, that holds a change.
WITH states AS (
    SELECT DISTINCT route_id AS route_code, d_date, is_using AS is_active, channel, target_new_customer, region_code
    FROM org_chart_daily
    LEFT JOIN mapping_area_region ON region_short_name = region
    WHERE route_id IS NOT NULL
), compared AS (
    SELECT *, lag(signature) OVER (
        PARTITION BY route_code
        ORDER BY d_date, is_active NULLS FIRST, channel NULLS FIRST, target_new_customer NULLS FIRST,
            region_code NULLS FIRST) AS before
    FROM (SELECT *, array_to_string(
        [coalesce(a, 'Blank') FOR a IN [is_active, channel, target_new_customer, region_code]],
        '') AS signature FROM states)
), periods AS (
    SELECT *, max(d_date) FILTER (before IS NULL OR before <> signature)
        OVER (PARTITION BY route_code ORDER BY d_date) AS opened
    FROM compared
), spans AS (
    SELECT route_code, is_active, channel, target_new_customer, region_code, opened,
        min(d_date) AS __start_date, max(d_date) AS __end_date
    FROM periods GROUP BY ALL
)
SELECT route_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS route_code_sid,
    * EXCLUDE (opened), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
