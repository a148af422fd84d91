-- A row belongs to the period opened by the latest day, up to its own, that holds a change.
WITH states AS (
    SELECT DISTINCT asm_code, d_date, asm_name FROM org_chart_daily WHERE asm_code IS NOT NULL
), compared AS (
    SELECT *, lag(signature) OVER (
        PARTITION BY asm_code
        ORDER BY d_date, asm_name NULLS FIRST) AS before
    FROM (SELECT *, asm_name AS signature FROM states)
), periods AS (
    SELECT *, max(d_date) FILTER (before IS NULL OR before <> signature)
        OVER (PARTITION BY asm_code ORDER BY d_date) AS opened
    FROM compared
), spans AS (
    SELECT asm_code, asm_name, opened,
        min(d_date) AS __start_date, max(d_date) AS __end_date
    FROM periods GROUP BY ALL
)
SELECT asm_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS asm_code_sid,
    * EXCLUDE (opened), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
