-- A row belongs to the period opened by the latest day, up to its own, that holds a change.
WITH states AS (
    SELECT DISTINCT tsm_code, d_date, tsm_name, asm_code_sid
    FROM org_chart_daily o
    LEFT JOIN dim_asm a ON a.asm_code = o.asm_code AND d_date BETWEEN a.__start_date AND a.__end_date
    WHERE tsm_code IS NOT NULL
), compared AS (
    SELECT *, lag(signature) OVER (
        PARTITION BY tsm_code
        ORDER BY d_date, tsm_name NULLS FIRST, asm_code_sid NULLS FIRST) AS before
    FROM (SELECT *, tsm_name || asm_code_sid AS signature FROM states)
), periods AS (
    SELECT *, max(d_date) FILTER (before IS NULL OR before <> signature)
        OVER (PARTITION BY tsm_code ORDER BY d_date) AS opened
    FROM compared
), spans AS (
    SELECT tsm_code, tsm_name, asm_code_sid, opened,
        min(d_date) AS __start_date, max(d_date) AS __end_date
    FROM periods GROUP BY ALL
)
SELECT tsm_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS tsm_code_sid,
    * EXCLUDE (opened), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
