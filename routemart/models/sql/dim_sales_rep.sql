-- A row belongs to the period opened by the latest day, up to its own, that holds a change.
WITH states AS (
    SELECT * FROM sales_rep_states
), compared AS (
    SELECT *, lag(signature) OVER (
        PARTITION BY sr_code
        ORDER BY d_date, sr_name NULLS FIRST, email_sr NULLS FIRST, tsm_code_sid NULLS FIRST,
            route_code_sid NULLS FIRST) AS before
    FROM (SELECT *, sr_name || email_sr || tsm_code_sid || route_code_sid AS signature FROM states)
), periods AS (
    SELECT *, max(d_date) FILTER (before IS NULL OR before <> signature)
        OVER (PARTITION BY sr_code ORDER BY d_date) AS opened
    FROM compared
), spans AS (
    SELECT sr_code, sr_name, email_sr, tsm_code_sid, route_code_sid, opened,
        min(d_date) AS __start_date, max(d_date) AS __end_date
    FROM periods GROUP BY ALL
)
SELECT sr_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS sr_code_sid,
    * EXCLUDE (opened), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
