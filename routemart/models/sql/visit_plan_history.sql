WITH exports AS (
    SELECT DISTINCT struct_pack(*COLUMNS(* EXCLUDE (__export_date))) AS plan, __export_date AS day
    FROM visit_plan_append
), spaced AS (
    SELECT *, day - lag(day) OVER (PARTITION BY plan ORDER BY day) AS step FROM exports
), versions AS (
    SELECT *, max(day) FILTER (step IS NULL OR step > 3) OVER (PARTITION BY plan ORDER BY day) AS start_date
    FROM spaced
)
SELECT plan.*, start_date, end_date, export_days, (end_date = max(end_date) OVER ())::INT AS is_current
FROM (SELECT plan, start_date, max(day) AS end_date, count(*) AS export_days FROM versions GROUP BY ALL)
