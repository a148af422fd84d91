-- Within a stretch, a day's number among its code's days and among its state's days grow in step.
WITH states AS (
    SELECT 'asm' AS level, asm_code AS code, asm_name AS name, d_date FROM org_chart_daily
    UNION BY NAME
    SELECT 'tsm' AS level, tsm_code AS code, tsm_name AS name, asm_code AS manager_code, d_date
    FROM org_chart_daily
    UNION BY NAME
    SELECT 'rep' AS level, sales_rep_code AS code, sales_rep_name AS name, tsm_code AS manager_code,
        email, route_id_pace AS route_code, d_date
    FROM org_chart_daily
    UNION BY NAME
    SELECT 'route' AS level, route_id AS code, is_using AS is_active, channel, target_new_customer,
        region_code, d_date
    FROM org_chart_daily LEFT JOIN mapping_area_region ON region_short_name = region
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY level, code ORDER BY d_date) - row_number() OVER (
        PARTITION BY level, code, name, manager_code, email, route_code, is_active, channel,
            target_new_customer, region_code
        ORDER BY d_date) AS stretch
    FROM states WHERE code IS NOT NULL
), spans AS (
    SELECT * EXCLUDE (d_date), min(d_date) AS __start_date, max(d_date) AS __end_date
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (stretch), (__end_date >= DATE '2021-04-01')::INT AS __is_active FROM spans
