-- Within a run of equal states, a row's position and its position among those states grow in step.
WITH states AS (
    SELECT *, [product_name, sku_group_code, product_brand_name, product_brand_group_name, packtype,
               packsize, bottle_convert] AS signature,
        day - lag(day) OVER (PARTITION BY product_code ORDER BY position) AS step
    FROM product_states
), runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY product_code, signature ORDER BY position) AS run,
        count(*) FILTER (step > 3) OVER (PARTITION BY product_code ORDER BY position) AS absences,
        position = max(position) OVER (PARTITION BY product_code) AS is_last
    FROM states
), spans AS (
    SELECT * EXCLUDE (day, position, signature, step, is_last), min(day) AS __start_date,
        if(DATE '2021-04-01' - max(day) BETWEEN 1 AND if(bool_or(is_last), 3, 1),
            DATE '2099-12-31', max(day)) AS __end_date
    FROM runs GROUP BY ALL
)
SELECT product_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS product_code_sid,
    * EXCLUDE (run, absences), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
