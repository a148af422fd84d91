-- Within a run of equal states, a row's position and its position among those states grow in step.
WITH states AS (
    SELECT *, [product_name, sku_group_code, product_brand_name, product_brand_group_name, packtype,
               packsize, bottle_convert] AS attributes,
        array_to_string([coalesce(a, 'Blank') FOR a IN attributes], '') AS signature
    FROM product_states
), runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY product_code, signature ORDER BY position) AS run
    FROM states
), spans AS (
    SELECT * EXCLUDE (day, position, attributes, signature), min(day) AS __start_date,
        coalesce(nullif(max(day), DATE '2021-03-31'), DATE '2099-12-31') AS __end_date
    FROM runs GROUP BY ALL
)
SELECT product_code || strftime(__start_date, '|%Y%m%d') || strftime(__end_date, '|%Y%m%d') AS product_code_sid,
    * EXCLUDE (run), (__end_date >= DATE '2021-04-01')::INT AS __is_active
FROM spans
