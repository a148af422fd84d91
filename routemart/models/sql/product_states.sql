-- Each product's distinct states per export, numbered in the order in which they are compared.
SELECT *, row_number() OVER (
    PARTITION BY product_code
    ORDER BY day, product_name NULLS FIRST, sku_group_code NULLS FIRST, product_brand_name NULLS FIRST,
        product_brand_group_name NULLS FIRST, packtype NULLS FIRST, packsize NULLS FIRST,
        bottle_convert NULLS FIRST) AS position
FROM (
    SELECT DISTINCT __export_date, sku_code, sku_description, s.sku_group, sku_category, l.code_name,
        units_of_measure, pack_size, conversion
    FROM sku_master s
    LEFT JOIN code_lists l ON l.list_name = 'sku_category_group' AND l.code = s.sku_category
) t(day, product_code, product_name, sku_group_code, product_brand_name, product_brand_group_name,
    packtype, packsize, bottle_convert)
