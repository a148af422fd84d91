-- Each assortment rule on each calendar day that it covers.
SELECT d_date, r.* RENAME (sales_region_code AS region_code, sku_group AS sku_group_code)
FROM assessment_condition_mapping r JOIN dim_date ON d_date BETWEEN start_date AND end_date
