-- Where each served profile stands, per day, in every group required of it.
WITH items AS (
    SELECT d_date, customer_code, region_code, channel_code, ranking_code, assessment_segment_code,
        assessment_group_code, sku_group_code,
        max(quantity) FILTER (quantity >= min_qty_ea_mix_bysku) AS met_quantity,
        min(min_qty_ea_mix) FILTER (quantity >= min_qty_ea_mix_bysku) AS met_minimum,
        min(min_qty_ea_mix) AS any_minimum
    FROM (SELECT DISTINCT d_date, customer_code, region_code, channel_code, ranking_code FROM daily_service_customer)
    JOIN daily_rules USING (d_date, region_code, channel_code, ranking_code)
    LEFT JOIN served_sales_to_date USING (d_date, customer_code, sku_group_code)
    WHERE assessment_segment_code IS NOT NULL AND assessment_group_code IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (sku_group_code, met_quantity, met_minimum, any_minimum),
    coalesce(sum(met_quantity), 0)::BIGINT AS counted_qty,
    coalesce(min(met_minimum), min(any_minimum)) AS required_qty,
    count(sku_group_code) FILTER (met_quantity IS NULL) AS unmet_sku_groups,
    coalesce(sum(met_quantity) >= min(met_minimum), false) AS passes
FROM items GROUP BY ALL
