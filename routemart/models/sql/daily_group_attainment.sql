WITH entries AS (
    SELECT DISTINCT d_date, customer_code, ranking_code, channel_code, region_code, route_code,
        assessment_segment_code, assessment_group_code, sku_group_code, min_qty_ea_mix,
        quantity * count(*) OVER (PARTITION BY d_date, customer_code, sku_group_code) AS score
    FROM served_sales_to_date
    JOIN daily_service_customer USING (d_date, customer_code)
    JOIN daily_rules USING (d_date, region_code, channel_code, ranking_code, sku_group_code)
    QUALIFY score >= min_qty_ea_mix_bysku
)
SELECT DISTINCT * EXCLUDE (sku_group_code, min_qty_ea_mix, score)
FROM entries
QUALIFY sum(score) OVER (PARTITION BY d_date, customer_code, assessment_group_code) >= min_qty_ea_mix
