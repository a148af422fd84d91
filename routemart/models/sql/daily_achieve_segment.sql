WITH needs AS (
    SELECT d_date, region_code, channel_code, ranking_code, assessment_segment_code,
        count(DISTINCT assessment_group_code) AS required
    FROM daily_rules GROUP BY ALL
)
SELECT DISTINCT year, month, week, d_date, ranking_code, channel_code, region_code, route_code, customer_code,
    assessment_segment_code AS segment_pass, 1 AS is_pass_segment,
    if(segment_pass = 'COR', 1, 0) AS is_achieve_cor, if(segment_pass = 'REG', 1, 0) AS is_achieve_reg,
    if(segment_pass = 'STR', 1, 0) AS is_achieve_str, if(segment_pass = 'EDR', 1, 0) AS is_achieve_edr
FROM daily_group_attainment
JOIN dim_date USING (d_date)
LEFT JOIN needs USING (d_date, region_code, channel_code, ranking_code, assessment_segment_code)
QUALIFY coalesce(required, 0)
    = count(assessment_group_code) OVER (PARTITION BY d_date, customer_code, assessment_segment_code)
