WITH needs AS (
    SELECT d_date, region_code, channel_code, ranking_code, count(DISTINCT assessment_segment_code) AS required
    FROM daily_rules GROUP BY ALL
)
SELECT DISTINCT year, month, week, d_date, ranking_code, channel_code, region_code, route_code, customer_code,
    1 AS is_pass_ranking
FROM daily_achieve_segment
LEFT JOIN needs USING (d_date, region_code, channel_code, ranking_code)
QUALIFY coalesce(required, 0) = count(segment_pass) OVER (PARTITION BY d_date, customer_code)
