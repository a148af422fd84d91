SELECT d_date, customer_code, region_code, channel_code, ranking_code, assessment_segment_code,
    count(*) AS groups_required, count(*) FILTER (passes) AS groups_passed, bool_and(passes)::INT AS is_pass_segment
FROM group_standings GROUP BY ALL
