WITH buying AS (
    SELECT DISTINCT customer_code, eoweek, true AS bought FROM purchases JOIN dim_date ON d_date = order_date
)
SELECT cohort_week, eoweek, ((eoweek - cohort_week) // 7)::INT AS weeks_since, count(*) AS cohort_size,
    count(bought) AS buyers, buyers / cohort_size AS retention
FROM (SELECT customer_code, min(eoweek) AS cohort_week FROM buying GROUP BY ALL)
JOIN (SELECT DISTINCT eoweek FROM dim_date) ON eoweek >= cohort_week
LEFT JOIN buying USING (customer_code, eoweek)
GROUP BY cohort_week, eoweek
