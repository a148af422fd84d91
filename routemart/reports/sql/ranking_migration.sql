WITH months AS (
    SELECT eomonth, lag(eomonth) OVER (ORDER BY eomonth) AS earlier FROM (SELECT DISTINCT eomonth FROM dim_date)
    QUALIFY earlier IS NOT NULL
), opening AS (
    SELECT m.eomonth, customer_code, ranking AS from_ranking, true AS was
    FROM months m JOIN customer_point_in_time c ON c.eomonth = earlier AND isactive = '1'
), closing AS (
    SELECT eomonth, customer_code, ranking AS to_ranking, true AS still
    FROM months JOIN customer_point_in_time USING (eomonth) WHERE isactive = '1'
)
SELECT eomonth,
    CASE WHEN was IS NULL THEN 'entered' WHEN still IS NULL THEN 'left'
        WHEN from_ranking IS DISTINCT FROM to_ranking THEN 'changed' ELSE 'stayed' END AS movement,
    from_ranking, to_ranking, count(*) AS customers
FROM opening FULL JOIN closing USING (eomonth, customer_code) GROUP BY ALL
