WITH intervals AS (
    SELECT userid, __start_date AS start_date, coalesce(__end_date, DATE '2099-12-31') AS end_date, count(*) AS states
    FROM (SELECT DISTINCT * FROM user_changelog WHERE primaryindicator = '1') GROUP BY ALL
), ordered AS (
    SELECT *, max(end_date) OVER (PARTITION BY userid ORDER BY start_date, end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM intervals WHERE start_date <= end_date
)
SELECT userid, start_date, end_date, 'inverted' AS issue, start_date - end_date AS size
FROM intervals WHERE end_date < start_date
UNION ALL
SELECT userid, start_date, end_date, 'conflict', states FROM intervals WHERE states > 1
UNION ALL
SELECT userid, start_date, end_date, 'overlap', least(end_date, reach) - start_date + 1
FROM ordered WHERE start_date <= reach
UNION ALL
SELECT userid, start_date, end_date, 'gap', start_date - reach - 1 FROM ordered WHERE start_date > reach + 1
