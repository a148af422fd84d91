WITH served AS (
    SELECT DISTINCT d_date, customer_code, 'served' AS listed FROM daily_service_customer
), days AS (
    SELECT customer_code, d_date, if(is_active = 1, 'active', coalesce(listed, 'unserved')) AS status
    FROM dim_date
    JOIN (SELECT DISTINCT customer_code FROM served) ON true
    LEFT JOIN served USING (d_date, customer_code)
    LEFT JOIN daily_active_customer USING (d_date, customer_code)
), spells AS (
    SELECT customer_code, min(d_date) AS start_date, max(d_date) AS end_date, status, count(*)::INT AS days
    FROM (SELECT *, d_date - row_number() OVER (PARTITION BY customer_code, status ORDER BY d_date)::INT AS spell FROM days)
    GROUP BY customer_code, status, spell
)
SELECT *, lag(status) OVER (PARTITION BY customer_code ORDER BY start_date) AS previous_status FROM spells
