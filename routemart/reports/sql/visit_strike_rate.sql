SELECT route_code, eoweek, count(*) AS planned, count(order_date) AS productive,
    count(DISTINCT v.customer_code) AS customers, productive / planned AS strike_rate
FROM planned_visits v
LEFT JOIN (SELECT DISTINCT customer_code, order_date FROM purchases) p
    ON p.customer_code = v.customer_code AND order_date = d_date
GROUP BY route_code, eoweek
