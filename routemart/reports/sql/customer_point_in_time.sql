SELECT * RENAME (d_date AS eomonth) FROM customer_days WHERE d_date IN (SELECT eomonth FROM dim_date)
