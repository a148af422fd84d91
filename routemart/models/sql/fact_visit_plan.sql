SELECT d_date, rel_code, frequency, starting_week_visit, visitfriday, visitsaturday, visitsunday,
    visitmonday, visittuesday, visitwednesday, visitthursday, active
FROM valid_visit_plans p
LEFT JOIN dim_customer c ON c.customer_code = p.customer_code AND d_date BETWEEN c.__start_date AND c.__end_date
LEFT JOIN dim_route r ON r.route_code = p.route_code AND d_date BETWEEN r.__start_date AND r.__end_date
LEFT JOIN relationship b ON b.customer_code_sid = c.customer_code_sid AND b.route_code_sid = r.route_code_sid
    AND d_date BETWEEN b.__start_date AND b.__end_date
