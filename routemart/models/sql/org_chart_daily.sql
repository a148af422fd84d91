SELECT DISTINCT d.d_date, o.week AS map_week, o.* EXCLUDE (year, month, week)
FROM dim_date d
JOIN org_chart o ON o.year = d.year AND o.month = d.month
    AND o.week = if(d.month % 3 = 0, [1, 1, 1, 4, 4, 1], [1, 1, 3, 3, 1, 1])[d.week]
