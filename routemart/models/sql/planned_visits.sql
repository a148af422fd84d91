-- The distinct visits that each day's export calls for on that very day.
SELECT DISTINCT d_date, eoweek, '00' || customerid AS customer_code, routeid AS route_code
FROM visit_plan_append JOIN dim_date ON d_date = __export_date
WHERE customerid IS NOT NULL AND routeid IS NOT NULL AND active = '1'
    AND [visitmonday, visittuesday, visitwednesday, visitthursday, visitfriday, visitsaturday, visitsunday][day_week] = '1'
    AND if(frequency IN ('2', '4') AND starting_week_visit IN ('1', '2', '3', '4'),
        (week - try_cast(starting_week_visit AS INT)) % try_cast(frequency AS INT) = 0, true)
