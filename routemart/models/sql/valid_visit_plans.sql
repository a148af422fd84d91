-- Distinct plans that flag a weekday and name a route the customer was on that day.
SELECT DISTINCT __export_date AS d_date, '00' || customerid AS customer_code, routeid AS route_code,
    * EXCLUDE (__export_date, customerid, routeid)
FROM visit_plan_append p
WHERE '1' IN (visitmonday, visittuesday, visitwednesday, visitthursday, visitfriday, visitsaturday, visitsunday)
    AND EXISTS (
        SELECT 1 FROM home_records c
        WHERE c.is_customer = '1' AND c.userid = '00' || p.customerid AND c.routeid = p.routeid
            AND p.__export_date BETWEEN c.__start_date AND c.__end_date)
