SELECT year, month, week, role, code, count(*) AS states
FROM (
    SELECT year, month, week, 'asm' AS role, asm_code AS code, [asm_name] FROM org_chart
    UNION SELECT year, month, week, 'tsm', tsm_code, [tsm_name, asm_code] FROM org_chart
    UNION SELECT year, month, week, 'rep', sales_rep_code, [sales_rep_name, email, tsm_code, route_id_pace] FROM org_chart
    UNION SELECT year, month, week, 'route', route_id, [is_using, channel, target_new_customer, region] FROM org_chart)
WHERE code IS NOT NULL GROUP BY ALL HAVING states > 1
