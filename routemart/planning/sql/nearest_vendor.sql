WITH best AS (
    SELECT DISTINCT ON (c.userid) c.userid, v.userid AS vendor_code,
        2 * 6371 * asin(least(list_distance(c.direction, v.direction) / 2, 1)) AS distance_km
    FROM current_sites c JOIN current_sites v ON v.userid <> c.userid
    WHERE c.is_customer = '1' AND v.is_vendor = '1' AND distance_km <= 25
    ORDER BY distance_km, vendor_code
)
SELECT userid AS customer_code, vendor_code, distance_km,
    if(vendor_code IS NULL, NULL, list_contains(list(vendorid), vendor_code)::INT) AS is_assigned
FROM current_sites LEFT JOIN best USING (userid)
WHERE is_customer = '1' GROUP BY userid, vendor_code, distance_km
