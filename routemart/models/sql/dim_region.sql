SELECT m.region_code, l.code_name AS region_name, m.region_short_name, m.region_full_name, m.area_code
FROM mapping_area_region m
LEFT JOIN code_lists l ON l.list_name = 'location_hierarchy' AND l.code = m.region_code
GROUP BY ALL
