SELECT area_code, area_name FROM mapping_area_region GROUP BY ALL
