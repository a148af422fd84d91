SELECT * EXCLUDE (passes, unmet_sku_groups),
    if(counted_qty > required_qty, 0, required_qty - counted_qty) AS missing_qty, unmet_sku_groups
FROM group_standings
WHERE NOT passes AND d_date IN (SELECT eoweek FROM dim_date)
