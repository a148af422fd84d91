SELECT check_name, code, count(*) AS row_count
FROM (
    SELECT 'sale_customer', s.customer_code FROM sales_data s ANTI JOIN user_changelog m ON m.userid = s.customer_code
    UNION ALL
    SELECT 'sale_vendor', s.vendor_code FROM sales_data s ANTI JOIN user_changelog m ON m.userid = s.vendor_code
    UNION ALL
    SELECT 'sale_product', s.sku_code FROM sales_data s ANTI JOIN sku_master m ON m.sku_code = s.sku_code
    UNION ALL
    SELECT 'plan_customer', '00' || s.customerid FROM visit_plan_append s ANTI JOIN user_changelog m ON m.userid = '00' || s.customerid
    UNION ALL
    SELECT 'plan_route', s.routeid FROM visit_plan_append s ANTI JOIN org_chart m ON m.route_id = s.routeid
    UNION ALL
    SELECT 'user_route', s.routeid FROM user_changelog s ANTI JOIN org_chart m ON m.route_id = s.routeid
    UNION ALL
    SELECT 'user_vendor', s.vendorid FROM user_changelog s ANTI JOIN user_changelog m ON m.userid = s.vendorid
    UNION ALL
    SELECT 'user_subchannel', s.subchannel FROM user_changelog s ANTI JOIN channel_code_mapping m ON m.sub_channel_code = s.subchannel
    UNION ALL
    SELECT 'product_group', s.sku_group FROM sku_master s ANTI JOIN sku_group m ON m.sku_group_code = s.sku_group
    UNION ALL
    SELECT 'route_region', s.region FROM org_chart s ANTI JOIN mapping_area_region m ON m.region_short_name = s.region
) orphans(check_name, code)
WHERE code IS NOT NULL GROUP BY ALL
