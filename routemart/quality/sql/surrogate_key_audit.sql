SELECT model, surrogate_key, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'dim_customer', customer_code_sid, to_json(t)::VARCHAR FROM dim_customer t
    UNION ALL SELECT 'dim_vendor', vendor_code_sid, to_json(t)::VARCHAR FROM dim_vendor t
    UNION ALL SELECT 'dim_product', product_code_sid, to_json(t)::VARCHAR FROM dim_product t
    UNION ALL SELECT 'dim_asm', asm_code_sid, to_json(t)::VARCHAR FROM dim_asm t
    UNION ALL SELECT 'dim_tsm', tsm_code_sid, to_json(t)::VARCHAR FROM dim_tsm t
    UNION ALL SELECT 'dim_route', route_code_sid, to_json(t)::VARCHAR FROM dim_route t
    UNION ALL SELECT 'dim_sales_rep', sr_code_sid, to_json(t)::VARCHAR FROM dim_sales_rep t
    UNION ALL SELECT 'relationship_customer_route', rel_customer_route_code, to_json(t)::VARCHAR FROM relationship_customer_route t
    UNION ALL SELECT 'relationship_customer_vendor', rel_customer_vendor_code, to_json(t)::VARCHAR FROM relationship_customer_vendor t
    UNION ALL SELECT 'relationship', rel_code, to_json(t)::VARCHAR FROM relationship t
) keyed(model, surrogate_key, whole_row)
GROUP BY ALL HAVING surrogate_key IS NULL OR row_count > 1
