SELECT 'dim_area' AS model, count(*) AS row_count FROM dim_area
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_channel_group', count(*) FROM dim_channel_group
UNION ALL SELECT 'dim_subchannel', count(*) FROM dim_subchannel
UNION ALL SELECT 'dim_ranking', count(*) FROM dim_ranking
UNION ALL SELECT 'dim_sku_group', count(*) FROM dim_sku_group
UNION ALL SELECT 'dim_date_sol', count(*) FROM dim_date_sol
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_asm', count(*) FROM dim_asm
UNION ALL SELECT 'dim_tsm', count(*) FROM dim_tsm
UNION ALL SELECT 'dim_route', count(*) FROM dim_route
UNION ALL SELECT 'dim_sales_rep', count(*) FROM dim_sales_rep
UNION ALL SELECT 'relationship_customer_route', count(*) FROM relationship_customer_route
UNION ALL SELECT 'relationship_customer_vendor', count(*) FROM relationship_customer_vendor
UNION ALL SELECT 'relationship', count(*) FROM relationship
UNION ALL SELECT 'fact_visit_plan', count(*) FROM fact_visit_plan
UNION ALL SELECT 'int_sales_settled', count(*) FROM int_sales_settled
UNION ALL SELECT 'fact_sales_settled', count(*) FROM fact_sales_settled
UNION ALL SELECT 'detailed_sales_product', count(*) FROM detailed_sales_product
UNION ALL SELECT 'fact_sales_settled_cumulative', count(*) FROM fact_sales_settled_cumulative
UNION ALL SELECT 'daily_service_customer', count(*) FROM daily_service_customer
UNION ALL SELECT 'daily_active_customer', count(*) FROM daily_active_customer
UNION ALL SELECT 'daily_achieve_segment', count(*) FROM daily_achieve_segment
UNION ALL SELECT 'daily_achieve_ranking', count(*) FROM daily_achieve_ranking
UNION ALL SELECT 'daily_customer_performance', count(*) FROM daily_customer_performance
