"""Registry of all batch jobs.

A job takes ``(spark, source_dir)``, optionally ``target_dir`` and ``run_date``, and returns a
DataFrame.
"""

from routemart.incremental.product_history import dim_product_merge
from routemart.incremental.restatement import customer_mtd_restatement
from routemart.learning.demand import weekly_demand_forecast
from routemart.learning.lapse import customer_lapse_model
from routemart.learning.ranking_outlook import month_end_ranking_model
from routemart.learning.recommendations import product_recommendations
from routemart.learning.segments import customer_mix_clusters
from routemart.models.bridges import (
    relationship,
    relationship_customer_route,
    relationship_customer_vendor,
)
from routemart.models.build import warehouse_build
from routemart.models.lookups import (
    dim_area,
    dim_channel,
    dim_channel_group,
    dim_date_sol,
    dim_ranking,
    dim_region,
    dim_sku_group,
    dim_subchannel,
)
from routemart.models.mart import sales_volume_mart
from routemart.models.parties import customer_history_as_known, dim_customer, dim_vendor
from routemart.models.products import (
    dim_product,
    dim_product_null_safe,
    product_listing_history,
)
from routemart.models.progress import achieve_segment_count_once, attainment_shortfall
from routemart.models.publishing import catalog_publish
from routemart.models.sales import (
    detailed_sales_product,
    fact_sales_settled,
    int_sales_settled,
    sales_corrected_lines,
    sales_enriched,
    sales_latest_lines,
)
from routemart.models.sales_force import (
    dim_asm,
    dim_asm_null_safe,
    dim_route,
    dim_route_null_safe,
    dim_sales_rep,
    dim_sales_rep_null_safe,
    dim_tsm,
    dim_tsm_null_safe,
    org_chart_daily,
    sales_force_history,
)
from routemart.models.service import daily_service_customer
from routemart.models.star import sales_star_publish
from routemart.models.to_date import (
    daily_active_customer,
    fact_sales_settled_cumulative,
    sales_cumulative_count_once,
    served_sales_to_date,
)
from routemart.models.visits import fact_visit_plan, visit_plan_history
from routemart.planning.network import (
    duplicate_outlet_clusters,
    nearest_vendor,
    supply_territories,
)
from routemart.planning.rebalancing import route_rebalancing
from routemart.quality.inflation import scorecard_inflation_audit
from routemart.quality.profiling import orphan_code_audit, source_profile
from routemart.quality.reconciliation import sales_reconciliation, visit_plan_exclusions
from routemart.quality.versions import (
    org_chart_conflicts,
    surrogate_key_audit,
    version_interval_audit,
)
from routemart.reports.field_force import (
    new_customers_vs_target,
    route_month_scorecard,
    sales_force_rollup,
    visit_strike_rate,
)
from routemart.reports.master_data import (
    customer_attribute_changes,
    customer_point_in_time,
    ranking_migration,
)
from routemart.reports.retention import customer_cohort_retention
from routemart.reports.sales import (
    approx_order_value_quantiles,
    customer_abc_classes,
    off_vendor_sales,
    region_sales_as_was_as_is,
    top_products_by_region,
)
from routemart.reports.time_series import (
    approx_rolling_reach,
    customer_rolling_sales,
    customer_status_spells,
    daily_open_receivables,
)

__all__ = sorted(name for name, job in globals().items() if callable(job))
