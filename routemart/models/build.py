"""Build all published warehouse tables in a single run."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routemart.models import (
    attainment,
    bridges,
    lookups,
    parties,
    products,
    sales,
    sales_force,
    scorecard,
    service,
    to_date,
    visits,
)
from routemart.operators.frames import union
from routemart.plans import Warehouse

PUBLISHED = (
    lookups.areas,
    lookups.regions,
    lookups.channels,
    lookups.channel_groups,
    lookups.subchannels,
    lookups.rankings,
    lookups.product_groups,
    lookups.service_calendar,
    parties.customer_versions,
    parties.vendor_versions,
    products.product_versions,
    sales_force.build_area_manager_versions,
    sales_force.build_territory_manager_versions,
    sales_force.build_route_versions,
    sales_force.build_rep_versions,
    bridges.route_bridge,
    bridges.vendor_bridge,
    bridges.three_way_bridge,
    visits.build_visit_plans,
    sales.build_settled_sales,
    sales.select_order_headers,
    sales.select_order_details,
    to_date.build_cumulative_sales,
    service.build_service_list,
    to_date.build_daily_active_customers,
    attainment.achieved_segments,
    attainment.achieved_rankings,
    scorecard.scorecard,
)


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_date: date | None = None,
    models: Collection[str] | None = None,
    force: bool = False,
) -> DataFrame:
    """Build all published tables, or only those named in ``models``, and return their row counts.

    Tables that are already up to date in ``target_dir`` are skipped unless ``force`` is set, so
    rerunning the job resumes an interrupted build.
    """
    unknown = set(models or ()) - {model.name for model in PUBLISHED}
    if unknown:
        raise ValueError(f"no such models: {', '.join(sorted(unknown))}")
    selected_models = [
        model for model in PUBLISHED if not models or model.name in models
    ]
    warehouse = Warehouse(spark, source_dir, target_dir, run_date)
    warehouse.build(*selected_models, force=force)
    return union(
        *(
            warehouse.store.read(name).selectExpr(
                f"'{name}' AS model", "count(*) AS row_count"
            )
            for name in (model.name for model in selected_models)
        )
    )
