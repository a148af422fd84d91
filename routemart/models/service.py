"""The service list: customers served each day, with their vendor, route and profile.

The list rarely changes between days, so it and its downstream models are stored as date intervals.
Daily rows are generated only when a daily table is written, and are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, VALIDITY, extract_natural_key
from routemart.models.bridges import three_way_bridge
from routemart.models.lookups import (
    FROZEN_DAYS_BEFORE_MONTH_END,
    channels,
    rankings,
    service_calendar,
    subchannels,
)
from routemart.models.parties import customer_versions
from routemart.models.sales_force import build_route_versions
from routemart.models.visits import ASSIGNMENT_KEY, HAS_WEEKDAY, normalize_plan_exports
from routemart.operators.day_sets import sessionize_days
from routemart.operators.fiscal import MONTH_KEY, explode_days_by_month, with_calendar
from routemart.operators.frames import explode_variants
from routemart.operators.intervals import (
    merge_intervals,
    sum_over_intervals,
    drop_empty_intervals,
    overlap_join,
)
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, VISIT_PLAN_APPEND

CUSTOMER_MONTH_KEY = ("customer_code", *MONTH_KEY)
# Columns that determine which assortment rules apply to a served customer.
PROFILE_COLUMNS = ("region_code", "channel_code", "ranking_code")
SERVICE_COLUMNS = (
    "region_code",
    "ranking_code",
    "channel_code",
    "customer_code",
    "vendor_code",
    "route_code",
)
PLAN_INTERVAL_KEY = (*ASSIGNMENT_KEY, *MONTH_KEY, "eomonth")


@model("active_plan_runs", VISIT_PLAN_APPEND, DIM_DATE, stored=True)
def build_active_plan_intervals(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build active plan intervals per customer and route, excluding each month's last week."""
    plans = normalize_plan_exports(exports).filter(f"active = '1' AND ({HAS_WEEKDAY})")
    with_month = with_calendar(
        plans, calendar.filter("is_last_week = 0"), "d_date", *MONTH_KEY, "eomonth"
    )
    return sessionize_days(with_month, PLAN_INTERVAL_KEY, "d_date").drop("day_count")


@model(
    "serviceable_relationships",
    three_way_bridge,
    customer_versions,
    build_route_versions,
    subchannels,
    channels,
    rankings,
)
def get_serviceable_relationships(
    bridge: DataFrame,
    customers: DataFrame,
    routes: DataFrame,
    outlet_types: DataFrame,
    known_channels: DataFrame,
    known_rankings: DataFrame,
) -> DataFrame:
    """Return relationships on active routes for active customers with a known channel and ranking."""
    eligible_customers = (
        customers.filter("isactive = '1'")
        .join(known_rankings, "ranking_code", "left_semi")
        .join(outlet_types, "sub_channel_code")
        .join(known_channels, "channel_code", "left_semi")
        .select("customer_code_sid", "customer_code", *PROFILE_COLUMNS)
    )
    return (
        drop_empty_intervals(bridge)
        .join(routes.filter("is_active = 'Yes'"), "route_code_sid", "left_semi")
        .join(eligible_customers, "customer_code_sid")
        .withColumns(
            {
                key: extract_natural_key(f"{key}_sid")
                for key in ("vendor_code", "route_code")
            }
        )
        .select(*SERVICE_COLUMNS, *VALIDITY)
    )


@model(
    "listed_spells",
    build_active_plan_intervals,
    get_serviceable_relationships,
    stored=True,
)
def build_listing_intervals(plans: DataFrame, relationships: DataFrame) -> DataFrame:
    """Build, per month, the export date intervals in which each service row has an active plan."""
    listings = overlap_join(plans, relationships, ASSIGNMENT_KEY)
    return merge_intervals(listings, [*SERVICE_COLUMNS, *MONTH_KEY, "eomonth"])


def to_served_intervals(listings: DataFrame) -> DataFrame:
    """Convert export date intervals to service date intervals.

    Each list applies on its export date. The freeze date's list also covers the month's last week.
    """
    freeze_date = f"date_sub(eomonth, {FROZEN_DAYS_BEFORE_MONTH_END})"
    covers_freeze_date = f"{START} <= {freeze_date} AND {END} >= {freeze_date}"
    last_week = {
        START: f"if({covers_freeze_date}, date_sub(eomonth, 6), NULL)",
        END: "eomonth",
    }
    return drop_empty_intervals(explode_variants(listings, {}, last_week))


@model("listed_customer_spans", build_listing_intervals)
def count_service_rows_by_interval(spells: DataFrame) -> DataFrame:
    """Return each customer's listing intervals with their ``service_rows`` count."""
    rows = spells.withColumn("service_rows", F.lit(1))
    counts = sum_over_intervals(
        rows, [*CUSTOMER_MONTH_KEY, "eomonth"], ["service_rows"]
    )
    return counts.filter("service_rows > 0")


@model(
    "daily_service_customer",
    build_listing_intervals,
    service_calendar,
    dated_by="d_date",
    laid_out=True,
)
def build_service_list(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    week_cols = ["week", "eoweek", "is_last_week"]
    daily_rows = explode_days_by_month(to_served_intervals(spells))
    daily_rows = with_calendar(daily_rows, calendar, "d_date", *week_cols, "sol_date")
    return daily_rows.selectExpr(
        *MONTH_KEY,
        *week_cols,
        "d_date",
        "sol_date",
        *SERVICE_COLUMNS,
        "1 AS is_service",
    )


def daily_service_customer(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the daily list of served customers, frozen during each month's last week."""
    return Warehouse(spark, source_dir, **options).publish(build_service_list)
