"""Reconcile exported sales rows and visit plans, classifying each as used or excluded by a check.

All lookups use non-overlapping intervals, so the counts add up to the source totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import VALIDITY, extract_natural_key
from routemart.functions.measures import MONEY, to_money, sales_totals, total_money
from routemart.models.bridges import three_way_bridge, vendor_bridge
from routemart.models.parties import get_party_records
from routemart.models.products import product_versions
from routemart.models.sales import LINE_KEY, RECENCY_COLUMNS, normalize_sales_exports
from routemart.models.sales_force import build_route_versions
from routemart.models.visits import (
    ASSIGNMENT_KEY,
    HAS_WEEKDAY,
    build_plan_intervals,
    build_route_assignments,
)
from routemart.operators.fiscal import explode_days, with_calendar
from routemart.operators.frames import explode_variants
from routemart.operators.intervals import (
    merge_intervals,
    sum_over_intervals,
    lookup_version,
    temporal_left_join,
)
from routemart.operators.latest import get_latest_per_key
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, SALES_DATA, USER_CHANGELOG


def _build_flagged_coverage(
    versions: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    return merge_intervals(versions, keys).withColumn(flag_col, F.lit(True))


@model("customer_coverage", USER_CHANGELOG, stored=True)
def build_customer_coverage(changelog: DataFrame) -> DataFrame:
    return _build_flagged_coverage(
        get_party_records(changelog, "customer"), ["customer_code"], "has_customer"
    )


@model("supply_coverage", build_customer_coverage, vendor_bridge, stored=True)
def build_supply_coverage(customers: DataFrame, bridge: DataFrame) -> DataFrame:
    keyed_bridge = bridge.withColumn(
        "customer_code", extract_natural_key("customer_code_sid")
    )
    vendor_coverage = _build_flagged_coverage(
        keyed_bridge, ["customer_code"], "has_vendor"
    )
    return temporal_left_join(customers, vendor_coverage, ["customer_code"])


@model("product_coverage", product_versions, stored=True)
def build_product_coverage(products: DataFrame) -> DataFrame:
    return _build_flagged_coverage(products, ["product_code"], "has_product")


@model(
    "sales_reconciliation",
    SALES_DATA,
    DIM_DATE,
    build_supply_coverage,
    build_product_coverage,
)
def classify_sales_outcomes(
    exports: DataFrame, calendar: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate exported sales rows by vendor and outcome.

    Superseded totals are derived by subtracting each order line's latest row from its totals.
    """
    line_totals = [F.count("*").alias("all_rows"), total_money("nsr").alias("all_nsr")]
    lines = get_latest_per_key(
        normalize_sales_exports(exports), LINE_KEY, RECENCY_COLUMNS, *line_totals
    )
    lines = with_calendar(lines, calendar, "order_date", "true AS has_day", how="left")
    lines = lookup_version(lines, customers, ["customer_code"], "order_date")
    lines = lookup_version(lines, products, ["product_code"], "order_date")
    outcome = """
        CASE WHEN has_day IS NULL THEN 'no_calendar_day'
             WHEN has_customer IS NULL THEN 'no_customer'
             WHEN has_vendor IS NULL THEN 'no_vendor_bridge'
             WHEN has_product IS NULL THEN 'no_product'
             ELSE 'attributed' END"""
    latest = {"outcome": outcome, "row_count": "1L"}
    superseded = {
        "outcome": "'superseded'",
        "row_count": "all_rows - 1",
        "quantity": "quantity * (all_rows - 1)",
        "nsr": f"CAST(all_nsr - nsr AS {MONEY})",
    }
    return (
        explode_variants(lines.withColumn("nsr", to_money("nsr")), latest, superseded)
        .filter("row_count > 0")
        .groupBy("vendor_code", "outcome")
        .agg(F.sum("row_count").alias("row_count"), *sales_totals())
    )


@model(
    "assignment_coverage",
    build_route_assignments,
    three_way_bridge,
    build_route_versions,
    stored=True,
)
def build_assignment_coverage(
    assignments: DataFrame, bridge: DataFrame, routes: DataFrame
) -> DataFrame:
    keyed_bridge = bridge.withColumns(
        {key: extract_natural_key(f"{key}_sid") for key in ASSIGNMENT_KEY}
    )
    relationship_coverage = _build_flagged_coverage(
        keyed_bridge, ASSIGNMENT_KEY, "has_relationship"
    )
    route_coverage = _build_flagged_coverage(
        routes.filter("is_active = 'Yes'"), ["route_code"], "route_in_use"
    )
    flagged_assignments = assignments.withColumn("on_route", F.lit(True))
    with_relationships = temporal_left_join(
        flagged_assignments, relationship_coverage, ASSIGNMENT_KEY
    )
    return temporal_left_join(with_relationships, route_coverage, ["route_code"])


@model(
    "visit_plan_exclusions",
    build_plan_intervals,
    build_customer_coverage,
    build_assignment_coverage,
)
def classify_plan_outcomes(
    plans: DataFrame, customers: DataFrame, assignments: DataFrame
) -> DataFrame:
    plans = temporal_left_join(plans, customers, ["customer_code"])
    plans = temporal_left_join(plans, assignments, ASSIGNMENT_KEY)
    outcome = f"""
        CASE WHEN has_customer IS NULL THEN 'unknown_customer'
             WHEN on_route IS NULL THEN 'wrong_route'
             WHEN ({HAS_WEEKDAY}) IS NOT TRUE THEN 'no_weekday'
             WHEN active IS DISTINCT FROM '1' THEN 'plan_inactive'
             WHEN has_relationship IS NULL THEN 'no_relationship'
             WHEN route_in_use IS NULL THEN 'route_unused'
             ELSE 'usable' END AS outcome"""
    classified = plans.selectExpr(
        "route_code AS routeid", outcome, "1 AS plans", *VALIDITY
    )
    counts = sum_over_intervals(classified, ["routeid", "outcome"], ["plans"]).filter(
        "plans > 0"
    )
    return explode_days(counts).selectExpr(
        "d_date AS export_date", "routeid", "outcome", "plans"
    )


def sales_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconcile exported sales rows per vendor as superseded, excluded (by reason) or attributed."""
    return Warehouse(spark, source_dir, **options).frame(classify_sales_outcomes)


def visit_plan_exclusions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count the visit plans that are usable or fail each check, per export and route."""
    return Warehouse(spark, source_dir, **options).frame(classify_plan_outcomes)
