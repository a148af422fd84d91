"""SCD2 dimensions for area managers, territory managers, reps and routes, from the org chart."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, is_current
from routemart.functions.signatures import (
    null_safe_signature,
    concat_signature,
    null_filled_signature,
)
from routemart.operators.fiscal import MONTH_KEY, expand_publications_to_days
from routemart.operators.frames import explode_variants
from routemart.operators.intervals import lookup_version
from routemart.operators.versions import (
    Versioning,
    find_state_intervals,
    select_version_keys,
)
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, MAPPING_AREA_REGION, ORG_CHART

AREA_MANAGERS = Versioning("asm_code", ("asm_name",), concat_signature)
TERRITORY_MANAGERS = Versioning(
    "tsm_code", ("tsm_name", "asm_code_sid"), concat_signature
)
ROUTES = Versioning(
    "route_code",
    ("is_active", "channel", "target_new_customer", "region_code"),
    null_filled_signature,
)
REPS = Versioning(
    "sr_code",
    ("sr_name", "email_sr", "tsm_code_sid", "route_code_sid"),
    concat_signature,
)

# Position attributes and their source org chart columns at each level of the sales hierarchy.
_POSITION_ATTRIBUTES = (
    "name",
    "manager_code",
    "email",
    "route_code",
    *ROUTES.attributes,
)
_POSITION_COLUMN_MAPPINGS = {
    "asm": {"code": "asm_code", "name": "asm_name"},
    "tsm": {"code": "tsm_code", "name": "tsm_name", "manager_code": "asm_code"},
    "rep": {
        "code": "sales_rep_code",
        "name": "sales_rep_name",
        "manager_code": "tsm_code",
        "email": "email",
        "route_code": "route_id_pace",
    },
    "route": {"code": "route_code"} | {name: name for name in ROUTES.attributes},
}


@model("org_chart_days", ORG_CHART, DIM_DATE, stored=False)
def build_daily_org_chart(org_chart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each org chart snapshot to its effective dates; ``map_week`` is the snapshot week."""
    chart_columns = org_chart.drop(*MONTH_KEY, "week").columns
    return expand_publications_to_days(org_chart, calendar).select(
        "d_date", "map_week", *chart_columns
    )


@model("org_chart_daily", ORG_CHART, DIM_DATE)
def build_distinct_daily_org_chart(
    org_chart: DataFrame, calendar: DataFrame
) -> DataFrame:
    return build_daily_org_chart(org_chart.distinct(), calendar)


def _build_scd2_dimension(
    versioning: Versioning, days: DataFrame, run_date: date
) -> DataFrame:
    rows_with_key = days.filter(F.isnotnull(versioning.key))
    return versioning.dimension(versioning.collapse(rows_with_key, "d_date"), run_date)


@model("dim_asm", build_daily_org_chart, stored=True)
def build_area_manager_versions(days: DataFrame, run_date: date) -> DataFrame:
    return _build_scd2_dimension(AREA_MANAGERS, days, run_date)


@model("dim_asm_null_safe", build_daily_org_chart, stored=True)
def build_null_safe_area_manager_versions(days: DataFrame, run_date: date) -> DataFrame:
    return _build_scd2_dimension(
        replace(AREA_MANAGERS, signature=null_safe_signature), days, run_date
    )


@model("territory_manager_days", build_daily_org_chart, build_area_manager_versions)
def build_daily_territory_managers(days: DataFrame, managers: DataFrame) -> DataFrame:
    return lookup_version(
        days, select_version_keys(managers, "asm_code"), ["asm_code"], "d_date"
    )


@model("dim_tsm", build_daily_territory_managers, stored=True)
def build_territory_manager_versions(days: DataFrame, run_date: date) -> DataFrame:
    return _build_scd2_dimension(TERRITORY_MANAGERS, days, run_date)


@model(
    "dim_tsm_null_safe",
    build_daily_org_chart,
    build_null_safe_area_manager_versions,
    stored=True,
)
def build_null_safe_territory_manager_versions(
    days: DataFrame, managers: DataFrame, run_date: date
) -> DataFrame:
    days = build_daily_territory_managers(days, managers)
    return _build_scd2_dimension(
        replace(TERRITORY_MANAGERS, signature=null_safe_signature), days, run_date
    )


def _build_daily_routes(days: DataFrame, regions: DataFrame) -> DataFrame:
    region_codes = regions.selectExpr("region_short_name AS region", "region_code")
    routes = days.withColumnsRenamed(
        {"route_id": "route_code", "is_using": "is_active"}
    )
    return routes.join(region_codes, "region", "left")


@model("dim_route", build_daily_org_chart, MAPPING_AREA_REGION, stored=True)
def build_route_versions(
    days: DataFrame, regions: DataFrame, run_date: date
) -> DataFrame:
    return _build_scd2_dimension(ROUTES, _build_daily_routes(days, regions), run_date)


@model("dim_route_null_safe", build_daily_org_chart, MAPPING_AREA_REGION, stored=True)
def build_null_safe_route_versions(
    days: DataFrame, regions: DataFrame, run_date: date
) -> DataFrame:
    return _build_scd2_dimension(
        replace(ROUTES, signature=null_safe_signature),
        _build_daily_routes(days, regions),
        run_date,
    )


@model(
    "sales_rep_days",
    build_daily_org_chart,
    build_territory_manager_versions,
    build_route_versions,
)
def build_daily_reps(
    days: DataFrame, managers: DataFrame, routes: DataFrame
) -> DataFrame:
    """Join daily rep rows to the manager and planning-system route versions valid that day."""
    reps = days.selectExpr(
        "d_date",
        "sales_rep_code AS sr_code",
        "sales_rep_name AS sr_name",
        "email AS email_sr",
        "tsm_code",
        "route_id_pace AS route_code",
    )
    reps = lookup_version(
        reps, select_version_keys(managers, "tsm_code"), ["tsm_code"], "d_date"
    )
    return lookup_version(
        reps, select_version_keys(routes, "route_code"), ["route_code"], "d_date"
    )


@model("dim_sales_rep", build_daily_reps, stored=True)
def build_rep_versions(days: DataFrame, run_date: date) -> DataFrame:
    return _build_scd2_dimension(REPS, days, run_date)


@model("dim_sales_rep_null_safe", build_daily_reps, stored=True)
def build_null_safe_rep_versions(days: DataFrame, run_date: date) -> DataFrame:
    return _build_scd2_dimension(
        replace(REPS, signature=null_safe_signature), days, run_date
    )


@model("sales_force_history", ORG_CHART, DIM_DATE, MAPPING_AREA_REGION)
def build_position_history(
    org_chart: DataFrame, calendar: DataFrame, regions: DataFrame, run_date: date
) -> DataFrame:
    """Build position history from Monday rows only, since each snapshot covers whole weeks."""
    mondays = _build_daily_routes(
        build_daily_org_chart(org_chart, calendar.filter("day_week = 1")), regions
    )
    null_defaults = dict.fromkeys(_POSITION_ATTRIBUTES, "NULL")
    projections = [
        {"level": f"'{level}'"} | null_defaults | mapping
        for level, mapping in _POSITION_COLUMN_MAPPINGS.items()
    ]
    position_key = ["level", "code"]
    states = explode_variants(mondays, *projections).select(
        *position_key, *_POSITION_ATTRIBUTES, "d_date"
    )
    states = states.filter("code IS NOT NULL")
    return (
        find_state_intervals(states, states, position_key, "d_date")
        .withColumns({START: F.col("first_day"), END: F.date_add("last_day", 6)})
        .select(*position_key, *_POSITION_ATTRIBUTES, START, END, is_current(run_date))
    )


def org_chart_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Expand the twice-monthly org chart snapshots to every fiscal day."""
    return Warehouse(spark, source_dir, **options).frame(build_distinct_daily_org_chart)


def dim_asm(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD2 area sales manager dimension."""
    return Warehouse(spark, source_dir, **options).publish(build_area_manager_versions)


def dim_asm_null_safe(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the area manager dimension with null-safe change detection.

    A null name does not create a new version each day.
    """
    return Warehouse(spark, source_dir, **options).publish(
        build_null_safe_area_manager_versions
    )


def dim_tsm(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD2 territory sales manager dimension, tracking area manager versions."""
    return Warehouse(spark, source_dir, **options).publish(
        build_territory_manager_versions
    )


def dim_tsm_null_safe(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the territory manager dimension with null-safe change detection.

    A missing or unnamed area manager does not create a new version each day.
    """
    return Warehouse(spark, source_dir, **options).publish(
        build_null_safe_territory_manager_versions
    )


def dim_route(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD2 route dimension with each route's region."""
    return Warehouse(spark, source_dir, **options).publish(build_route_versions)


def dim_route_null_safe(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the route dimension, distinguishing null attributes from the string 'Blank'."""
    return Warehouse(spark, source_dir, **options).publish(
        build_null_safe_route_versions
    )


def dim_sales_rep(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD2 sales rep dimension, tracking manager and route versions."""
    return Warehouse(spark, source_dir, **options).publish(build_rep_versions)


def dim_sales_rep_null_safe(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the sales rep dimension with null-safe change detection.

    A null email or manager does not create a new version each day.
    """
    return Warehouse(spark, source_dir, **options).publish(build_null_safe_rep_versions)


def sales_force_history(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish a combined history of managers, reps and routes.

    Missing or conflicting values do not create a new version each day. Levels are linked by natural
    keys, so changes do not cascade between them. Conflicting rows within a snapshot produce
    overlapping versions.
    """
    return Warehouse(spark, source_dir, **options).publish(build_position_history)
