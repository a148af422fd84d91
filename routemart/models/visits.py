"""Visit plan validation, daily due visits and plan history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, VALIDITY
from routemart.functions.measures import flag
from routemart.models.bridges import three_way_bridge
from routemart.models.parties import customer_versions, get_party_records
from routemart.models.sales_force import build_route_versions
from routemart.operators.day_sets import sessionize_days
from routemart.operators.fiscal import (
    split_at_month_ends,
    explode_days_by_month,
    with_calendar,
)
from routemart.operators.intervals import (
    merge_intervals,
    lookup_version,
    drop_empty_intervals,
    overlap_join,
    temporal_left_join,
)
from routemart.plans import Warehouse, model
from routemart.settings import MAX_EXPORT_STEP_DAYS, PLAN_CUSTOMER_PREFIX
from routemart.sources.catalog import DIM_DATE, USER_CHANGELOG, VISIT_PLAN_APPEND

WEEKDAY_FLAGS = (
    "visitmonday",
    "visittuesday",
    "visitwednesday",
    "visitthursday",
    "visitfriday",
    "visitsaturday",
    "visitsunday",
)
HAS_WEEKDAY = " OR ".join(f"{name} = '1'" for name in WEEKDAY_FLAGS)
ASSIGNMENT_KEY = ("customer_code", "route_code")


def normalize_plan_exports(exports: DataFrame) -> DataFrame:
    """Map plans to warehouse column names and customer codes, with the export date as ``d_date``."""
    return exports.selectExpr(
        "__export_date AS d_date",
        f"'{PLAN_CUSTOMER_PREFIX}' || customerid AS customer_code",
        "routeid AS route_code",
        "frequency",
        "starting_week_visit",
        *WEEKDAY_FLAGS,
        "active",
    )


def filter_valid_plans(exports: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return distinct plans with a weekday flag set and a matching route assignment that day."""
    plans = normalize_plan_exports(exports).filter(HAS_WEEKDAY).distinct()
    return lookup_version(plans, assignments, ASSIGNMENT_KEY, "d_date", "left_semi")


@model("visit_plan_spells", VISIT_PLAN_APPEND, stored=True)
def build_plan_intervals(exports: DataFrame) -> DataFrame:
    """Collapse the export log to one row per plan and interval of consecutive export dates."""
    plans = normalize_plan_exports(exports)
    return sessionize_days(plans, plans.drop("d_date").columns, "d_date").drop(
        "day_count"
    )


@model("route_assignments", USER_CHANGELOG)
def build_route_assignments(changelog: DataFrame) -> DataFrame:
    """Build disjoint intervals per customer and route, including inactive customers."""
    customers = get_party_records(changelog, "customer").withColumnRenamed(
        "routeid", "route_code"
    )
    return merge_intervals(customers, ASSIGNMENT_KEY)


@model(
    "assignment_relationships",
    build_plan_intervals,
    build_route_assignments,
    customer_versions,
    build_route_versions,
    three_way_bridge,
    stored=True,
)
def resolve_assignment_relationships(
    plans: DataFrame,
    assignments: DataFrame,
    customers: DataFrame,
    routes: DataFrame,
    bridge: DataFrame,
) -> DataFrame:
    """Resolve assignments to a nullable ``rel_code`` per combination of overlapping versions.

    Only assignments referenced by a plan are resolved. This limits join fan-out for customers with
    many versions, each of which would otherwise be paired with each of the customer's routes.
    """
    plan_keys = plans.select(*ASSIGNMENT_KEY).distinct()
    surrogate_keys = ["customer_code_sid", "route_code_sid"]
    customers = drop_empty_intervals(customers).select(
        "customer_code", "customer_code_sid", *VALIDITY
    )
    routes = routes.select("route_code", "route_code_sid", *VALIDITY)
    joined = overlap_join(
        assignments.join(plan_keys, [*ASSIGNMENT_KEY]), customers, ["customer_code"]
    )
    joined = temporal_left_join(joined, routes, ["route_code"])
    joined = temporal_left_join(
        joined, bridge.select(*surrogate_keys, "rel_code", *VALIDITY), surrogate_keys
    )
    return joined.drop(*surrogate_keys)


@model(
    "fact_visit_plan",
    build_plan_intervals,
    resolve_assignment_relationships,
    dated_by="d_date",
    laid_out=True,
)
def build_visit_plans(plans: DataFrame, relationships: DataFrame) -> DataFrame:
    """Build daily rows for plans with a weekday flag set and a matching route assignment that day."""
    friday_first_flags = WEEKDAY_FLAGS[4:] + WEEKDAY_FLAGS[:4]
    resolved = overlap_join(plans.filter(HAS_WEEKDAY), relationships, ASSIGNMENT_KEY)
    return explode_days_by_month(split_at_month_ends(resolved)).select(
        "d_date",
        "rel_code",
        "frequency",
        "starting_week_visit",
        *friday_first_flags,
        "active",
    )


def get_due_visits(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row for each active plan with a visit due on its export date."""
    flagged_today = f"element_at(array({', '.join(WEEKDAY_FLAGS)}), day_week) = '1'"
    due_this_week = """
        CASE WHEN frequency IN ('2', '4') AND starting_week_visit IN ('1', '2', '3', '4')
             THEN pmod(week - try_cast(starting_week_visit AS int), try_cast(frequency AS int)) = 0
             ELSE true END"""
    plans = (
        normalize_plan_exports(exports)
        .filter("active = '1'")
        .dropna(subset=list(ASSIGNMENT_KEY))
    )
    return (
        with_calendar(plans, calendar, "d_date", "week", "day_week")
        .filter(f"{flagged_today} AND {due_this_week}")
        .select("d_date", *ASSIGNMENT_KEY)
    )


@model("planned_visits", VISIT_PLAN_APPEND, DIM_DATE)
def get_distinct_due_visits(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    return get_due_visits(exports, calendar).distinct()


@model("visit_plan_history", VISIT_PLAN_APPEND)
def build_plan_versions(exports: DataFrame) -> DataFrame:
    plan_cols = exports.drop("__export_date").columns
    latest_export_date = exports.agg(F.max("__export_date")).scalar()
    return (
        sessionize_days(exports, plan_cols, "__export_date", MAX_EXPORT_STEP_DAYS)
        .withColumn("is_current", flag(F.col(END) == latest_export_date))
        .withColumnsRenamed(
            {START: "start_date", END: "end_date", "day_count": "export_days"}
        )
    )


def fact_visit_plan(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the daily fact table of valid visit plans with their relationship codes."""
    return Warehouse(spark, source_dir, **options).publish(build_visit_plans)


def visit_plan_history(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Collapse the daily plan exports into validity intervals for each plan."""
    return Warehouse(spark, source_dir, **options).frame(build_plan_versions)
