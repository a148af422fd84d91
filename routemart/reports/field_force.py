"""Performance reports for routes, sales reps and their managers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.measures import sales_totals
from routemart.models.attainment import achievers_on
from routemart.models.parties import customer_timeline, customer_versions
from routemart.models.rules import required_groups
from routemart.models.sales import ORDER_KEY, filter_purchases
from routemart.models.sales_force import build_daily_org_chart
from routemart.models.service import to_served_intervals, build_listing_intervals
from routemart.models.to_date import build_active_intervals, compute_group_mtd
from routemart.models.visits import get_distinct_due_visits
from routemart.operators.fiscal import (
    MONTH_KEY,
    filter_month_end_rows,
    filter_month_end_intervals,
    with_calendar,
)
from routemart.operators.frames import null_safe_join, prepare_for_skew_join, union
from routemart.operators.intervals import lookup_version
from routemart.operators.latest import get_latest_per_key
from routemart.plans import Warehouse, model
from routemart.reports.sales import with_fiscal_month
from routemart.sources.catalog import ASSESSMENT_CONDITION_MAPPING, DIM_DATE, SALES_DATA

HIERARCHY_COLUMNS = ("asm_code", "tsm_code", "sales_rep_code")
# Rollup level names, indexed by the number of hierarchy columns in the grouping set.
ROLLUP_LEVELS = ("total", "asm", "tsm", "rep")


@model(
    "sales_force_rollup", with_fiscal_month, customer_timeline, build_daily_org_chart
)
def compute_hierarchy_totals(
    lines: DataFrame, timeline: DataFrame, org: DataFrame
) -> DataFrame:
    orders = lines.groupBy(*MONTH_KEY, *ORDER_KEY, "order_date").agg(*sales_totals())
    route_hierarchy = get_latest_per_key(
        org, ["d_date", "route_id"], HIERARCHY_COLUMNS
    ).withColumnsRenamed({"d_date": "order_date", "route_id": "routeid"})
    grouping_sets = [
        [*MONTH_KEY, *HIERARCHY_COLUMNS[:depth], *ORDER_KEY]
        for depth in range(len(ROLLUP_LEVELS))
    ]
    level = F.get(F.lit(list(reversed(ROLLUP_LEVELS))), F.bit_count(F.grouping_id()))
    group_keys = [*MONTH_KEY, "level", *HIERARCHY_COLUMNS]
    # Each order has one customer, so aggregating by order, then customer, gives both distinct counts.
    return (
        lookup_version(orders, timeline, ["customer_code"], "order_date")
        .join(prepare_for_skew_join(route_hierarchy), ["order_date", "routeid"], "left")
        .groupingSets(grouping_sets, *MONTH_KEY, *HIERARCHY_COLUMNS, *ORDER_KEY)
        .agg(level.alias("level"), *sales_totals())
        .groupBy(*group_keys, "customer_code")
        .agg(*sales_totals(), F.count("*").alias("order_count"))
        .groupBy(*group_keys)
        .agg(
            *sales_totals(),
            F.count("customer_code").alias("customers"),
            F.sum("order_count").alias("order_count"),
        )
        .select(
            *MONTH_KEY,
            "level",
            *HIERARCHY_COLUMNS,
            "quantity",
            "nsr",
            "customers",
            "order_count",
        )
    )


@model(
    "new_customers_vs_target",
    customer_versions,
    customer_timeline,
    build_daily_org_chart,
    DIM_DATE,
)
def compute_customer_acquisition(
    customers: DataFrame, timeline: DataFrame, org: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count new customers per route and fiscal month and compare them with the target.

    A new customer is attributed to the route it is active on at the end of its first month.
    """
    creation_dates = customers.groupBy("customer_code").agg(
        F.min("create_date").alias("created")
    )
    creation_dates = with_calendar(
        creation_dates, calendar, "created", *MONTH_KEY, "eomonth"
    )
    new_customers = (
        lookup_version(creation_dates, timeline, ["customer_code"], "eomonth", "inner")
        .filter("isactive = '1'")
        .selectExpr(*MONTH_KEY, "routeid AS route_code", "customer_code")
    )
    targets = filter_month_end_rows(org, calendar).selectExpr(
        *MONTH_KEY,
        "route_id AS route_code",
        r"try_cast(regexp_substr(target_new_customer, r'\A\d{1,9}\z') AS int) AS target",
    )
    return (
        union(new_customers, targets)
        .filter("route_code IS NOT NULL")
        .groupBy(*MONTH_KEY, "route_code")
        .agg(
            F.max("target").alias("target"),
            F.count("customer_code").alias("new_customers"),
        )
        .withColumn("is_met", F.expr("int(new_customers >= target)"))
    )


@model("month_end_service", build_listing_intervals, DIM_DATE)
def get_month_end_service(listed: DataFrame, calendar: DataFrame) -> DataFrame:
    return filter_month_end_intervals(to_served_intervals(listed), calendar)


@model(
    "route_month_results",
    get_month_end_service,
    build_active_intervals,
    compute_group_mtd,
    ASSESSMENT_CONDITION_MAPPING,
    required_groups,
    DIM_DATE,
    stored=True,
)
def compute_route_metrics(
    service: DataFrame,
    active: DataFrame,
    steps: DataFrame,
    mapping: DataFrame,
    groups: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    join_keys = ["d_date", "customer_code"]
    group_keys = [*MONTH_KEY, "region_code", "route_code"]
    active = filter_month_end_intervals(active, calendar).selectExpr(
        *join_keys, "1 AS is_active"
    )
    return (
        service.select(*join_keys, *group_keys)
        .distinct()
        .join(active, join_keys, "left")
        .join(achievers_on(service, steps, mapping, groups), join_keys, "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("served"),
            F.count("is_active").alias("active"),
            F.count("achieved").alias("achieving"),
        )
        .selectExpr(
            "*",
            "active / served AS active_rate",
            "achieving / served AS achieving_rate",
        )
    )


@model("route_month_scorecard", compute_route_metrics)
def rank_routes(results: DataFrame) -> DataFrame:
    """Rank routes by active rate within each region and fiscal month.

    Tied routes share a rank, so only each region's distinct rates need to be sorted.
    """
    partition_keys = [*MONTH_KEY, "region_code"]
    higher_rates_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(F.desc("active_rate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum(F.count("*")).over(higher_rates_window)) + 1).cast("int")
    ranks = results.groupBy(*partition_keys, "active_rate").agg(
        rank.alias("region_rank")
    )
    return null_safe_join(
        results, prepare_for_skew_join(ranks), [*partition_keys, "active_rate"], "inner"
    )


@model("visit_strike_rate", get_distinct_due_visits, SALES_DATA, DIM_DATE)
def compute_strike_rates(
    visits: DataFrame, exports: DataFrame, calendar: DataFrame
) -> DataFrame:
    order_days = filter_purchases(exports).selectExpr(
        "customer_code", "order_date AS d_date", "1 AS ordered"
    )
    return (
        with_calendar(visits, calendar, "d_date", "eoweek")
        .join(order_days.distinct(), ["customer_code", "d_date"], "left")
        .groupBy("route_code", "eoweek")
        .agg(
            F.count("*").alias("planned"),
            F.count("ordered").alias("productive"),
            F.count_distinct("customer_code").alias("customers"),
        )
        .withColumn("strike_rate", F.expr("productive / planned"))
    )


def sales_force_rollup(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Roll up monthly sales by rep and manager, using the org chart as of each order date."""
    return Warehouse(spark, source_dir, **options).frame(compute_hierarchy_totals)


def new_customers_vs_target(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compare each route's newly created customers per fiscal month with its published target."""
    return Warehouse(spark, source_dir, **options).frame(compute_customer_acquisition)


def route_month_scorecard(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each route's month-end served, active and achieving customers and its regional rank."""
    return Warehouse(spark, source_dir, **options).frame(rank_routes)


def visit_strike_rate(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the share of planned visits with a same-day order, per route and fiscal week."""
    return Warehouse(spark, source_dir, **options).frame(compute_strike_rates)
