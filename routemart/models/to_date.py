"""Settled month-to-date (MTD) sales of served customers, and their resulting active status.

Running totals are represented as intervals of constant value (``steps``) and matched to the service
list's intervals with overlap joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, VALIDITY
from routemart.functions.measures import MONEY
from routemart.models.bridges import three_way_bridge
from routemart.models.parties import customer_versions
from routemart.models.products import product_versions
from routemart.models.sales import (
    resolve_line_codes,
    deduplicate_customer_product_sales,
    enrich_sales,
)
from routemart.models.service import (
    CUSTOMER_MONTH_KEY,
    to_served_intervals,
    count_service_rows_by_interval,
)
from routemart.operators.day_sets import sessionize_days
from routemart.operators.fiscal import (
    MONTH_KEY,
    clip_to_calendar,
    explode_days,
    explode_days_by_month,
    compute_month_to_date,
    with_calendar,
)
from routemart.operators.intervals import (
    merge_intervals,
    overlap_join,
    temporal_left_join,
)
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, DIM_QTY_CONDITION


def compute_settled_mtd(
    sales: DataFrame, calendar: DataFrame, item_col: str, *measures: str
) -> DataFrame:
    """Compute MTD totals per customer and ``item_col``, including lines once they show as settled."""
    customer_sales = sales.filter("customer_code IS NOT NULL")
    keys = ["customer_code", item_col]
    mtd_totals = compute_month_to_date(
        customer_sales, calendar, keys, measures, "order_date", settled_on="settle_date"
    )
    return mtd_totals.drop("eomonth")


@model("group_quantity_steps", enrich_sales, DIM_DATE)
def compute_group_mtd(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    return compute_settled_mtd(sales, calendar, "sku_group_code", "quantity")


@model("served_sales_to_date", count_service_rows_by_interval, enrich_sales, DIM_DATE)
def build_served_sales(
    listed: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    mtd_totals = compute_settled_mtd(
        sales, calendar, "sku_group_code", "quantity", "nsr"
    )
    intervals = overlap_join(
        to_served_intervals(listed), mtd_totals, CUSTOMER_MONTH_KEY
    )
    return explode_days(intervals.withColumn("nsr", F.col("nsr").cast(MONEY))).select(
        "d_date", "customer_code", "sku_group_code", "quantity", "nsr", "service_rows"
    )


@model(
    "served_relationship_spans",
    count_service_rows_by_interval,
    customer_versions,
    three_way_bridge,
    stored=True,
)
def resolve_served_relationships(
    listed: DataFrame, customers: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return served intervals with a nullable ``rel_code`` per customer row valid on the list date."""
    surrogate_key = "customer_code_sid"
    versions = customers.select("customer_code", surrogate_key, *VALIDITY)
    relationships = temporal_left_join(
        versions, bridge.select(surrogate_key, "rel_code", *VALIDITY), [surrogate_key]
    )
    return to_served_intervals(
        overlap_join(listed, relationships.drop(surrogate_key), ["customer_code"])
    )


@model("product_sales_steps", resolve_line_codes, DIM_DATE)
def compute_product_mtd(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute settled MTD totals per customer and product.

    Deduplication, daily aggregation and running totals share a single shuffle.
    """
    lines = sales.drop(*MONTH_KEY, "week", "eoweek").repartition(
        "customer_code", "product_code"
    )
    return compute_settled_mtd(
        deduplicate_customer_product_sales(lines),
        calendar,
        "product_code",
        "quantity",
        "nsr",
    )


@model(
    "fact_sales_settled_cumulative",
    resolve_served_relationships,
    compute_product_mtd,
    product_versions,
    dated_by="cumulative_date",
    laid_out=True,
)
def build_cumulative_sales(
    served: DataFrame, steps: DataFrame, products: DataFrame
) -> DataFrame:
    """Build daily MTD totals using the product version valid on each reporting date.

    Each sale is counted once per service row.
    """
    products = products.select("product_code", "product_code_sid", *VALIDITY)
    steps = temporal_left_join(steps, products, ["product_code"])
    totals = {
        "quantity_cumulative": F.expr("quantity * service_rows"),
        "nsr_cumulative": F.expr("nsr * service_rows").cast(MONEY),
    }
    intervals = overlap_join(served, steps, CUSTOMER_MONTH_KEY).withColumns(totals)
    return explode_days_by_month(intervals).selectExpr(
        "d_date AS cumulative_date", "rel_code", "product_code_sid", *totals
    )


@model(
    "sales_cumulative_count_once",
    count_service_rows_by_interval,
    compute_product_mtd,
    dated_by="d_date",
    laid_out=True,
)
def build_deduplicated_cumulative_sales(
    listed: DataFrame, steps: DataFrame
) -> DataFrame:
    intervals = overlap_join(to_served_intervals(listed), steps, CUSTOMER_MONTH_KEY)
    daily_rows = explode_days_by_month(
        intervals.withColumn("nsr", F.col("nsr").cast(MONEY))
    )
    return daily_rows.select(
        "d_date", "customer_code", "product_code", "quantity", "nsr"
    )


@model("activity_thresholds", DIM_QTY_CONDITION, DIM_DATE, stored=True)
def build_activity_thresholds(conditions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build disjoint date intervals with their ``conditions`` count and minimum threshold."""
    intervals = conditions.withColumnsRenamed({"start_date": START, "end_date": END})
    daily_thresholds = (
        with_calendar(
            explode_days(clip_to_calendar(intervals, calendar)),
            calendar,
            "d_date",
            *MONTH_KEY,
        )
        .groupBy(*MONTH_KEY, "d_date")
        .agg(
            F.count("*").alias("conditions"), F.min("qty_condition").alias("threshold")
        )
    )
    return sessionize_days(
        daily_thresholds, [*MONTH_KEY, "conditions", "threshold"], "d_date"
    ).drop("day_count")


def _find_intervals_meeting_threshold(
    listed: DataFrame, steps: DataFrame, thresholds: DataFrame, score_sql: str
) -> DataFrame:
    """Find intervals where a served customer's ``score_sql`` meets the threshold in any product group."""
    # Safe to broadcast: there is at most one threshold interval per calendar day.
    served = overlap_join(
        to_served_intervals(listed), F.broadcast(thresholds), MONTH_KEY
    )
    qualifying_intervals = overlap_join(served, steps, CUSTOMER_MONTH_KEY).filter(
        f"{score_sql} >= threshold"
    )
    return merge_intervals(qualifying_intervals, CUSTOMER_MONTH_KEY)


@model(
    "active_spells",
    count_service_rows_by_interval,
    compute_group_mtd,
    build_activity_thresholds,
)
def build_active_intervals(
    listed: DataFrame, steps: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Build active intervals, multiplying quantity by each day's service row and condition counts."""
    return _find_intervals_meeting_threshold(
        listed, steps, thresholds, "quantity * service_rows * conditions"
    )


@model(
    "active_spells_count_once",
    count_service_rows_by_interval,
    compute_group_mtd,
    build_activity_thresholds,
)
def build_deduplicated_active_intervals(
    listed: DataFrame, steps: DataFrame, thresholds: DataFrame
) -> DataFrame:
    return _find_intervals_meeting_threshold(listed, steps, thresholds, "quantity")


@model(
    "daily_active_customer", build_active_intervals, dated_by="d_date", laid_out=True
)
def build_daily_active_customers(spells: DataFrame) -> DataFrame:
    return explode_days_by_month(spells).selectExpr(
        "d_date", "customer_code", "1 AS is_active"
    )


def served_sales_to_date(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each served customer's settled MTD sales per day and product group."""
    return Warehouse(spark, source_dir, **options).frame(build_served_sales)


def fact_sales_settled_cumulative(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish settled MTD quantity and revenue per service date, customer and product."""
    return Warehouse(spark, source_dir, **options).publish(build_cumulative_sales)


def sales_cumulative_count_once(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish MTD sales by natural key, without double counting across versions or service rows."""
    return Warehouse(spark, source_dir, **options).publish(
        build_deduplicated_cumulative_sales
    )


def daily_active_customer(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish, per day, the served customers who meet the quantity threshold in any product group."""
    return Warehouse(spark, source_dir, **options).publish(build_daily_active_customers)
