"""Monthly sales by region, vendor, product and customer. Each order line counts exactly once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END, START
from routemart.functions.measures import MONEY, to_money, sales_totals, total_money
from routemart.models.parties import customer_timeline
from routemart.models.sales import ORDER_KEY, get_latest_lines
from routemart.operators.fiscal import MONTH_KEY, with_calendar
from routemart.operators.frames import null_safe_join
from routemart.operators.intervals import lookup_version
from routemart.operators.ranking import with_running_totals
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE

TOP_N = 10
# A customer qualifies for a class if higher-ranked customers total less than this % of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@model("fiscal_sales_lines", get_latest_lines, DIM_DATE)
def with_fiscal_month(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the fiscal month to each order line, dropping lines ordered outside the calendar."""
    return with_calendar(lines, calendar, "order_date", *MONTH_KEY)


@model("sales_lines_as_ordered", with_fiscal_month, customer_timeline)
def join_customers_as_of_order(lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join customer attributes as of the order date, with nulls where no version matches."""
    return lookup_version(lines, timeline, ["customer_code"], "order_date")


@model("region_sales_as_was_as_is", join_customers_as_of_order, customer_timeline)
def compare_historical_and_current_sales(
    lines: DataFrame, timeline: DataFrame, run_date: date
) -> DataFrame:
    current = timeline.filter(
        F.lit(run_date).between(F.col(START), F.col(END))
    ).selectExpr("customer_code", "region AS region_now", "ranking AS ranking_now")
    historical_keys = [*MONTH_KEY, "region_then", "ranking_then"]
    return (
        lines.withColumnsRenamed({"region": "region_then", "ranking": "ranking_then"})
        .groupBy(*historical_keys, "customer_code")
        .agg(F.count("*").alias("line_count"), *sales_totals())
        .join(current, "customer_code", "left")
        .groupBy(*historical_keys, "region_now", "ranking_now")
        .agg(F.sum("line_count").alias("line_count"), *sales_totals())
    )


@model("off_vendor_sales", join_customers_as_of_order)
def aggregate_off_vendor_sales(lines: DataFrame) -> DataFrame:
    group_keys = [*MONTH_KEY, "assigned_vendor", "selling_vendor"]
    return (
        lines.withColumnsRenamed(
            {"vendorid": "assigned_vendor", "vendor_code": "selling_vendor"}
        )
        .filter("assigned_vendor != selling_vendor")
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("customer_code").alias("customers"),
            F.count_distinct("customer_code", "order_no").alias("order_count"),
            *sales_totals(),
        )
    )


@model("top_products_by_region", join_customers_as_of_order)
def rank_top_products(lines: DataFrame) -> DataFrame:
    group_keys = [*MONTH_KEY, "region_code"]
    totals = (
        lines.withColumnRenamed("region", "region_code")
        .dropna(subset=["region_code", "product_code"])
        .groupBy(*group_keys, "product_code")
        .agg(*sales_totals())
    )
    ranked = with_running_totals(
        totals, group_keys, [F.desc("nsr"), F.asc("product_code")], place=F.lit(1)
    )
    ranked = ranked.withColumn("place", F.col("place").cast("int"))
    previous_ranks = ranked.selectExpr(
        "if(month = 12, year + 1, year) AS year",
        "month % 12 + 1 AS month",
        "region_code",
        "product_code",
        "place AS previous_place",
    )
    return (
        ranked.filter(F.col("place") <= TOP_N)
        .join(previous_ranks, [*group_keys, "product_code"], "left")
        .select(
            *group_keys, "place", "product_code", "nsr", "quantity", "previous_place"
        )
    )


@model("customer_abc_classes", with_fiscal_month)
def assign_abc_classes(lines: DataFrame) -> DataFrame:
    revenues = (
        lines.filter("customer_code IS NOT NULL")
        .groupBy(*MONTH_KEY, "customer_code")
        .agg(total_money("nsr").alias("nsr"))
        .filter("nsr > 0")
    )
    order_by = [F.desc("nsr"), F.asc("customer_code")]
    ranked = with_running_totals(
        revenues, MONTH_KEY, order_by, place=F.lit(1), held=F.col("nsr")
    )
    ranked = ranked.withColumns(
        {name: to_money(name) for name in ("held", "held_overall")}
    )
    return ranked.selectExpr(
        *(*MONTH_KEY, "customer_code", "nsr", "place"),
        "double(held) / double(held_overall) AS cumulative_share",
        f"""CASE WHEN (held - nsr) * 100 < held_overall * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (held - nsr) * 100 < held_overall * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


@model("approx_order_value_quantiles", with_fiscal_month)
def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate monthly order value quantiles, by vendor and overall.

    The quantile sketch uses doubles, so amounts large enough to lose precision are joined back to
    the orders to recover their exact decimal values.
    """
    group_keys = [*MONTH_KEY, "vendor_code"]
    orders = (
        lines.filter("vendor_code IS NOT NULL")
        .groupBy(*MONTH_KEY, *ORDER_KEY)
        .agg(total_money("nsr").alias("value"))
        .withColumn("vendor_code", F.expr("explode(array(vendor_code, NULL))"))
        .withColumn("estimate", F.col("value").cast("double"))
    )
    approx_quantiles = F.percentile_approx(
        "estimate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (
        orders.groupBy(*group_keys)
        .agg(F.count("*").alias("order_count"), approx_quantiles.alias("estimates"))
        .select(
            *group_keys,
            "order_count",
            F.posexplode("estimates").alias("at", "estimate"),
        )
    )
    large_amounts = orders.filter("abs(estimate) >= 1e13").select(
        *group_keys, "estimate", "value"
    )
    value_expr = f"coalesce(value, CAST(estimate AS {MONEY}))"
    return (
        null_safe_join(estimates, large_amounts, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "order_count")
        .agg(
            *(
                F.expr(f"max(if(at = {i}, {value_expr}, NULL)) AS {q}")
                for i, q in enumerate(QUANTILES)
            )
        )
    )


def region_sales_as_was_as_is(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report monthly sales by customer region and ranking, as of both order date and run date."""
    return Warehouse(spark, source_dir, **options).frame(
        compare_historical_and_current_sales
    )


def off_vendor_sales(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report sales not made by the assigned vendor, which the bridge tables misattribute."""
    return Warehouse(spark, source_dir, **options).frame(aggregate_off_vendor_sales)


def top_products_by_region(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List the top ten products by revenue per region and fiscal month, with prior-month rank."""
    return Warehouse(spark, source_dir, **options).frame(rank_top_products)


def customer_abc_classes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Assign customers an ABC class each fiscal month by their cumulative share of revenue."""
    return Warehouse(spark, source_dir, **options).frame(assign_abc_classes)


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month, by vendor and overall."""
    return Warehouse(spark, source_dir, **options).frame(estimate_order_value_quantiles)
