"""Daily time series per customer, vendor and product.

Each uses a sweep-line algorithm: an order, invoice or status interval is added to a running total
when it takes effect and subtracted when it expires. The cost is independent of the rolling window
length, and intervals are exploded into daily rows only in the final step.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START
from routemart.functions.measures import to_money, sales_totals, total_money
from routemart.models.sales import get_latest_lines, filter_purchases
from routemart.models.service import to_served_intervals, build_listing_intervals
from routemart.models.to_date import build_active_intervals
from routemart.operators.day_sets import sessionize_days
from routemart.operators.fiscal import clip_to_calendar, explode_days
from routemart.operators.frames import explode_variants, union
from routemart.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    merge_intervals,
    sum_over_intervals,
    with_prior_max_end,
)
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, SALES_DATA

REACH_WINDOW_DAYS = 28


@model("customer_rolling_sales", get_latest_lines, DIM_DATE)
def compute_rolling_sales(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    daily_sales = (
        lines.dropna(subset=["customer_code", "order_date"])
        .groupBy("customer_code", F.col("order_date").alias(START))
        .agg(*sales_totals())
    )
    end_7d, end_28d = (f"date_add({START}, {days - 1})" for days in (7, 28))
    window_intervals = explode_variants(
        daily_sales,
        {END: START, "orders_today": "1"},
        {END: end_7d, "nsr_7d": "nsr"},
        {END: end_28d, "nsr_28d": "nsr", "qty_28d": "quantity", "order_days_28d": "1"},
    )
    measures = ["orders_today", "nsr_7d", "nsr_28d", "qty_28d", "order_days_28d"]
    totals = sum_over_intervals(window_intervals, ["customer_code"], measures)
    window = Window.partitionBy("customer_code").orderBy(START)
    last_order = F.expr(f"max(if(orders_today > 0, {START}, NULL))").over(window)
    return explode_days(
        clip_to_calendar(totals.withColumn("last_order", last_order), calendar)
    ).select(
        "customer_code",
        "d_date",
        to_money("nsr_7d").alias("nsr_7d"),
        to_money("nsr_28d").alias("nsr_28d"),
        "qty_28d",
        "order_days_28d",
        F.datediff("d_date", "last_order").alias("days_since_order"),
    )


@model("open_invoice_cohorts", get_latest_lines, stored=True)
def build_invoice_cohorts(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by vendor and the interval they were invoiced but not settled."""
    end_date = F.expr(f"coalesce(date_sub(settle_date, 1), {LAST_DAY})").alias(END)
    return (
        lines.filter("vendor_code IS NOT NULL AND invoice_date IS NOT NULL")
        .filter("settle_date IS NULL OR settle_date > invoice_date")
        .groupBy("vendor_code", F.col("invoice_date").alias(START), end_date)
        .agg(F.count("*").alias("open_lines"), total_money("nsr").alias("open_nsr"))
    )


@model("daily_open_receivables", build_invoice_cohorts, DIM_DATE)
def compute_open_receivables(cohorts: DataFrame, calendar: DataFrame) -> DataFrame:
    def date_at_age(days: int) -> str:
        return f"date_add({START}, {days})"

    aging_buckets = explode_variants(
        cohorts,
        {END: f"least({END}, {date_at_age(7)})", "nsr_0_7": "open_nsr"},
        {
            START: date_at_age(8),
            END: f"least({END}, {date_at_age(30)})",
            "nsr_8_30": "open_nsr",
        },
        {START: date_at_age(31), "nsr_over_30": "open_nsr"},
    )
    # An invoice date becomes the oldest open one once all earlier invoices are settled. These
    # intervals never overlap, so summing them on any day yields that single invoice date.
    oldest_intervals = with_prior_max_end(cohorts, ["vendor_code"]).selectExpr(
        "vendor_code",
        f"unix_date({START}) AS oldest",
        f"greatest({START}, date_add(_reach, 1)) AS {START}",
        END,
    )
    amount_cols = ["open_nsr", "nsr_0_7", "nsr_8_30", "nsr_over_30"]
    measures = ["open_lines", "oldest", *amount_cols]
    totals = sum_over_intervals(
        union(aging_buckets, oldest_intervals), ["vendor_code"], measures
    )
    return explode_days(
        clip_to_calendar(totals.filter("open_lines > 0"), calendar)
    ).select(
        "vendor_code",
        "d_date",
        "open_lines",
        *(to_money(name).alias(name) for name in amount_cols),
        F.expr("int(unix_date(d_date) - oldest)").alias("oldest_days"),
    )


@model(
    "customer_status_spells", build_listing_intervals, build_active_intervals, DIM_DATE
)
def build_status_intervals(
    listed: DataFrame, active: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build each customer's unserved, served and active intervals.

    Active customers are a subset of served customers, so the number of overlapping intervals
    determines the status: 0 is unserved, 1 is served and 2 is active.
    """
    listings = union(
        to_served_intervals(listed).selectExpr(
            "customer_code", START, END, "'served' AS list"
        ),
        active.selectExpr("customer_code", START, END, "'active' AS list"),
    )
    merged = merge_intervals(listings, ["customer_code", "list"])
    # Add zero-weight intervals from FIRST_DAY so that the initial unserved period is included.
    weighted = explode_variants(
        merged, {"lists": "1"}, {START: FIRST_DAY, "lists": "0"}
    )
    overlap_counts = sum_over_intervals(weighted, ["customer_code"], ["lists"])
    status_intervals = clip_to_calendar(overlap_counts, calendar).selectExpr(
        "customer_code",
        f"{START} AS start_date",
        f"{END} AS end_date",
        "array('unserved', 'served', 'active')[lists] AS status",
        f"datediff({END}, {START}) + 1 AS days",
    )
    window = Window.partitionBy("customer_code").orderBy("start_date")
    return status_intervals.withColumn("previous_status", F.lag("status").over(window))


@model("approx_rolling_reach", SALES_DATA, DIM_DATE)
def compute_rolling_reach(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each product's distinct buyers over a rolling window.

    Purchases are sessionized with the window length as the maximum gap, and a buyer counts once
    per session. This is exact, and cheaper than merging a sketch for every day of every window.
    """
    purchases = filter_purchases(exports).filter("product_code IS NOT NULL")
    sessions = sessionize_days(
        purchases, ["product_code", "customer_code"], "order_date", REACH_WINDOW_DAYS
    )
    buyer_intervals = sessions.withColumn(
        END, F.date_add(END, REACH_WINDOW_DAYS - 1)
    ).selectExpr("product_code AS sku_code", START, END, "1 AS reach")
    totals = sum_over_intervals(buyer_intervals, ["sku_code"], ["reach"]).filter(
        "reach > 0"
    )
    return explode_days(clip_to_calendar(totals, calendar)).select(
        "sku_code", "d_date", "reach"
    )


def customer_rolling_sales(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report rolling 7-day and 28-day sales and days since the last order, per customer and day."""
    return Warehouse(spark, source_dir, **options).frame(compute_rolling_sales)


def daily_open_receivables(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report each vendor's invoiced but unsettled revenue as of each day, by aging bucket."""
    return Warehouse(spark, source_dir, **options).frame(compute_open_receivables)


def customer_status_spells(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the intervals in which each customer was active, served but inactive, or unserved."""
    return Warehouse(spark, source_dir, **options).frame(build_status_intervals)


def approx_rolling_reach(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count, per product and day, the distinct customers that bought it in the last 28 days."""
    return Warehouse(spark, source_dir, **options).frame(compute_rolling_reach)
