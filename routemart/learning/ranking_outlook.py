"""Predict which served customers will achieve their ranking by the current fiscal month end."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.keys import START
from routemart.learning.estimators import with_probability
from routemart.models.attainment import achievers_on
from routemart.models.progress import compute_group_progress, to_daily_profile_intervals
from routemart.models.rules import required_groups
from routemart.models.sales import enrich_sales, get_latest_lines
from routemart.models.service import build_service_list
from routemart.operators.fiscal import (
    previous_month_end,
    compute_month_to_date,
    with_calendar,
)
from routemart.plans import Warehouse
from routemart.sources.catalog import (
    ASSESSMENT_CONDITION_MAPPING,
    DIM_DATE,
    SALES_DATA,
    split_exports,
)
from routemart.sources.scratch import materialize

FEATURES = (
    "groups IS NULL",
    "service_rows > 1",
    "failing = 0",
    "log1p(failing)",
    "log1p(groups)",
    "mean_progress",
    "least_progress",
    "track_record IS NULL",
    "track_record",
    "usual_progress",
    "if(failing > 0, track_record, 0)",
)

_CUSTOMER_DAY_KEY = ["customer_code", "d_date"]


def compute_mtd_ordered_units(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum month-to-date units per customer and group, counting unsettled orders as at month end."""
    keys = ["customer_code", "sku_group_code"]
    return compute_month_to_date(
        sales.dropna(subset=keys), calendar, keys, ["quantity"], "order_date"
    )


def build_progress_features(
    service: DataFrame, mtd_units: DataFrame, mapping: DataFrame, groups: DataFrame
) -> DataFrame:
    """Aggregate progress on the required groups for each customer and date in ``service``."""
    progress = "greatest(least(coalesce(try_divide(counted_qty, lowest_minimum), passes), 1), 0)"
    progress_stats = (
        compute_group_progress(
            to_daily_profile_intervals(service), mtd_units, mapping, groups
        )
        .groupBy("customer_code", F.col(START).alias("d_date"))
        .agg(
            F.count("*").alias("groups"),
            F.expr("count_if(passes = 0)").alias("failing"),
            F.expr(f"avg({progress})").alias("mean_progress"),
            F.expr(f"min({progress})").alias("least_progress"),
        )
    )
    service_counts = service.groupBy(*_CUSTOMER_DAY_KEY).agg(
        F.count("*").alias("service_rows")
    )
    return service_counts.join(progress_stats, _CUSTOMER_DAY_KEY, "left")


def build_labeled_snapshots(
    service: DataFrame,
    mtd_units: DataFrame,
    mapping: DataFrame,
    groups: DataFrame,
    days_left: int,
) -> DataFrame:
    """Build customer features ``days_left`` days before each month end, labeled by its outcome."""
    labels = achievers_on(
        service.filter("d_date = eomonth"), mtd_units, mapping, groups
    )
    prior_months_window = (
        Window.partitionBy("customer_code")
        .orderBy("d_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        build_progress_features(
            service.filter(f"datediff(eomonth, d_date) = {days_left}"),
            mtd_units,
            mapping,
            groups,
        )
        .join(
            labels.withColumn("d_date", F.date_sub("d_date", days_left)),
            _CUSTOMER_DAY_KEY,
            "left",
        )
        .fillna(0, ["achieved"])
        .withColumn("track_record", F.avg("achieved").over(prior_months_window))
        .withColumn("usual_progress", F.avg("mean_progress").over(prior_months_window))
    )


def predict_ranking_achievement(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Score customers at the cutoff, training on prior months at the same offset from month end.

    The service list for a date never depends on later exports, so only sales need to be rebuilt
    as of the cutoff.
    """
    sources = SALES_DATA, DIM_DATE, ASSESSMENT_CONDITION_MAPPING
    exports, calendar, mapping = warehouse.frames(*sources)
    cutoff_row = calendar.filter(F.col("d_date") == cutoff).first()
    if cutoff_row is None:
        raise ValueError(f"the calendar has no {cutoff}")
    # Materialize the order lines so the month's date filter can be pushed down to their scan.
    warehouse.build(get_latest_lines)
    service, sales, groups = warehouse.frames(
        build_service_list, enrich_sales, required_groups
    )
    days_left = (cutoff_row.eomonth - cutoff).days
    evaluation_dates = calendar.filter(f"datediff(eomonth, d_date) IN (0, {days_left})")
    service = materialize(with_calendar(service, evaluation_dates, "d_date", "eomonth"))

    as_of_calendar = calendar.filter(F.col("d_date") <= cutoff)
    as_of_exports, _ = split_exports(exports, cutoff)
    as_of_sales = warehouse.frame(enrich_sales, given={SALES_DATA: as_of_exports})
    as_of_mtd_units = materialize(
        compute_mtd_ordered_units(as_of_sales, as_of_calendar)
    )
    as_of_service = service.filter(F.col("d_date") <= cutoff)
    snapshots = materialize(
        build_labeled_snapshots(
            as_of_service, as_of_mtd_units, mapping, groups, days_left
        )
    )

    is_cutoff = F.col("d_date") == cutoff
    predictions = with_probability(
        snapshots.filter(~is_cutoff),
        snapshots.filter(is_cutoff),
        FEATURES,
        "achieved",
        "achieve_probability",
    )
    month_dates = calendar.filter(F.col("eomonth") == cutoff_row.eomonth)
    # Unlike the calendar join, a date range filter is pushed down past the lookups to the scan.
    in_month = F.col("order_date").between(
        *month_dates.agg(F.min("d_date"), F.max("d_date")).first()
    )
    mtd_units = compute_mtd_ordered_units(sales.filter(in_month), month_dates)
    labels = achievers_on(
        service.filter(F.col("d_date") == cutoff_row.eomonth),
        mtd_units,
        mapping,
        groups,
    )
    return (
        predictions.drop("achieved")
        .join(labels, "customer_code", "left")
        .selectExpr(
            "customer_code", "coalesce(achieved, 0) AS achieved", "achieve_probability"
        )
    )


def month_end_ranking_model(
    spark: SparkSession, source_dir: str, cutoff: date | None = None, **options
) -> DataFrame:
    """Predict mid-month each served customer's probability of achieving its ranking by month end.

    The cutoff defaults to two weeks before the previous month end, whose outcome is known.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    cutoff = cutoff or previous_month_end(warehouse.run_date) - timedelta(weeks=2)
    return predict_ranking_achievement(warehouse, cutoff)
