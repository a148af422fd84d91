"""Customer cohort retention report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.models.sales import filter_purchases
from routemart.operators.fiscal import max_calendar_date, with_calendar
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, SALES_DATA


@model("customer_cohort_retention", SALES_DATA, DIM_DATE)
def compute_cohort_retention(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute weekly retention for each first-purchase cohort.

    Regardless of sales volume, a customer has at most one row per week and a cohort at most one
    map entry per week.
    """
    purchase_weeks = (
        with_calendar(filter_purchases(exports), calendar, "order_date", "eoweek")
        .select("customer_code", "eoweek")
        .distinct()
        .withColumn(
            "cohort_week", F.min("eoweek").over(Window.partitionBy("customer_code"))
        )
    )
    cohorts = (
        purchase_weeks.groupBy("cohort_week", "eoweek")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("eoweek", "count"))).alias(
                "by_week"
            )
        )
        .withColumn("last_week", max_calendar_date(calendar))
    )
    weeks = F.expr("explode(sequence(cohort_week, last_week, INTERVAL 7 DAYS))")
    return cohorts.withColumn("eoweek", weeks).selectExpr(
        "cohort_week",
        "eoweek",
        "int(datediff(eoweek, cohort_week) DIV 7) AS weeks_since",
        "by_week[cohort_week] AS cohort_size",
        "coalesce(by_week[eoweek], 0) AS buyers",
        "buyers / cohort_size AS retention",
    )


def customer_cohort_retention(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Group customers into cohorts by first purchase week and count each cohort's weekly buyers."""
    return Warehouse(spark, source_dir, **options).frame(compute_cohort_retention)
