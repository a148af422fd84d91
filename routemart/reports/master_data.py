"""Customer master data history reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START
from routemart.models.parties import (
    CUSTOMER_ATTRIBUTES,
    customer_revisions,
    customer_timeline,
)
from routemart.operators.fiscal import explode_months, with_calendar
from routemart.operators.frames import explode_variants
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE


@model("customer_point_in_time", customer_timeline, DIM_DATE)
def get_month_end_customers(timeline: DataFrame, calendar: DataFrame) -> DataFrame:
    snapshots = explode_months(timeline, calendar).filter(f"eomonth <= {END}")
    return snapshots.select(
        "eomonth", "customer_code", *CUSTOMER_ATTRIBUTES, "version_start"
    )


@model("customer_attribute_changes", customer_revisions)
def detect_attribute_changes(revisions: DataFrame) -> DataFrame:
    unpivoted = revisions.withColumnRenamed(START, "changed_on").unpivot(
        ["customer_code", "changed_on"],
        list(CUSTOMER_ATTRIBUTES),
        "attribute",
        "new_value",
    )
    window = Window.partitionBy("customer_code", "attribute").orderBy("changed_on")
    days_elapsed = F.datediff("changed_on", F.lag("changed_on").over(window))
    return (
        unpivoted.withColumns(
            {"old_value": F.lag("new_value").over(window), "step": days_elapsed}
        )
        .filter("step IS NULL OR old_value IS DISTINCT FROM new_value")
        .withColumn("days_held", days_elapsed)
        .filter("days_held IS NOT NULL")
        .select(
            "customer_code",
            "changed_on",
            "attribute",
            "old_value",
            "new_value",
            "days_held",
        )
    )


@model("ranking_migration", get_month_end_customers, DIM_DATE)
def count_ranking_transitions(customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count customers by ranking transition for each fiscal month.

    Each month-end snapshot is both that month's closing state and the next month's opening state.
    """
    active = customers.filter("isactive = '1'").withColumn(
        "next_day", F.date_add("eomonth", 1)
    )
    snapshots = with_calendar(
        active, calendar, "next_day", "eomonth AS next_eomonth", how="left"
    )
    boundary_states = explode_variants(
        snapshots,
        {"closes": "true", "to_ranking": "ranking"},
        {"closes": "false", "from_ranking": "ranking", "eomonth": "next_eomonth"},
    )
    movement_expr = """
        CASE WHEN every(closes) THEN 'entered'
             WHEN NOT any(closes) THEN 'left'
             WHEN max(from_ranking) <=> max(to_ranking) THEN 'stayed'
             ELSE 'changed' END"""
    return (
        boundary_states.filter(
            F.col("eomonth") > calendar.agg(F.min("eomonth")).scalar()
        )
        .groupBy("eomonth", "customer_code")
        .agg(
            F.expr(movement_expr).alias("movement"),
            F.max("from_ranking").alias("from_ranking"),
            F.max("to_ranking").alias("to_ranking"),
        )
        .groupBy("eomonth", "movement", "from_ranking", "to_ranking")
        .agg(F.count("*").alias("customers"))
    )


def customer_point_in_time(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return a snapshot of each customer's master data as of every fiscal month end."""
    return Warehouse(spark, source_dir, **options).frame(get_month_end_customers)


def customer_attribute_changes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List each customer attribute change, with the number of days the old value was in effect."""
    return Warehouse(spark, source_dir, **options).frame(detect_attribute_changes)


def ranking_migration(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count month-over-month ranking transitions of customers flagged as active."""
    return Warehouse(spark, source_dir, **options).frame(count_ranking_transitions)
