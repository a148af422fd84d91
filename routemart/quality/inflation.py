"""Measure how much duplicate rules, versions and service rows inflate the published scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import VALIDITY
from routemart.functions.measures import total_money
from routemart.models.scorecard import (
    scorecard,
    scorecard_counted_once,
    served_customers,
)
from routemart.operators.fiscal import MONTH_KEY, filter_month_end_rows, explode_months
from routemart.operators.frames import union
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE


@model("scorecard_inflation_audit", scorecard, scorecard_counted_once, DIM_DATE)
def compute_month_end_totals(
    published: DataFrame, once: DataFrame, calendar: DataFrame
) -> DataFrame:
    combined = union(
        published.filter("customer_code IS NOT NULL").withColumn(
            "basis", F.lit("published")
        ),
        once.withColumn("basis", F.lit("counted_once")),
    )
    return (
        filter_month_end_rows(combined, calendar)
        .groupBy(*MONTH_KEY, "basis")
        .agg(
            F.sum("is_service_customer").alias("served"),
            F.sum("is_active_customer").alias("active"),
            F.sum("is_achieve_ranking_customer").alias("achieving"),
            F.sum("mtd_qty").alias("quantity"),
            total_money("mtd_nsr").alias("nsr"),
        )
    )


def scorecard_inflation_audit(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute month-end totals for the published and deduplicated scorecards."""
    warehouse = Warehouse(spark, source_dir, **options)
    # Restrict both scorecards to month ends to avoid generating rows for other days.
    month_ends = explode_months(*warehouse.frames(served_customers, DIM_DATE))
    month_end_customers = month_ends.selectExpr(
        "customer_code", *(f"eomonth AS {bound}" for bound in VALIDITY)
    )
    return warehouse.frame(
        compute_month_end_totals, given={served_customers: month_end_customers}
    )
