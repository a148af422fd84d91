"""Lapse (churn) model: predict which recent buyers will place no order in the next four weeks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.learning.estimators import with_probability
from routemart.models.sales import filter_purchases
from routemart.operators.fiscal import previous_month_end
from routemart.plans import Warehouse
from routemart.sources.catalog import SALES_DATA
from routemart.sources.scratch import materialize

HORIZON_DAYS = 28
RECENT_DAYS = 56
# Default training snapshot dates, in days before the cutoff.
TRAINING_LAGS = (28, 42, 56, 70)

FEATURES = (
    "days_since_order",
    "log1p(days_since_order)",
    "log1p(orders_28d)",
    "log(orders)",
    "log(usual_gap)",
    "least(days_since_order / usual_gap, 6)",
    "days_since_order > 2 * usual_gap",
    f"tenure < {HORIZON_DAYS}",
)


def build_lapse_features(
    exports: DataFrame, as_of_dates: Sequence[date], cutoff: date
) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label per recent buyer and as-of date.

    Features use the full order history known on each date. Labels for dates before the cutoff use
    only the orders known at the cutoff.
    """
    order_days = (
        filter_purchases(exports)
        .groupBy("customer_code", "order_date")
        .agg(F.min("export_date").alias("known_on"))
        .withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .withColumn("age", F.datediff("as_of", "order_date"))
        .filter(f"age >= -{HORIZON_DAYS}")
        .selectExpr(
            "customer_code",
            "as_of",
            "if(age >= 0 AND known_on <= as_of, age, NULL) AS past",
            f"age < 0 AND (known_on <= DATE'{cutoff}' OR as_of = DATE'{cutoff}') AS returned",
        )
    )
    return (
        order_days.groupBy("customer_code", "as_of")
        .agg(
            F.min("past").alias("days_since_order"),
            F.max("past").alias("tenure"),
            F.count("past").alias("orders"),
            F.expr("count_if(past < 28)").alias("orders_28d"),
            F.expr("int(NOT any(returned))").alias("lapsed"),
        )
        .filter(f"days_since_order < {RECENT_DAYS}")
        # A prior of one two-week gap keeps the mean defined for customers with a single order.
        .withColumn("usual_gap", F.expr("(tenure - days_since_order + 14) / orders"))
    )


def predict_lapse_risk(
    exports: DataFrame, cutoff: date, training_lags: Sequence[int]
) -> DataFrame:
    if any(lag < HORIZON_DAYS for lag in training_lags):
        raise ValueError(f"an outcome is only complete after {HORIZON_DAYS} days")
    as_of_dates = [cutoff - timedelta(days=lag) for lag in (0, *training_lags)]
    snapshots = materialize(build_lapse_features(exports, as_of_dates, cutoff))
    is_training = F.col("as_of") < cutoff
    predictions = with_probability(
        snapshots.filter(is_training),
        snapshots.filter(~is_training),
        FEATURES,
        "lapsed",
        "lapse_probability",
    )
    return predictions.select(
        "customer_code", "days_since_order", "lapsed", "lapse_probability"
    )


def customer_lapse_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date | None = None,
    training_lags: Sequence[int] = TRAINING_LAGS,
    **options,
) -> DataFrame:
    """Predict each recent buyer's probability of placing no order in the next four weeks.

    The model trains on one snapshot per customer and lag in ``training_lags`` (days before cutoff).
    """
    warehouse = Warehouse(spark, source_dir, **options)
    cutoff = cutoff or previous_month_end(warehouse.run_date)
    return predict_lapse_risk(warehouse.frame(SALES_DATA), cutoff, training_lags)
