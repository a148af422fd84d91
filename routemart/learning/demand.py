"""Demand forecast of each vendor's ordered units for the upcoming fiscal weeks.

Orders are seasonal within the fiscal month: they peak in its last week and dip in its first. The
forecast is a vendor's level times the week's seasonal factor, which is pooled across all vendors.
The level's exponential decay and shrinkage factor are tuned by backtesting on the most recent
observed weeks.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.models.sales import get_latest_lines
from routemart.operators.fiscal import previous_month_end, with_calendar
from routemart.plans import Warehouse
from routemart.sources.catalog import DIM_DATE, SALES_DATA, split_exports
from routemart.sources.scratch import materialize

HORIZON_WEEKS = 4
BASELINE_WEEKS = 4
# Candidate decay factors: the weight of a week relative to the following week.
DECAYS = (0.6, 0.7, 0.8, 0.9, 1.0)
# Candidate shrinkage factors. Demand is skewed, so absolute error is minimized just below the mean.
SHRINKAGE_FACTORS = (0.85, 0.9, 0.95, 1.0)
# Backtests start this many weeks before the cutoff.
BACKTEST_LAGS = (4, 6, 8)
DEFAULT_HYPERPARAMETERS = (0.9, 1.0)

_VENDOR_WEEK_KEY = ["vendor_code", "eoweek"]
_SEASON_EXPR = "if(is_last_week = 1, 'last', if(week = 1, 'first', 'middle')) AS season"


def aggregate_weekly_demand(exports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the ordered ``units`` per vendor and fiscal week, excluding returns."""
    lines = get_latest_lines(exports).filter("vendor_code IS NOT NULL AND quantity > 0")
    lines_with_week = with_calendar(lines, calendar, "order_date", "eoweek")
    return lines_with_week.groupBy(*_VENDOR_WEEK_KEY).agg(
        F.sum("quantity").alias("units")
    )


def build_demand_history(
    demand: DataFrame, calendar: DataFrame, cutoff: date
) -> DataFrame:
    """Build a zero-filled weekly series from each vendor's first demand through the cutoff."""
    next_week = F.lead("eoweek").over(
        Window.partitionBy("vendor_code").orderBy("eoweek")
    )
    filled_weeks = (
        demand.filter(F.col("eoweek") <= cutoff)
        .withColumn("until", F.coalesce(F.date_sub(next_week, 7), F.lit(cutoff)))
        .selectExpr("*", "explode(sequence(eoweek, until, INTERVAL 7 DAYS)) AS filled")
        .selectExpr(
            "vendor_code", "filled AS eoweek", "if(filled = eoweek, units, 0) AS units"
        )
    )
    return with_calendar(filled_weeks, calendar, "eoweek", _SEASON_EXPR)


def compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute demand relative to the vendor means for each season (first, middle or last week)."""
    with_vendor_mean = history.withColumn(
        "usual", F.avg("units").over(Window.partitionBy("vendor_code"))
    )
    return with_vendor_mean.groupBy("season").agg(
        F.expr("(sum(units) + 1) / (sum(usual) + 1) AS factor")
    )


def _build_level_sql(decay: str) -> str:
    """Build SQL for the exponentially weighted, deseasonalized mean of weeks with ``age >= 0``."""
    weight = f"if(age >= 0, pow({decay}, age), 0)"
    return f"try_divide(sum({weight} * units), sum({weight} * factor))"


def tune_hyperparameters(history: DataFrame, cutoff: date) -> tuple[float, float]:
    """Return the decay and shrinkage factors that minimize absolute error in the backtests."""
    backtests = (
        history.withColumn("lag", F.explode(F.lit(list(BACKTEST_LAGS))))
        .withColumn("age", F.expr(f"datediff(DATE'{cutoff}', eoweek) DIV 7 - lag"))
        .filter(f"age >= -{HORIZON_WEEKS}")
        .withColumn("decay", F.explode(F.lit(list(DECAYS))))
        .groupBy("vendor_code", "lag", "decay")
        .agg(
            F.expr(_build_level_sql("decay")).alias("level"),
            F.expr("collect_list(struct(units, factor)) FILTER (WHERE age < 0)").alias(
                "ahead"
            ),
        )
        .filter("level IS NOT NULL")
        .selectExpr("decay", "level", "inline(ahead)")
        .withColumn("shading", F.explode(F.lit(list(SHRINKAGE_FACTORS))))
    )
    abs_error = F.expr("sum(bigint(abs(shading * level * factor - units)))").alias(
        "error"
    )
    errors = backtests.groupBy("decay", "shading").agg(abs_error)
    best = errors.orderBy("error", "decay", "shading").first()
    return (best.decay, best.shading) if best else DEFAULT_HYPERPARAMETERS


def forecast_demand(exports: DataFrame, calendar: DataFrame, cutoff: date) -> DataFrame:
    if cutoff.isoweekday() != 7:
        raise ValueError(f"the cutoff must end a week, but {cutoff} is a {cutoff:%A}")
    training_demand = aggregate_weekly_demand(
        split_exports(exports, cutoff)[0], calendar
    )
    history = materialize(build_demand_history(training_demand, calendar, cutoff))
    factors = F.broadcast(materialize(compute_seasonal_factors(history)))
    history = history.join(factors, "season")
    decay, shrinkage = tune_hyperparameters(history, cutoff)

    forecast_weeks = [
        cutoff + timedelta(weeks=offset) for offset in range(1, HORIZON_WEEKS + 1)
    ]
    recent_mean = f"sum(if(age < {BASELINE_WEEKS}, units, 0)) / {BASELINE_WEEKS}"
    vendor_weeks = (
        history.withColumn("age", F.expr(f"datediff(DATE'{cutoff}', eoweek) DIV 7"))
        .groupBy("vendor_code")
        .agg(
            F.expr(_build_level_sql(f"{decay}D")).alias("level"),
            F.expr(recent_mean).alias("baseline_qty"),
        )
        .withColumn("eoweek", F.explode(F.lit(forecast_weeks)))
    )
    return (
        with_calendar(vendor_weeks, calendar, "eoweek", _SEASON_EXPR, how="left")
        .join(factors, "season", "left")
        .join(aggregate_weekly_demand(exports, calendar), _VENDOR_WEEK_KEY, "left")
        .selectExpr(
            *_VENDOR_WEEK_KEY,
            "coalesce(units, 0) AS actual_qty",
            "baseline_qty",
            f"{shrinkage}D * coalesce(level, 0) * coalesce(factor, 1) AS forecast_qty",
        )
    )


def weekly_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date | None = None, **options
) -> DataFrame:
    """Forecast each vendor's units for the four weeks after ``cutoff``, which must be a Sunday.

    The result also includes a baseline (the trailing four-week mean) and the actual demand.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    exports, calendar = warehouse.frames(SALES_DATA, DIM_DATE)
    return forecast_demand(
        exports, calendar, cutoff or previous_month_end(warehouse.run_date)
    )
