"""Backfill selected fiscal months of the daily tables, whose metrics reset every month."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemart.functions.dates import parse_day_first_date
from routemart.functions.measures import total_units
from routemart.models.attainment import achieved_rankings, achieved_segments
from routemart.models.sales import get_latest_lines
from routemart.models.service import build_service_list
from routemart.models.to_date import (
    build_daily_active_customers,
    build_cumulative_sales,
)
from routemart.operators.day_sets import count_distinct_per_day
from routemart.operators.frames import union
from routemart.operators.screening import screen
from routemart.plans import Model, Warehouse
from routemart.sources.catalog import DIM_DATE, SALES_DATA, VISIT_PLAN_APPEND

# A fiscal year and month.
Month = tuple[int, int]

# Models that can be rebuilt by month, mapped to their (date column, entity key column).
MONTHLY_MODELS: Mapping[Model, tuple[str, str]] = {
    build_cumulative_sales: ("cumulative_date", "rel_code"),
    build_service_list: ("d_date", "customer_code"),
    build_daily_active_customers: ("d_date", "customer_code"),
    achieved_segments: ("d_date", "customer_code"),
    achieved_rankings: ("d_date", "customer_code"),
}


def rebuild_months(
    warehouse: Warehouse, start_month: Month, end_month: Month
) -> DataFrame:
    """Rebuild the cumulative fact and daily tables for an inclusive range of fiscal months.

    Only visit plans and order lines in that range are passed to the models. All tables are updated
    in one transaction, and other months are left unchanged, even if stale. Returns a daily summary
    of the stored tables after the rebuild.
    """
    calendar, visit_plans = warehouse.frames(DIM_DATE, VISIT_PLAN_APPEND)
    is_rebuilt = F.expr(
        f"(year, month) BETWEEN {tuple(start_month)} AND {tuple(end_month)}"
    )
    rebuild_dates = calendar.filter(is_rebuilt)
    start_date, end_date = rebuild_dates.agg(F.min("d_date"), F.max("d_date")).first()

    def in_date_range(date_col: str) -> Column:
        return F.col(date_col).between(start_date, end_date)

    lines = _get_latest_order_lines(
        warehouse, parse_day_first_date("order_date").between(start_date, end_date)
    )
    input_overrides = {
        VISIT_PLAN_APPEND: visit_plans.filter(in_date_range("__export_date")),
        get_latest_lines: lines.filter(in_date_range("order_date")),
    }
    rebuilt_dfs = warehouse.frames(*MONTHLY_MODELS, given=input_overrides)
    with warehouse.store.transaction() as tx:
        for (model, (date_col, _)), df in zip(MONTHLY_MODELS.items(), rebuilt_dfs):
            partitions = model.table.partitions_of(
                rebuild_dates.withColumnRenamed("d_date", date_col)
            )
            if model.name in tx:
                # Preserve out-of-range rows in the overwritten partitions. These exist only if
                # fiscal months are not aligned with ISO weeks.
                df = df.unionByName(
                    tx.read(model.name, partitions).filter(~in_date_range(date_col))
                )
            tx.replace_partitions(model.table, df, partitions)
    return _summarize_by_day(
        warehouse, calendar.withColumn("is_rebuilt", is_rebuilt.cast("int"))
    )


def _get_latest_order_lines(warehouse: Warehouse, predicate: Column) -> DataFrame:
    """Return the latest lines of every order with an export row matching ``predicate``.

    The result may include other orders. An order's exports are kept or dropped together, because
    a later export may have corrected its date.
    """
    if warehouse.is_up_to_date(get_latest_lines):
        return warehouse.frame(get_latest_lines)
    exports = warehouse.frame(SALES_DATA)
    candidates, _ = screen(exports, exports.filter(predicate), ["order_code"])
    return warehouse.frame(get_latest_lines, given={SALES_DATA: candidates})


def _summarize_by_day(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    model_dfs = (
        warehouse.store.read(model.name).withColumns(
            {
                "model": F.lit(model.name),
                "d_date": F.col(date_col),
                "code": F.col(key_col),
            }
        )
        for model, (date_col, key_col) in MONTHLY_MODELS.items()
    )
    combined = union(*model_dfs)
    totals = combined.groupBy("model", "d_date").agg(
        F.count("*").alias("row_count"),
        total_units("quantity_cumulative").alias("quantity"),
        F.sum("nsr_cumulative").alias("nsr"),
    )
    code_counts = count_distinct_per_day(combined, ["model"], "code", "d_date")
    metric_cols = ("row_count", "code_count", "quantity", "nsr")
    model_names = F.explode(F.lit([model.name for model in MONTHLY_MODELS])).alias(
        "model"
    )
    return (
        calendar.select(model_names, "d_date", "is_rebuilt")
        .join(totals, ["model", "d_date"], "left")
        .join(code_counts, ["model", "d_date"], "left")
        .select("model", "d_date", "is_rebuilt", *metric_cols)
        .withColumns({name: F.zeroifnull(name) for name in metric_cols})
    )
