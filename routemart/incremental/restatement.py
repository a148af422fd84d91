"""Published month-to-date (MTD) customer sales, restated when late or corrected exports arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.measures import (
    to_money,
    sales_totals,
    total_money,
    total_units,
)
from routemart.incremental.arrivals import catch_up
from routemart.incremental.sales_lines import lines_table, merge_exports
from routemart.models.sales import get_latest_lines
from routemart.operators.fiscal import (
    explode_days,
    previous_month_end,
    compute_month_to_date,
)
from routemart.operators.frames import union
from routemart.plans import Warehouse
from routemart.sources.catalog import DIM_DATE, SALES_DATA, split_exports
from routemart.sources.scratch import materialize
from routemart.sources.store import Snapshot, Table, Transaction

# One row per customer and day, partitioned by fiscal month. A missing row means zero totals.
FIGURES = Table("customer_mtd", "eomonth")
LINES = lines_table("customer_mtd_lines")

_CLOSES_KEY = "customer_mtd.closes"
_CUSTOMER_DAY_KEY = ["customer_code", "d_date"]
_IS_NOT_ZERO = "quantity != 0 OR nsr != 0"


def get_close_snapshot_table(close_date: date) -> Table:
    """Return the snapshot table of MTD totals computed from exports through ``close_date``."""
    return Table(f"{FIGURES.name}_at_{close_date:%Y%m%d}", FIGURES.partition_by)


def restate(tx: Transaction, exports: DataFrame, calendar: DataFrame) -> None:
    """Incrementally apply sales exports to the current MTD totals.

    The totals are additive, so deltas are computed from the changed lines only: a superseded line
    is subtracted starting at its old order date, and its replacement is added from the new one.
    """
    signed_lines = merge_exports(tx, exports, LINES).selectExpr(
        "customer_code",
        "order_date",
        "sign * quantity AS quantity",
        "sign * nsr AS nsr",
    )
    deltas = _compute_daily_figures(signed_lines, calendar)
    if FIGURES.name not in tx:
        tx.append(FIGURES, deltas)
        return
    deltas = materialize(deltas)
    if months := FIGURES.partitions_of(deltas):
        grouped = _cluster_by_customer(tx.read(FIGURES.name, months), deltas).groupBy(
            *_CUSTOMER_DAY_KEY, "eomonth"
        )
        tx.replace_partitions(
            FIGURES, grouped.agg(*sales_totals()).filter(_IS_NOT_ZERO), months
        )


def get_restatements_since(store: Snapshot, close_date: date) -> DataFrame:
    """Return the MTD totals through ``close_date`` that differ from that close's snapshot."""
    snapshot_name = get_close_snapshot_table(close_date).name
    months = store.differing_partitions(snapshot_name, FIGURES.name)
    old_totals, new_totals = (
        store.read(name, months).selectExpr(
            *_CUSTOMER_DAY_KEY, f"quantity AS {prefix}_qty", f"nsr AS {prefix}_nsr"
        )
        for name, prefix in ((snapshot_name, "old"), (FIGURES.name, "new"))
    )
    return (
        _cluster_by_customer(old_totals, new_totals)
        .filter(F.col("d_date") <= close_date)
        .groupBy(*_CUSTOMER_DAY_KEY)
        .agg(
            *(total_units(name).alias(name) for name in ("old_qty", "new_qty")),
            *(total_money(name).alias(name) for name in ("old_nsr", "new_nsr")),
        )
        .filter("old_qty != new_qty OR old_nsr != new_nsr")
    )


def _cluster_by_customer(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and repartition by customer.

    A customer's daily rows are few and similar, so they compress well when shuffled together.
    """
    return union(*dfs).repartition("customer_code")


def _compute_daily_figures(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    valid_lines = lines.filter("customer_code IS NOT NULL")
    mtd_intervals = compute_month_to_date(
        valid_lines, calendar, ["customer_code"], ["quantity", "nsr"], "order_date"
    )
    return explode_days(mtd_intervals.filter(_IS_NOT_ZERO)).select(
        *_CUSTOMER_DAY_KEY,
        "eomonth",
        F.zeroifnull("quantity").alias("quantity"),
        to_money("nsr").alias("nsr"),
    )


def customer_mtd_restatement(
    spark: SparkSession, source_dir: str, cutoff: date | None = None, **options
) -> DataFrame:
    """Restate the MTD totals published at a period close and return the rows that changed.

    ``cutoff`` is the close date and defaults to the previous fiscal month end. A snapshot is kept
    for every requested close and is recomputed only if an export dated on or before it arrives.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    calendar = warehouse.frame(DIM_DATE)
    close_date = cutoff or previous_month_end(warehouse.run_date)

    def process_batch(tx: Transaction, exports: DataFrame) -> None:
        is_first_load = FIGURES.name not in tx
        restate(tx, exports, calendar)
        min_export_date = str(
            exports.agg(F.min("__export_date")).first()[0] or date.max
        )
        valid_closes = {
            day for day in tx.notes.get(_CLOSES_KEY, []) if day < min_export_date
        }
        if is_first_load:
            tx.copy(FIGURES, get_close_snapshot_table(close_date).name)
        elif str(close_date) not in valid_closes:
            exports_at_close, _ = split_exports(warehouse.frame(SALES_DATA), close_date)
            tx.replace(
                get_close_snapshot_table(close_date),
                _compute_daily_figures(get_latest_lines(exports_at_close), calendar),
            )
        tx.notes[_CLOSES_KEY] = sorted({*valid_closes, str(close_date)})

    catch_up(warehouse, FIGURES, [SALES_DATA], close_date, process_batch)
    return get_restatements_since(warehouse.store, close_date)
