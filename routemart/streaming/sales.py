"""Streaming jobs over sales exports: latest order lines, weekly vendor totals and overdue orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routemart.functions.dates import parse_day_first_date
from routemart.functions.measures import sales_totals, total_money
from routemart.incremental.merge import upsert
from routemart.incremental.sales_lines import LINES, lines_table, merge_exports
from routemart.operators.fiscal import with_calendar
from routemart.sources.scratch import materialize
from routemart.sources.store import Table, TableStore, Transaction
from routemart.streaming.sink import apply_batches

WEEKLY_TOTALS = Table("weekly_vendor_sales", "trunc(eoweek, 'month')")
WEEKLY_LINES = lines_table("weekly_vendor_lines")

ALERTS = Table("overdue_orders", "trunc(first_export, 'week')")
ORDERS = Table("exported_orders", "trunc(first_export, 'week')")
PAYMENT_TERM_DAYS = 14
_WATERMARK_KEY = "overdue_orders.newest_export"


def maintain_latest_lines(
    exports: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order line. A late export never overwrites a newer one."""
    return apply_batches(exports, store, LINES.name, merge_exports, every)


def maintain_weekly_vendor_sales(
    exports: DataFrame, calendar: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update weekly vendor totals, retracting lines superseded by a re-export."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        changes = merge_exports(tx, batch, WEEKLY_LINES)
        deltas = with_calendar(changes, calendar, "order_date", "eoweek").selectExpr(
            "vendor_code",
            "eoweek",
            "sign AS line_count",
            "sign * quantity AS quantity",
            "sign * nsr AS nsr",
            "if(settle_date IS NULL, NULL, sign * nsr) AS settled_nsr",
        )
        totals = materialize(_aggregate_weekly_totals(deltas))
        affected_partitions = WEEKLY_TOTALS.partitions_of(totals)
        if WEEKLY_TOTALS.name in tx:
            totals = _aggregate_weekly_totals(
                tx.read(WEEKLY_TOTALS.name, affected_partitions).unionByName(totals)
            )
        tx.replace_partitions(
            WEEKLY_TOTALS, totals.filter("line_count > 0"), affected_partitions
        )

    return apply_batches(exports, store, WEEKLY_TOTALS.name, process_batch, every)


def _aggregate_weekly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("vendor_code", "eoweek").agg(
        F.sum("line_count").alias("line_count"),
        *sales_totals(),
        total_money("settled_nsr").alias("settled_nsr"),
    )


def monitor_overdue_orders(
    exports: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each order that no export showed as settled within the payment term.

    The watermark is the latest export date seen, not wall-clock time. An alert is raised once it
    passes the due date, even if the order is not re-exported, and records any later settlement.
    """
    return apply_batches(exports, store, ALERTS.name, _update_alerts, every)


def _update_alerts(tx: Transaction, batch: DataFrame) -> None:
    order_keys = ["customer_code", "vendor_code", "order_code"]
    settled_export = F.when(
        parse_day_first_date("settlement_date").isNotNull(), F.col("__export_date")
    )
    orders = batch.groupBy(*order_keys).agg(
        F.min("__export_date").alias("first_export"),
        F.min(settled_export).alias("settled_export"),
    )
    update_exprs = {
        name: f"least(old.{name}, new.{name})"
        for name in orders.drop(*order_keys).columns
    }
    affected_partitions = ORDERS.partitions_of(
        upsert(tx, ORDERS, orders, order_keys, update_exprs)
    )
    affected_partitions |= _advance_watermark(
        tx, batch.agg(F.max("__export_date")).first()[0]
    )
    overdue_orders = (
        tx.read(ORDERS.name, affected_partitions)
        .withColumn("due_date", F.date_add("first_export", PAYMENT_TERM_DAYS))
        .filter(F.col("due_date") < F.lit(tx.notes.get(_WATERMARK_KEY)).cast("date"))
        .filter("settled_export IS NULL OR settled_export > due_date")
        .select(*order_keys, "first_export", "due_date", "settled_export")
    )
    tx.replace_partitions(ALERTS, overdue_orders, affected_partitions)


def _advance_watermark(tx: Transaction, max_export_date: date | None) -> set[str]:
    """Advance the watermark and return the partitions of orders whose due date it just passed."""
    if max_export_date is None:
        return set()
    prev_watermark = date.fromisoformat(
        tx.notes.get(_WATERMARK_KEY, str(max_export_date))
    )
    tx.notes[_WATERMARK_KEY] = str(max(prev_watermark, max_export_date))
    due_dates = (
        prev_watermark + timedelta(days=n)
        for n in range((max_export_date - prev_watermark).days)
    )
    first_export_dates = (
        due_date - timedelta(days=PAYMENT_TERM_DAYS) for due_date in due_dates
    )
    return {str(day - timedelta(days=day.weekday())) for day in first_export_dates}
