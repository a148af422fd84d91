"""Streaming jobs over visit plan exports: plan validation and attribution of orders to visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routemart.incremental.merge import append_unseen
from routemart.models.sales import filter_purchases
from routemart.models.visits import (
    get_due_visits,
    build_route_assignments,
    filter_valid_plans,
)
from routemart.operators.fiscal import with_calendar
from routemart.operators.frames import union
from routemart.sources.scratch import materialize
from routemart.sources.store import Table, TableStore, Transaction
from routemart.streaming.sink import apply_batches

VALID_PLANS = Table("valid_visit_plans", "trunc(d_date, 'week')")

MATCHES = Table("visit_order_matches", "trunc(visit_date, 'week')")
# One row per order and visit date it could be attributed to, partitioned the same way as MATCHES.
ATTRIBUTABLE_ORDERS = Table("attributable_orders", "trunc(visit_date, 'week')")
MATCH_WINDOW_DAYS = 2


def maintain_valid_plans(
    exports: DataFrame,
    changelog: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid plan once, validating against the customer history as of query start."""
    assignments = materialize(build_route_assignments(changelog))

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        append_unseen(tx, VALID_PLANS, filter_valid_plans(batch, assignments))

    return apply_batches(exports, store, VALID_PLANS.name, process_batch, every)


def match_visits_with_orders(
    plans: DataFrame,
    sales: DataFrame,
    calendar: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Match each planned visit with the orders its customer placed within two days.

    The two streams are unioned, so a match is updated regardless of which side arrives first.
    """
    visits = get_due_visits(plans, calendar).withColumnRenamed("d_date", "visit_date")
    orders = filter_purchases(sales).selectExpr(
        "customer_code",
        "order_no",
        "order_date",
        f"explode(sequence(date_sub(order_date, {MATCH_WINDOW_DAYS}), order_date)) AS visit_date",
    )
    orders = with_calendar(orders, calendar, "visit_date")
    return apply_batches(
        union(visits, orders), store, MATCHES.name, _update_matches, every
    )


def _update_matches(tx: Transaction, batch: DataFrame) -> None:
    """Compute matches only for new visits and those with a new order for their customer and date."""
    join_keys = ["visit_date", "customer_code"]
    events = materialize(batch.distinct())
    orders = events.filter("route_code IS NULL").drop("route_code")
    new_orders = append_unseen(tx, ATTRIBUTABLE_ORDERS, orders)
    visits = events.filter("route_code IS NOT NULL").select(*join_keys, "route_code")
    unchanged_matches, stale_partitions = [], set()
    if MATCHES.name in tx:
        existing_matches = tx.read(
            MATCHES.name, MATCHES.partitions_of(union(visits, new_orders))
        )
        stale_visits = existing_matches.join(new_orders, join_keys, "left_semi").select(
            *visits.columns
        )
        stale_partitions = MATCHES.partitions_of(stale_visits)
        unchanged_matches = [
            tx.read(MATCHES.name, stale_partitions).join(
                new_orders, join_keys, "left_anti"
            )
        ]
        visits = materialize(
            visits.join(existing_matches, visits.columns, "left_anti").union(
                stale_visits
            )
        )
    order_stats = (
        tx.read(ATTRIBUTABLE_ORDERS.name, MATCHES.partitions_of(visits))
        .join(visits, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("order_no").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
        )
    )
    updated_matches = visits.join(order_stats, join_keys, "left").fillna(
        0, ["order_count"]
    )
    tx.replace_partitions(
        MATCHES, union(updated_matches, *unchanged_matches), stale_partitions
    )
