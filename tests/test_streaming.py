"""Streaming tests that add input files incrementally and restart each query from its checkpoint."""

from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from routemart.sources.catalog import (
    SALES_DATA,
    SKU_MASTER,
    USER_CHANGELOG,
    VISIT_PLAN_APPEND,
)
from routemart.sources.files import Folder
from routemart.streaming import products, sales, visits
from tests.support import (
    make_arrow_table,
    to_multiset,
    day,
    frame,
    reopen_store,
    make_sales_row,
)


class LandingZone:
    """Input directories and output table store for a streaming query under test."""

    def __init__(self, store, folder):
        self.store, self.folder = store, folder

    def stream(self, source, *rows, **options):
        """Write ``rows``, if any, to a new Parquet file and return the source's streaming DataFrame."""
        path = self.folder / source.name
        path.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(source.schema, rows), path / f"{uuid4().hex}.parquet"
            )
        return source.stream(self.store.spark, str(path), **options)

    def run(self, start_query, *inputs):
        start_query(*inputs, reopen_store(self.store)).awaitTermination()
        return reopen_store(self.store)


@pytest.fixture
def landing(store, tmp_path):
    return LandingZone(store, tmp_path)


def make_plan_row(export_day: int, **overrides) -> dict:
    row = dict.fromkeys(["customerid", "visitmonday", "visitsunday", "active"], "1")
    row["routeid"] = "R1"
    return row | {"__export_date": day(export_day)} | overrides


def test_weekly_totals_are_idempotent_on_batch_replay(landing, calendar, monkeypatch):
    start_query = sales.maintain_weekly_vendor_sales
    landing.run(
        start_query,
        landing.stream(
            SALES_DATA, make_sales_row("A", 0), make_sales_row("B", 7, ordered=7)
        ),
        calendar,
    )
    updates_df = landing.stream(
        SALES_DATA, make_sales_row("A", 9, ordered=8, settled=9, net_revenue=Decimal(5))
    )

    original_rename = Folder.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "rename", rename_then_fail)
        landing.run(start_query, updates_df, calendar)
    totals_df = landing.run(start_query, updates_df, calendar).read(
        sales.WEEKLY_TOTALS.name
    )
    assert to_multiset(totals_df) == to_multiset([("V1", day(13), 2, 2, 6, 5)])


def test_overdue_alert_fires_as_time_advances_and_records_later_settlement(landing):
    def run_and_get_alerts(*rows):
        store = landing.run(
            sales.monitor_overdue_orders, landing.stream(SALES_DATA, *rows)
        )
        return to_multiset(
            store.read(sales.ALERTS.name).select(
                "order_code", "due_date", "settled_export"
            )
        )

    first_batch = [
        make_sales_row("unpaid", 0),
        make_sales_row("paid", 0),
        make_sales_row("paid", 14, settled=14),
    ]
    assert run_and_get_alerts(*first_batch) == to_multiset([])
    assert run_and_get_alerts(make_sales_row("other", 15)) == to_multiset(
        [("unpaid", day(14), None)]
    )
    last_batch = [make_sales_row("unpaid", 20, settled=3), make_sales_row("paid", 20)]
    assert run_and_get_alerts(*last_batch) == to_multiset(
        [("unpaid", day(14), day(20))]
    )


def test_valid_plans_are_deduplicated_regardless_of_arrival_delay(spark, landing):
    customer = {
        "userid": "001",
        "routeid": "R1",
        "__start_date": day(0),
        "country": "VN",
    }
    customer |= {"primaryindicator": "1", "is_customer": "1"}
    changelog_df = frame(
        spark, USER_CHANGELOG.schema, [customer, customer | {"__end_date": day(99)}]
    )
    invalid_rows = [
        make_plan_row(-1),
        make_plan_row(0, routeid="R2"),
        make_plan_row(0, visitmonday="X", visitsunday=None),
    ]
    for rows in (
        [make_plan_row(0), make_plan_row(0), *invalid_rows],
        [make_plan_row(80), make_plan_row(0)],
    ):
        exports_df = landing.stream(VISIT_PLAN_APPEND, *rows)
        store = landing.run(visits.maintain_valid_plans, exports_df, changelog_df)
    assert to_multiset(
        store.read(visits.VALID_PLANS.name).select("d_date")
    ) == to_multiset([(day(0),), (day(80),)])


def test_visits_and_orders_match_regardless_of_arrival_order(landing, calendar):
    def run_and_get_matches(plan_rows, order_rows):
        streams = landing.stream(VISIT_PLAN_APPEND, *plan_rows), landing.stream(
            SALES_DATA, *order_rows
        )
        store = landing.run(visits.match_visits_with_orders, *streams, calendar)
        return to_multiset(
            store.read(visits.MATCHES.name).drop("customer_code", "route_code")
        )

    assert run_and_get_matches(
        [make_plan_row(6), make_plan_row(1)], [make_sales_row("A", 9, ordered=9)]
    ) == to_multiset([(day(6), 0, None)])
    order_rows = [
        make_sales_row("B", 60, ordered=8),
        make_sales_row("A", 60, ordered=9),
        make_sales_row("C", 60, 7, quantity_sold=0),
    ]
    assert run_and_get_matches([make_plan_row(7)], order_rows) == to_multiset(
        [(day(6), 1, day(8)), (day(7), 2, day(8))]
    )


def test_product_change_feed_ignores_missing_products_and_duplicates(landing):
    def make_sku_row(sku_code, export_day, pack_size):
        return {
            "sku_code": sku_code,
            "pack_size": pack_size,
            "__export_date": day(export_day),
        }

    batches = [
        [
            make_sku_row("P", 0, None),
            make_sku_row("P", 1, "330"),
            make_sku_row("P", 1, None),
            make_sku_row("Q", 1, None),
        ],
        [
            make_sku_row("P", 1, "330"),
            make_sku_row("P", 2, "330"),
            make_sku_row(None, 2, "1"),
        ],
        [make_sku_row("P", 3, None), make_sku_row("Q", 3, None)],
    ]
    for rows in batches:
        store = landing.run(
            products.publish_product_changes, landing.stream(SKU_MASTER, *rows)
        )
    feed_df = store.read(products.CHANGE_FEED.name)
    assert to_multiset(
        feed_df.select("sku_code", "export_date", "change_type", "version_no")
    ) == to_multiset(
        [
            ("P", day(0), "new", 1),
            ("P", day(1), "changed", 2),
            ("P", day(3), "changed", 3),
            ("Q", day(1), "new", 1),
        ]
    )


def test_product_change_feed_is_independent_of_file_splits_and_order(landing):
    file_rows = [
        ("P", 0, "1"),
        ("Q", 0, "1"),
        ("P", 30, "2"),
        ("P", 30, "3"),
        ("P", 1, "3"),
    ]
    for sku_code, export_day, pack_size in file_rows:
        row = {
            "sku_code": sku_code,
            "pack_size": pack_size,
            "__export_date": day(export_day),
        }
        exports_df = landing.stream(SKU_MASTER, row, maxFilesPerTrigger=1)
    feed_df = landing.run(products.publish_product_changes, exports_df).read(
        products.CHANGE_FEED.name
    )
    assert to_multiset(
        feed_df.select("sku_code", "export_date", "version_no", "pack_size")
    ) == to_multiset(
        [("P", day(0), 1, "1"), ("P", day(1), 2, "3"), ("Q", day(0), 1, "1")]
    )
