"""Tests that large tables use few shuffles, with keys that colocate related rows."""

import re

import pytest
from routemart.incremental.restatement import (
    FIGURES,
    get_close_snapshot_table,
    restate,
    get_restatements_since,
)
from routemart.learning.ranking_outlook import predict_ranking_achievement
from routemart.models.sales import (
    join_line_dimensions,
    enrich_sales,
    build_settled_sales,
)
from routemart.models.to_date import compute_product_mtd
from routemart.plans import Warehouse
from routemart.sources.catalog import SALES_DATA
from routemart.sources.scratch import materialize
from tests.support import to_multiset, day, frame, make_sales_row


def get_physical_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle, from last to first."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ", get_physical_plan(df)
    )


@pytest.fixture
def warehouse(spark, messy_dir, messy_target):
    return Warehouse(spark, messy_dir, messy_target)


def test_bridge_codes_are_added_after_last_shuffle(warehouse, sql_conf):
    lines_df = warehouse.frame(join_line_dimensions)
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_shuffle_keys(lines_df)[:2] == ["customer_code", "product_code"]


def test_product_mtd_uses_single_shuffle(warehouse, calendar):
    mtd_df = compute_product_mtd(materialize(warehouse.frame(enrich_sales)), calendar)
    assert get_shuffle_keys(mtd_df) == ["customer_code, product_code"]


def test_deduplication_partitions_lines_by_order(warehouse, calendar):
    lines_df = materialize(warehouse.frame(join_line_dimensions))
    bridge_keys = "rel_customer_vendor_code, rel_customer_route_code"
    assert get_shuffle_keys(build_settled_sales(lines_df)) == [
        f"order_no, order_date, {bridge_keys}"
    ]
    assert get_shuffle_keys(enrich_sales(lines_df, calendar)) == [
        "order_no, order_date, customer_code"
    ]


def test_ranking_prediction_pushes_down_month_filter(spark, messy_dir, sql_conf):
    sql_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        predict_ranking_achievement(Warehouse(spark, messy_dir), day(41))
    )
    assert f"GreaterThanOrEqual(order_date,{day(28)})" in plan
    assert f"LessThanOrEqual(order_date,{day(55)})" in plan


def test_restatement_comparison_shuffles_by_customer(spark, store, calendar):
    with store.transaction() as tx:
        restate(
            tx, frame(spark, SALES_DATA.schema, [make_sales_row("timely", 0)]), calendar
        )
        tx.copy(FIGURES, get_close_snapshot_table(day(1)).name)
        restate(
            tx,
            frame(spark, SALES_DATA.schema, [make_sales_row("late", 5, ordered=1)]),
            calendar,
        )
    restatements_df = get_restatements_since(store, day(1))
    assert get_shuffle_keys(restatements_df) == ["customer_code"]
    assert to_multiset(restatements_df) == to_multiset([("001", day(1), 1, 2, 1, 2)])
