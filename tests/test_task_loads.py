"""Tests that the sales pipeline processes and shuffles only the data it needs. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from routemart.incremental.month_rebuild import _get_latest_order_lines
from routemart.models import sales, to_date
from routemart.operators.day_sets import count_distinct_per_day
from routemart.plans import Warehouse
from routemart.sources.catalog import SALES_DATA
from routemart.sources.scratch import materialize
from tests.support import to_multiset, day, frame, make_sales_row, write_source
from tests.test_shuffles import get_physical_plan, get_shuffle_keys


def test_rebuild_deduplicates_only_matching_orders_across_all_exports(spark, tmp_path):
    redated_rows = [
        make_sales_row("in", 1),
        make_sales_row("in", 40, ordered=30),
        make_sales_row("out", 31, 30),
        make_sales_row("out", 40),
    ]
    write_source(
        tmp_path,
        SALES_DATA,
        redated_rows + [make_sales_row(str(order_no), 0) for order_no in range(200)],
    )
    date_filter = F.col("order_date") == f"{day(30):%d-%m-%Y}"
    lines_df = _get_latest_order_lines(Warehouse(spark, str(tmp_path)), date_filter)
    assert to_multiset(lines_df.select("order_no", "order_date")) == to_multiset(
        [("in", day(30)), ("out", day(0))]
    )


def test_count_distinct_per_day_avoids_shuffle_by_code_and_day(spark):
    rows = [
        ("m", code, day(offset)) for code in ("a", "a", None) for offset in range(130)
    ]
    df = frame(
        spark, "model string, code string, d_date date", [*rows, ("m", "b", day(70))]
    )
    counts_df = count_distinct_per_day(df, ["model"], "code", "d_date")
    assert not any(
        "code" in keys and "d_date" in keys for keys in get_shuffle_keys(counts_df)
    )
    assert to_multiset(counts_df) == to_multiset(
        ("m", day(offset), 1 + (offset == 70)) for offset in range(130)
    )


@pytest.fixture
def warehouse(spark, messy_dir, messy_target):
    return Warehouse(spark, messy_dir, messy_target)


@pytest.fixture
def partitions(sql_conf):
    """Set and return the initial shuffle partition count, with automatic broadcast joins disabled."""
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    sql_conf(
        {initial_partitions_key: "11", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    return 11


def count_rows_per_task(df) -> list[int]:
    return list(map(len, df.rdd.glom().collect()))


def test_order_details_deduplication_does_not_coalesce_partitions(
    warehouse, partitions
):
    lines_df = materialize(warehouse.frame(sales.join_line_dimensions))
    assert (
        len(
            count_rows_per_task(
                sales.select_order_details(sales.build_settled_sales(lines_df))
            )
        )
        == partitions
    )


def test_enriched_sales_deduplication_does_not_coalesce_partitions(
    warehouse, calendar, partitions
):
    lines_df = materialize(warehouse.frame(sales.enrich_sales.inputs[0]))
    assert (
        len(count_rows_per_task(sales.enrich_sales(lines_df, calendar))) == partitions
    )


def test_product_mtd_avoids_surrogate_keys_and_shuffle_by_order(warehouse, partitions):
    overrides = {
        sales.get_latest_lines: materialize(warehouse.frame(sales.get_latest_lines))
    }
    mtd_df = warehouse.frame(to_date.compute_product_mtd, overrides)
    expected_keys = {"product_code", "customer_code", "customer_code, product_code"}
    assert set(get_shuffle_keys(mtd_df)) == expected_keys | {
        "_right_product_code",
        "_right_customer_code",
    }
    assert "_sid" not in get_physical_plan(
        mtd_df
    ) and "rel_customer" not in get_physical_plan(mtd_df)
