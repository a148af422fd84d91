"""Test that incremental jobs match a full build, even when interrupted or rerun."""

import shutil
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from routemart.incremental import restatement, staging
from routemart.incremental.product_history import (
    DIMENSION,
    LateExportError,
    dim_product_merge,
    merge_product_exports,
)
from routemart.sources.catalog import (
    CODE_LISTS,
    DIM_DATE,
    DIM_QTY_CONDITION,
    SALES_DATA,
    SKU_MASTER,
    USER_CHANGELOG,
    VISIT_PLAN_APPEND,
    split_exports,
)
from tests.messy import make_calendar_rows
from tests.support import (
    DuckDBReference,
    append_source,
    to_multiset,
    day,
    frame,
    make_sales_row,
    write_source,
)


def test_product_history_merges_incrementally(spark, store, messy_dir):
    exports_df = SKU_MASTER.read(spark, messy_dir)
    code_lists_df = CODE_LISTS.read(spark, messy_dir)
    for cutoff_day in (10, 11, 11, 60):
        with store.transaction() as tx:
            available_df, _ = split_exports(exports_df, day(cutoff_day))
            merge_product_exports(tx, available_df, code_lists_df, day(cutoff_day + 1))
    listed_skus_df = exports_df.filter(f"__export_date = '{day(60)}'").select(
        "sku_code"
    )
    dimension_df = store.read(DIMENSION.name)
    current_df = dimension_df.filter("__end_date = '2099-12-31'").select("product_code")
    assert set(current_df.collect()) == set(listed_skus_df.collect())

    merged_df = dim_product_merge(spark, messy_dir, target_dir=store.root.path)
    DuckDBReference(messy_dir).assert_matches(merged_df, "FROM dim_product")


def test_out_of_order_product_export_raises(spark, store):
    code_lists_df = frame(spark, CODE_LISTS.schema, [])
    export_dfs = [
        frame(spark, SKU_MASTER.schema, [{"__export_date": day(n)}]) for n in (5, 4)
    ]
    with pytest.raises(LateExportError), store.transaction() as tx:
        for export_df in export_dfs:
            merge_product_exports(tx, export_df, code_lists_df, day(6))


def test_merge_with_late_arriving_product_rows_matches_full_build(spark, tmp_path):
    write_source(tmp_path, CODE_LISTS, [])
    for batch in ([("P", 0, "1"), ("P", 80, "1")], [("P", 40, "2"), ("Q", 80, "1")]):
        rows = [
            {"sku_code": c, "__export_date": day(n), "pack_size": s}
            for c, n, s in batch
        ]
        append_source(tmp_path, SKU_MASTER, rows)
        merged_df = dim_product_merge(
            spark, str(tmp_path), target_dir=str(tmp_path / "target")
        )
    assert merged_df.count() == 4
    DuckDBReference(tmp_path).assert_matches(merged_df, "FROM dim_product")


def test_each_refresh_reports_restatements_against_requested_close_date(
    spark, tmp_path
):
    def run_restatement(close_day: int, *new_rows):
        if new_rows:
            append_source(tmp_path, SALES_DATA, new_rows)
        report_df = restatement.customer_mtd_restatement(
            spark, str(tmp_path), day(close_day), target_dir=str(tmp_path / "target")
        )
        return sorted(
            map(tuple, report_df.select("d_date", "old_qty", "new_qty").collect())
        )

    write_source(tmp_path, DIM_DATE, make_calendar_rows())
    assert run_restatement(
        27, make_sales_row("A", 27, 27), make_sales_row("B", 30, 27)
    ) == [(day(27), 1, 2)]
    assert run_restatement(
        27, make_sales_row("C", 60, 27), make_sales_row("D", 60, 55)
    ) == [(day(27), 1, 3)]
    assert run_restatement(55) == [(day(27), 2, 3), (day(55), 0, 1)]
    assert run_restatement(27, make_sales_row("backdated", 27, 27)) == [(day(27), 2, 4)]


def test_corrected_order_date_restates_only_affected_months(spark, store, calendar):
    def restate(*rows):
        with store.transaction() as tx:
            restatement.restate(tx, frame(spark, SALES_DATA.schema, rows), calendar)
        return store.layout(restatement.FIGURES.name)

    before = restate(
        make_sales_row("december", 0, ordered=-1),
        make_sales_row("moved", 27, ordered=27),
    )
    with store.transaction() as tx:
        tx.copy(restatement.FIGURES, restatement.get_close_snapshot_table(day(29)).name)
    after = restate(make_sales_row("moved", 40, ordered=28))
    assert restate(make_sales_row("moved", 40, ordered=28)) == after
    assert after == {
        str(day(-1)): before[str(day(-1))],
        str(day(55)): after[str(day(55))],
    }
    report_df = restatement.get_restatements_since(store, day(29)).select(
        "d_date", "old_qty", "new_qty"
    )
    assert to_multiset(report_df) == to_multiset(
        [(day(27), 1, 0), (day(28), 0, 1), (day(29), 0, 1)]
    )
    mtd_df = store.read(restatement.FIGURES.name).select("d_date", "quantity")
    assert to_multiset(mtd_df) == to_multiset(
        (day(offset), 1) for offset in (-1, *range(28, 56))
    )


HEADER = (
    "order_code,customer_code,vendor_code,order_date,settlement_date,invoice_code,invoice_date,"
    "sku_code,quantity_sold,net_revenue,isgift"
)


def write_sales_export(base_dir, export_date: date, *lines: str) -> None:
    path = base_dir / f"export_date={export_date}"
    path.mkdir(parents=True, exist_ok=True)
    (path / "sales.csv").write_text("\n".join([HEADER, *lines]))


@pytest.mark.parametrize("line_break, multi_line", [("%0A", False), ("\n", True)])
def test_invalid_rows_are_quarantined_raw_and_reload_overwrites_partition(
    store, tmp_path, line_break, multi_line
):
    landing_dir = tmp_path / "deliveries"
    # Synthetic export lines, deliberately corrupted for this test.
    valid_line = f'"a, ""b""{line_break}c", 001 ,V,04-01-2021,,,"",P,2,1.50,0'
    write_sales_export(
        landing_dir,
        day(0),
        valid_line,
        'O2,001,"",bad,,,,P,1,1,0',
        "O3,001,V,4-1-2021,,,,P,1,1,0",
    )
    invalid_lines = [
        "O4,001,V,04-01-2021,,,x,P,1,,0",
        "O5,001,V,04-01-2021,,,,P,two,1,0",
    ]
    write_sales_export(landing_dir, day(1), *invalid_lines)
    staging.load_deliveries(store, str(landing_dir), multi_line=multi_line)

    staged_df = store.read(staging.STAGING.name).select(
        "order_code", "customer_code", "order_date"
    )
    assert to_multiset(staged_df) == to_multiset([('a, "b"\nc', " 001 ", day(0))])
    quarantined_df = store.read(staging.QUARANTINE.name).select(
        "order_date", "quantity_sold", "outcome"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [
            ("bad", "1", "missing_key"),
            ("4-1-2021", "1", "bad_order_date"),
            ("04-01-2021", "1", "bad_other_date"),
            ("04-01-2021", "two", "missing_amount"),
        ]
    )

    write_sales_export(landing_dir, day(1), valid_line, valid_line)
    staging.load_deliveries(store, str(landing_dir), [day(1)], multi_line)
    assert to_multiset(staging.summarize_loads(store)) == to_multiset(
        [
            (day(0), "accepted", 1, 2, Decimal("1.5")),
            (day(0), "missing_key", 1, 1, 1),
            (day(0), "bad_order_date", 1, 1, 1),
            (day(1), "accepted", 2, 4, 3),
        ]
    )


def test_lines_with_wrong_field_count_are_quarantined(store, tmp_path):
    # Synthetic lines: one has a decimal comma that would shift the amounts, one is truncated.
    lines = ["O1,001,V,04-01-2021,,,,P,2,1,50,0", "O2,001,V,04-01-2021,,,,P,2,1"]
    write_sales_export(tmp_path / "deliveries", day(0), *lines)
    staging.load_deliveries(store, str(tmp_path / "deliveries"))
    quarantined_rows = store.read(staging.QUARANTINE.name).collect()
    assert to_multiset(
        (row.outcome, row.malformed_line.strip()) for row in quarantined_rows
    ) == to_multiset(("malformed", line) for line in lines)
    assert store.read(staging.STAGING.name).isEmpty()


def test_large_file_is_split_across_input_partitions(spark, sql_conf, tmp_path):
    sql_conf({"spark.sql.files.maxPartitionBytes": "10k"})
    write_sales_export(tmp_path, day(0), *["100%25,001,V,04-01-2021,,,,P,2,1,0"] * 1000)
    df = staging.read_deliveries(spark, str(tmp_path), [str(day(0))])
    row_counts = to_multiset(df.selectExpr("order_code", "spark_partition_id()"))
    assert (
        len(row_counts) > 2
        and row_counts.total() == 1000
        and {code for code, _ in row_counts} == {"100%"}
    )
