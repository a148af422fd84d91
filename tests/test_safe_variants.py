"""Test the null-safe and deduplicated job variants against hand-computed examples."""

from decimal import Decimal

from routemart.models import lookups, products, sales_force, to_date
from routemart.quality.inflation import compute_month_end_totals
from routemart.sources.catalog import (
    CHANNEL_CODE_MAPPING,
    CODE_LISTS,
    MAPPING_AREA_REGION,
    ORG_CHART,
    SKU_MASTER,
)
from tests.support import to_multiset, day, frame

VALIDITY_COLUMNS = ("__start_date", "__end_date")
INTERVAL_SCHEMA = (
    "customer_code string, year int, month int, __start_date date, __end_date date"
)


def make_january_org_chart(spark, week1_rows: list[dict], week3_rows: list[dict]):
    """Build an org chart from the two January snapshots (weeks 1 and 3)."""
    weekly_rows = [(1, row) for row in week1_rows] + [(3, row) for row in week3_rows]
    rows = [{"year": 2021, "month": 1, "week": week} | row for week, row in weekly_rows]
    return frame(spark, ORG_CHART.schema, rows)


def build_product_snapshots(spark, *rows):
    columns = ("sku_code", "__export_date", "pack_size", "conversion")
    exports_df = frame(
        spark, SKU_MASTER.schema, [dict(zip(columns, row)) for row in rows]
    )
    return products.product_snapshots(exports_df, frame(spark, CODE_LISTS.schema, []))


def test_null_area_manager_name_yields_single_territory_manager_version(
    spark, calendar
):
    rows = [{"asm_code": "A", "tsm_code": "T", "tsm_name": "Tam"}]
    daily_df = sales_force.build_daily_org_chart(
        make_january_org_chart(spark, rows, rows), calendar
    )
    area_managers_df = sales_force.build_null_safe_area_manager_versions(
        daily_df, day(99)
    )
    versions_df = sales_force.build_null_safe_territory_manager_versions(
        daily_df, area_managers_df, day(99)
    )
    assert to_multiset(
        versions_df.select("asm_code_sid", *VALIDITY_COLUMNS)
    ) == to_multiset([("A|20210104|20210131", day(0), day(27))])


def test_null_route_attribute_is_distinct_from_literal_blank(spark, calendar):
    org_chart_df = make_january_org_chart(
        spark, [{"route_id": "R"}], [{"route_id": "R", "channel": "Blank"}]
    )
    org_chart_df = org_chart_df.union(
        org_chart_df.filter("week = 1").withColumn("month", org_chart_df.month + 1)
    )
    regions_df = frame(spark, MAPPING_AREA_REGION.schema, [])
    daily_df = sales_force.build_daily_org_chart(org_chart_df, calendar)
    versions_df = sales_force.build_null_safe_route_versions(
        daily_df, regions_df, day(99)
    )
    assert to_multiset(versions_df.select(*VALIDITY_COLUMNS)) == to_multiset(
        (day(n), day(n + 13)) for n in (0, 14, 28)
    )


def test_conflicting_org_chart_rows_yield_overlapping_versions(spark, calendar):
    name_variants = [{"asm_code": "A", "asm_name": name} for name in (None, "An")]
    org_chart_df = make_january_org_chart(spark, name_variants, name_variants[:1])
    regions_df = frame(spark, MAPPING_AREA_REGION.schema, [])
    history_df = sales_force.build_position_history(
        org_chart_df, calendar, regions_df, day(27)
    )
    assert to_multiset(
        history_df.select("name", *VALIDITY_COLUMNS, "__is_active")
    ) == to_multiset([(None, day(0), day(27), 1), ("An", day(0), day(13), 0)])


def test_product_versions_do_not_overlap_when_concatenated_attributes_collide(spark):
    rows = [
        ("P", day(0), "330", "24"),
        ("P", day(1), "33", "024"),
        ("P", day(2), "330", "24"),
    ]
    versions_df = products.null_safe_product_versions(
        build_product_snapshots(spark, *rows), day(99)
    )
    assert to_multiset(versions_df.select(*VALIDITY_COLUMNS)) == to_multiset(
        (day(n), day(n)) for n in range(3)
    )


def test_product_listing_tolerates_two_missed_exports_but_not_three(spark):
    rows = [("two", day(4)), ("two", day(7)), ("three", day(2)), ("three", day(6))]
    rows += [("changed", day(7), "1"), ("changed", day(8), "2")]
    versions_df = products.product_listings(
        build_product_snapshots(spark, *rows), run_date=day(10)
    )
    assert sorted(
        to_multiset(versions_df.select("product_code", "__start_date", "__is_active"))
    ) == [
        ("changed", day(7), 0),
        ("changed", day(8), 1),
        ("three", day(2), 0),
        ("three", day(6), 0),
        ("two", day(4), 1),
    ]


def test_multiple_service_rows_do_not_duplicate_sales(spark):
    service_intervals = [("C", 2021, 1, day(0), day(1), day(27), 2)]
    sales_intervals = [("C", 2021, 1, day(1), day(27), "P", 5, Decimal(7))]
    result_df = to_date.build_deduplicated_cumulative_sales(
        frame(
            spark,
            f"{INTERVAL_SCHEMA}, eomonth date, service_rows long",
            service_intervals,
        ),
        frame(
            spark,
            f"{INTERVAL_SCHEMA}, product_code string, quantity long, nsr decimal(28,2)",
            sales_intervals,
        ),
    )
    assert to_multiset(result_df) == to_multiset([(day(1), "C", "P", 5, 7)])


def test_inflation_audit_reports_published_and_deduplicated_month_end_totals(
    spark, calendar
):
    schema = """d_date date, customer_code string, is_service_customer int, is_active_customer int,
        is_achieve_ranking_customer int, mtd_qty long, mtd_nsr decimal(28,2)"""
    rows = [(day(offset), "C", 1, 1, 0, 5, Decimal(7)) for offset in (26, 27)]
    totals_df = compute_month_end_totals(
        frame(spark, schema, rows * 2), frame(spark, schema, rows), calendar
    )
    assert to_multiset(totals_df) == to_multiset(
        [
            (2021, 1, "published", 2, 2, 0, 10, 14),
            (2021, 1, "counted_once", 1, 1, 0, 5, 7),
        ]
    )


def test_subchannels_are_sorted_by_code_trade_channel_and_channel(spark):
    expected = [
        ("1", "z", "a", "y"),
        ("1", "y", "b", "a"),
        ("1", "x", "b", "b"),
        ("2", "", "", ""),
    ]
    mapping_df = frame(spark, CHANNEL_CODE_MAPPING.schema, reversed(expected))
    assert list(map(tuple, lookups.subchannels(mapping_df).collect())) == expected
