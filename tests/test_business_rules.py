"""Tests for the warehouse business rules, using cases small enough to verify by hand."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from routemart.models import sales, service, to_date
from routemart.models.lookups import service_calendar
from routemart.models.products import product_snapshots, product_versions
from routemart.sources import catalog
from tests.support import to_multiset, day, frame, make_sales_row

JANUARY = {"year": 2021, "month": 1, "eomonth": day(27)}
INTERVAL_SCHEMA = "year int, month int, __start_date date, __end_date date"
PROFILE = ("N", "C1", "K1")


def make_listing_intervals_df(spark, *intervals):
    """Build January listing intervals from (customer, route, start day, end day) tuples."""
    columns = ", ".join(f"{name} string" for name in service.SERVICE_COLUMNS)
    defaults = (
        JANUARY | dict(zip(service.PROFILE_COLUMNS, PROFILE)) | {"vendor_code": "V1"}
    )
    rows = [
        defaults
        | {
            "customer_code": c,
            "route_code": r,
            "__start_date": day(start),
            "__end_date": day(end),
        }
        for c, r, start, end in intervals
    ]
    return frame(spark, f"{columns}, eomonth date, {INTERVAL_SCHEMA}", rows)


def make_purchase_totals_df(spark, *totals):
    """Build totals valid throughout January from (customer, product group, quantity) tuples."""
    schema = f"customer_code string, sku_group_code string, quantity bigint, {INTERVAL_SCHEMA}"
    return frame(
        spark, schema, [(*total, 2021, 1, day(0), day(27)) for total in totals]
    )


def make_rules_df(spark, *rules):
    """Build rules from (product group, segment, group, item minimum, group minimum) tuples."""
    rows = [(*PROFILE, *rule, day(0), day(27)) for rule in rules]
    return frame(spark, catalog.ASSESSMENT_CONDITION_MAPPING.schema, rows)


def test_last_week_of_month_uses_service_list_from_preceding_saturday(spark, calendar):
    intervals = make_listing_intervals_df(
        spark, ("sat", "R1", 19, 19), ("fri", "R1", 18, 18), ("sun", "R1", 20, 20)
    )
    service_list = service.build_service_list(intervals, service_calendar(calendar))
    assert to_multiset(
        service_list.select("customer_code", "d_date", "sol_date")
    ) == to_multiset(
        [("fri", day(18), day(18)), ("sun", day(20), day(20))]
        + [("sat", day(offset), day(19)) for offset in (19, *range(21, 28))]
    )


def test_corrected_quantity_is_separate_line_unless_corrections_are_applied(spark):
    exports = [
        make_sales_row("A", 0, quantity_sold=10),
        make_sales_row("A", 1, quantity_sold=8),
    ]
    lines = sales.get_latest_lines(frame(spark, catalog.SALES_DATA.schema, exports))
    assert to_multiset(lines.select("quantity")) == to_multiset([(10,), (8,)])
    assert to_multiset(
        sales.apply_quantity_corrections(lines).select("quantity", "quantities_seen")
    ) == to_multiset([(8, 2)])


def test_product_version_is_active_only_if_in_previous_day_export(spark):
    product_export_days = [("listed", 0), ("listed", 9), ("dropped", 8)]
    exports = [
        {"sku_code": code, "__export_date": day(offset)}
        for code, offset in product_export_days
    ]
    snapshots = product_snapshots(
        frame(spark, catalog.SKU_MASTER.schema, exports),
        frame(spark, catalog.CODE_LISTS.schema, []),
    )
    versions = product_versions(snapshots, run_date=day(10))
    assert to_multiset(
        versions.select("product_code", "__end_date", "__is_active")
    ) == to_multiset([("listed", date(2099, 12, 31), 1), ("dropped", day(8), 0)])


def test_overlapping_conditions_inflate_activity_and_gaps_are_inactive(spark, calendar):
    conditions = [(day(0), day(1), 20), (day(1), day(2), 30), (day(4), day(4), 10)]
    conditions.append((day(0), None, 1))
    conditions = frame(spark, catalog.DIM_QTY_CONDITION.schema, conditions)
    inputs = (
        service.count_service_rows_by_interval(
            make_listing_intervals_df(spark, ("shop", "R1", 0, 5))
        ),
        make_purchase_totals_df(spark, ("shop", "cola", 10), ("shop", "tea", 10)),
        to_date.build_activity_thresholds(conditions, calendar),
    )
    for build_intervals, expected_offsets in (
        (to_date.build_active_intervals, [1, 4]),
        (to_date.build_deduplicated_active_intervals, [4]),
    ):
        active_dates = to_date.build_daily_active_customers(
            build_intervals(*inputs)
        ).select("d_date")
        assert to_multiset(active_dates) == to_multiset(
            (day(offset),) for offset in expected_offsets
        )
