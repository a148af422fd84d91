"""Tests that approximate reports stay within their error bounds relative to exact results."""

from decimal import Decimal

import pytest
from routemart.reports.sales import (
    approx_order_value_quantiles,
    estimate_order_value_quantiles,
)
from routemart.sources.catalog import SALES_DATA
from tests.support import DuckDBReference, data_dir, frame


@pytest.fixture(params=["messy", "sf0.01"])
def source(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir(request.param)


def test_quantiles_are_order_values_within_rank_error_bounds(spark, source):
    orders = DuckDBReference(source).rows("""
        SELECT year, month, vendor_code, list(value ORDER BY value) FROM (
            SELECT year, month, vendor_code, sum(nsr) AS value FROM sales_as_ordered
            WHERE vendor_code IS NOT NULL
            GROUP BY year, month, vendor_code, customer_code, order_no)
        GROUP BY year, month, ROLLUP (vendor_code)""")
    values_by_group = {row[:3]: row[3] for row in orders}
    rows = approx_order_value_quantiles(spark, source).collect()
    assert {row[:3]: row.order_count for row in rows} == {
        k: len(v) for k, v in values_by_group.items()
    }
    for row in rows:
        values = values_by_group[row[:3]]
        n = row.order_count
        assert row.p50 <= row.p90 <= row.p99
        for per_mille, estimate in ((500, row.p50), (900, row.p90), (990, row.p99)):
            min_rank = (per_mille - 5) * n // 1000
            max_rank = -(-(per_mille + 5) * n // 1000)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    large_value = Decimal("1234567890123456.78")
    schema = (
        "year int, month int, vendor_code string, customer_code string, order_no string"
    )
    values = [Decimal("0.07"), Decimal("-0.29"), large_value]
    lines = [(2021, 1, "V", None, str(i), value) for i, value in enumerate(values)]
    rows = estimate_order_value_quantiles(
        frame(spark, f"{schema}, nsr decimal(18,2)", lines)
    ).collect()
    assert [(row.p50, row.p90, row.p99) for row in rows] == [
        (Decimal("0.07"), large_value, large_value)
    ] * 2
