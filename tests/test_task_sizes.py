"""Tests that the data volume per task stays bounded as the input grows."""

from unittest import mock

import pytest

from routemart.plans import Warehouse
from routemart.sources.catalog import SALES_DATA
from tests.support import append_source, make_sales_row


@pytest.fixture
def session(spark):
    """Return a new Spark session whose configuration no job has modified."""
    return spark.newSession()


def test_shuffle_partitions_scale_with_sales_input_size(session, tmp_path):
    session.conf.set("spark.sql.shuffle.partitions", "15")
    for expected_partitions in (15, 20, 30):
        append_source(tmp_path, SALES_DATA, [make_sales_row("order", 0)])
        bytes_per_partition = (
            tmp_path / "sales_data.parquet" / "0.parquet"
        ).stat().st_size // 10
        with mock.patch(
            "routemart.session.INPUT_BYTES_PER_PARTITION", bytes_per_partition
        ):
            Warehouse(session, str(tmp_path))
        plan = session.sql("EXPLAIN SELECT DISTINCT id % 7 FROM range(100)").first()[0]
        assert f", {expected_partitions}), ENSURE_REQUIREMENTS" in plan


def test_partitioned_write_does_not_sort_rows(session, tmp_path):
    Warehouse(session, str(tmp_path))
    session.sql(f"""CREATE TABLE divided (id bigint, part bigint) USING parquet
            PARTITIONED BY (part) LOCATION '{tmp_path}'""")
    plan = session.sql(
        "EXPLAIN INSERT INTO divided SELECT id, id % 7 FROM range(100)"
    ).first()[0]
    session.sql("DROP TABLE divided")
    assert "WriteFiles" in plan and "Sort [" not in plan


@pytest.mark.parametrize("own_limit, tasks", [(None, 6), ("32m", 3)])
def test_max_partition_bytes_is_16_mb_unless_overridden(
    session, tmp_path, own_limit, tasks
):
    # Make each file count as 8 MB and stop Spark from splitting the scan further to use all cores.
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if own_limit:
        session.conf.set("spark.sql.files.maxPartitionBytes", own_limit)
    for order_no in range(12):
        append_source(tmp_path, SALES_DATA, [make_sales_row(str(order_no), 0)])
    assert (
        Warehouse(session, str(tmp_path)).frame(SALES_DATA).rdd.getNumPartitions()
        == tasks
    )
