"""Test the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest

from routemart import jobs
from routemart.models.build import PUBLISHED
from routemart.models.parties import customer_versions
from routemart.models.sales import get_latest_lines
from routemart.operators.frames import prepare_for_skew_join
from routemart.operators.intervals import lookup_version
from routemart.plans import Model, Warehouse
from routemart.settings import DEFAULT_RUN_DATE
from routemart.sources.catalog import SALES_DATA, USER_CHANGELOG
from tests.support import day, frame


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, messy_dir, messy_target):
    """Return the physical plan of each published or upstream model, using materialized inputs."""
    jobs.warehouse_build(spark, messy_dir, messy_target)
    nodes = list({node for model in PUBLISHED for node in (model, *model.upstream)})
    dfs_by_node = dict(
        zip(nodes, Warehouse(spark, messy_dir, messy_target).frames(*nodes))
    )
    return {
        node.name: get_physical_plan(
            node(
                *map(dfs_by_node.get, node.inputs),
                *[DEFAULT_RUN_DATE] * node.takes_run_date,
            )
        )
        for node in nodes
        if isinstance(node, Model)
    }


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]
)
def test_warehouse_plans_use_only_equi_joins_and_no_python_udfs(plans, operator):
    assert [name for name, plan in plans.items() if operator in plan] == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir, sql_conf):
    sql_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(customer_versions(USER_CHANGELOG.read(spark, messy_dir)))
    assert "EqualTo(country,VN)" in plan and "keyaccount" not in plan


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, messy_dir):
    plan = get_physical_plan(get_latest_lines(SALES_DATA.read(spark, messy_dir)))
    assert re.findall("Exchange|partial_max", plan) == ["Exchange", "partial_max"]


@pytest.fixture
def hot_facts(spark, sql_conf):
    """Return skewed facts where one key accounts for a third of the rows.

    Disables auto-broadcast joins and lowers the AQE size thresholds to trigger skew handling.
    """
    sql_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    return spark.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS line",
        "if(id % 3 = 0, 0, id % 1000) AS key",
        f"DATE'{day(0)}' AS d",
    )


def assert_complete_and_skew_split(joined_df) -> None:
    count_df = joined_df.distinct().groupBy().count()
    assert count_df.collect()[0][0] == 300_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(count_df)


def test_skewed_partition_is_split_when_dimension_is_too_large_to_broadcast(
    spark, hot_facts
):
    versions = [(key, day(0), day(9)) for key in range(1000)]
    versions = frame(spark, "key bigint, __start_date date, __end_date date", versions)
    assert_complete_and_skew_split(
        lookup_version(hot_facts, versions, ["key"], "d", "inner")
    )


def test_skewed_partition_is_split_when_facts_join_their_own_aggregate(hot_facts):
    assert_complete_and_skew_split(
        hot_facts.join(prepare_for_skew_join(hot_facts.groupBy("key").count()), "key")
    )


def test_rollup_plan_has_single_expand_operator(spark, messy_dir, messy_target):
    rollup_df = jobs.sales_force_rollup(spark, messy_dir, target_dir=messy_target)
    assert get_physical_plan(rollup_df).count("Expand ") == 1
