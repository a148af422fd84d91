import math
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from routemart.llm import sharding
from routemart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents_df, make_edge_case_rows, uses_python_udf
from tests.support import to_multiset, frame

POINTS_SCHEMA = "doc_id long, x double, y double, bytes long"


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_grid_is_sharded_by_quadrant_and_all_rows_are_written(spark, tmp_path):
    grid = [
        (n, x, 100.0 * y, 5) for n, (x, y) in enumerate(product(range(8), repeat=2))
    ]
    points = frame(spark, POINTS_SCHEMA, grid)
    sharded_df = assign_shards(points, ["x", "y"], F.col("bytes"), target_bytes=80)
    assert not uses_python_udf(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")))
    assert to_multiset(
        row[:4] for rows in shards.values() for row in rows
    ) == to_multiset(grid)
    for shard, rows in shards.items():
        assert {2 * (row.x > 3) + (row.y > 300) for row in rows} == {shard}


def test_skewed_group_is_split_and_small_groups_stay_colocated(
    spark, monkeypatch, sql_conf
):
    monkeypatch.setattr(sharding, "STRIPE_BYTES", 100)
    sql_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, "hot copy", "hot") for n in range(300)]
    rows += [(n, f"text {n // 2}", f"source {n % 7}") for n in range(300, 800)]
    docs = make_documents_df(spark, rows, ", source string")
    shards = group_by_shard(
        assign_shards(docs, ["source"], F.length("text"), 5, group=F.col("text"))
    )
    assert sorted(shards) == list(range(5))
    assert all(abs(len(rows) - 160) <= 3 for rows in shards.values())
    group_shard_pairs = {
        (row.text, row.shard)
        for rows in shards.values()
        for row in rows
        if row.doc_id >= 300
    }
    assert len(group_shard_pairs) == 250


def test_edge_case_rows_are_assigned_slots_and_preserve_columns(spark):
    x_values = [None, math.nan, math.inf, -1.0, 2.5] * 3
    rows = [(*row, x) for row, x in zip(make_edge_case_rows(0), x_values)]
    docs = make_documents_df(spark, rows, ", x double, lang string")
    sharded_df = assign_shards(docs, ["x", "lang"], F.length("text"), shards=2)
    passthrough_columns = [
        name for name in docs.columns if name not in ("shard", "slot")
    ]
    assert sharded_df.columns == [*passthrough_columns, "shard", "slot"]
    sharded_rows = [row for rows in group_by_shard(sharded_df).values() for row in rows]
    assert to_multiset((*row[:2], row.weight) for row in sharded_rows) == to_multiset(
        (*r[:2], "weight") for r in rows
    )


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(
            frame(spark, POINTS_SCHEMA, []), ["x"], F.col("bytes"), 2
        ).collect()
        == []
    )
