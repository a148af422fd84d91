"""Shard rows with a k-d tree over metadata columns, using only built-in Spark functions.

Each row is a weighted point. Each tree node covers a range of shard IDs and is split along its
widest dimension, at the exact weighted median, until each leaf is one shard. This colocates rows
with similar metadata, so filtered reads can skip irrelevant shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from routemart.llm.tasks import stored
from routemart.operators.frames import prepare_for_skew_join

# Slots are numbered in stripes of about this many bytes, so that no task sorts a whole shard.
STRIPE_BYTES = 1 << 20
MAX_STRIPES = 1 << 16

# A group is colocated only if its weight is at most this fraction of a shard's.
MAX_GROUP_SHARE = 0.1

_LOWER_SHARDS = "CAST(shards DIV 2 AS int)"
_POSITION = (
    "struct(place.coordinates[axis] AS value, place.tie AS tie, place.draw AS draw)"
)


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
    key: str = "doc_id",
    group: Column | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both contiguous from 0.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Each split is balanced
    to within half a row or group; a shard can be empty only if a row or group exceeds the shard
    size. Rows with the same ``group`` are colocated unless they exceed ``MAX_GROUP_SHARE`` of a
    shard. Slots are ordered by a hash of ``key``, giving a deterministic pseudorandom order.

    Numeric dimensions keep their order, with null and non-finite values first; other types are
    hashed. Ties are broken by ``key``. Rows with the same key (including null) and dimensions share
    a shard but get distinct slots. Null or negative sizes count as zero. All columns are preserved,
    except that existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    weight = F.greatest(size.cast("long"), F.lit(0))
    values = [_dimension_value(rows, name) for name in dimensions] or [F.lit(0.0)]
    total_weight, min_values, max_values = rows.agg(
        F.zeroifnull(F.sum(weight)),
        F.array(*map(F.min, values)),
        F.array(*map(F.max, values)),
    ).first()
    shards = shards or max(1, math.ceil(total_weight / target_bytes))

    location = F.struct(
        F.array(*map(_min_max_scale, values, min_values, max_values)).alias(
            "coordinates"
        ),
        F.xxhash64(key if group is None else group).alias("tie"),
        F.xxhash64(key).alias("draw"),
    )
    points = rows.select(
        F.struct("*").alias("row"),
        location.alias("place"),
        weight.alias("weight"),
        F.xxhash64(key).alias("draw"),
        F.lit(0).alias("shard"),
        F.lit(shards).alias("shards"),
    )
    if group is not None:
        points = _colocate_groups(
            stored(points), MAX_GROUP_SHARE * total_weight / shards
        )

    # Build the tree without the row payload; full rows are only routed through it at the end.
    metadata = stored(points.drop("row"))
    for _ in range((shards - 1).bit_length()):
        metadata, splits = _find_median_splits(metadata, len(values))
        metadata = _assign_child_nodes(metadata, splits)
        points = _assign_child_nodes(points, splits)
    num_stripes = min(MAX_STRIPES, 1 + total_weight // (shards * STRIPE_BYTES))
    passthrough_columns = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return _with_slots(points, metadata, num_stripes).select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _dimension_value(rows: DataFrame, name: str) -> Column:
    if not isinstance(rows.schema[name].dataType, NumericType):
        return F.xxhash64(name).cast("double")
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale a dimension to [0, 1] so that widths are comparable across dimensions."""
    return (
        F.lit(0.0)
        if low == high
        else F.coalesce((value - low) / (high - low), F.lit(0.0))
    )


def _colocate_groups(points: DataFrame, max_weight: float) -> DataFrame:
    """Give each group of at most ``max_weight`` a single location so that it cannot be split."""
    group_locations = points.groupBy(F.col("place.tie").alias("tie")).agg(
        F.when(F.sum("weight") <= max_weight, F.min("place")).alias("meeting")
    )
    return (
        points.join(
            prepare_for_skew_join(group_locations), F.col("place.tie") == F.col("tie")
        )
        .withColumn("place", F.coalesce("meeting", "place"))
        .select(*points.columns)
    )


def _find_median_splits(
    points: DataFrame, num_dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rematerialized points and the ``axis`` and ``cut`` of each node to split.

    The points are range-partitioned. Partition weights identify the partition containing each
    node's median, so only that partition needs a point-level cumulative sum.
    """
    coordinates = [F.col("place.coordinates")[axis] for axis in range(num_dimensions)]
    widths = F.array(*(F.max(value) - F.min(value) for value in coordinates))
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    split_axes = stored(points.groupBy("shard").agg(widest_axis.alias("axis")))
    partitioned_points = stored(
        points.join(split_axes, "shard")
        .withColumn("position", F.expr(_POSITION))
        .repartitionByRange("shard", "position")
        .withColumn("range", F.spark_partition_id())
    )

    by_node = Window.partitionBy("shard")
    cumulative_weight = F.sum("weight").over(by_node.orderBy("range"))
    lower_weight = F.sum("weight").over(by_node) * (
        F.expr(_LOWER_SHARDS) / F.col("shards")
    )
    median_partitions = (
        partitioned_points.filter("shards > 1")
        .groupBy("shard", "shards", "range")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("wanted", lower_weight - (cumulative_weight - F.col("weight")))
        .filter("0 < wanted AND wanted <= weight")
        .select("shard", "range", "wanted")
    )
    splits = (
        partitioned_points.join(median_partitions, ["shard", "range"])
        .groupBy("shard", "axis", "wanted", "position")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "excess",
            F.sum("weight").over(by_node.orderBy("position")) - F.col("wanted"),
        )
        .filter("0 <= excess AND excess < weight")
        .selectExpr(
            "shard", "axis", "position AS cut", "excess > weight / 2 AS cut_goes_up"
        )
    )
    return partitioned_points.select(*points.columns), stored(splits)


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to a child node, identified by the first ``shard`` in its range."""
    is_upper = F.expr(f"{_POSITION} > cut OR ({_POSITION} = cut AND cut_goes_up)")
    lower = F.expr(_LOWER_SHARDS)
    child_columns = {
        "shard": F.col("shard") + F.when(is_upper, lower).otherwise(0),
        "shards": F.when(is_upper, F.col("shards") - lower).otherwise(
            F.greatest(lower, F.lit(1))
        ),
    }
    return (
        points.join(splits, "shard", "left")
        .withColumns(child_columns)
        .select(*points.columns)
    )


def _with_slots(points: DataFrame, metadata: DataFrame, num_stripes: int) -> DataFrame:
    stripe = F.pmod("draw", F.lit(num_stripes)).alias("stripe")
    count = F.count("*")
    cumulative_count = F.sum(count).over(Window.partitionBy("shard").orderBy("stripe"))
    stripe_offsets = metadata.select("shard", stripe).groupBy("shard", "stripe")
    stripe_offsets = stored(
        stripe_offsets.agg((cumulative_count - count).alias("first_slot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("draw", "place")
    )
    return (
        points.select("*", stripe)
        .join(stripe_offsets, ["shard", "stripe"])
        .withColumn("slot", F.col("first_slot") + row_number - 1)
    )
