"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.session import get_initial_shuffle_partitions


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_variants(df: DataFrame, *variants: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per variant, in a single pass.

    A variant maps column names to SQL expressions over the row. Columns that it omits keep their
    value, or are null if only other variants introduce them.
    """
    variant_cols = list(dict.fromkeys(name for variant in variants for name in variant))
    passthrough = {name: f"`{name}`" for name in df.columns}
    values = [
        (passthrough | variant).get(name, "NULL")
        for variant in variants
        for name in variant_cols
    ]
    return df.selectExpr(
        *(column for name, column in passthrough.items() if name not in variant_cols),
        f"stack({len(variants)}, {', '.join(values)}) AS ({', '.join(variant_cols)})",
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` without AQE coalescing, for data that expands after the shuffle.

    AQE coalesces partitions by their compressed size. It does not account for a task that
    multiplies the rows, or holds them in several sorts and hash tables at once.
    """
    return df.repartition(get_initial_shuffle_partitions(df.sparkSession), *keys)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to potentially skewed data on its grouping keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be reshuffled, leaving a hot key in one task.
    """
    return aggregated_df.hint("rebalance")
