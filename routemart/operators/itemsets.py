"""Frequent itemset mining with a maximum itemset size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.operators.frames import prepare_for_skew_join, union
from routemart.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    Returns each itemset as ``items`` and its support count as ``baskets``. ``basket_items`` has
    one row per basket and item and is read twice.

    Itemsets grow one item at a time. A basket is represented as prefixes, each with a tail of
    later items that can still extend it to a frequent itemset. Only frequent items are collected,
    however large the basket, and identical baskets are counted together. FP-growth in Spark ML
    has no size limit: one large order placed often enough would make it enumerate all subsets.
    """
    item_counts = basket_items.groupBy(item_col).agg(F.count("*").alias("baskets"))
    frequent_items = materialize(item_counts.filter(F.col("baskets") >= min_baskets))
    itemsets = [frequent_items.select(F.array(item_col).alias("items"), "baskets")]
    tails = (
        basket_items.join(frequent_items, item_col, "left_semi")
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list(item_col)).alias("tail"))
        .filter("size(tail) > 1")
        .groupBy("tail")
        .agg(F.count("*").alias("baskets"))
    )
    candidates = materialize(tails).withColumn("prefix", F.slice("tail", 1, 0))
    for _ in range(1, max_size):
        candidates = _extend_prefixes(candidates)
        frequent = materialize(
            candidates.select("prefix", F.explode("tail").alias("last"), "baskets")
            .groupBy("prefix", "last")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        itemsets.append(
            frequent.selectExpr("array_append(prefix, last) AS items", "baskets")
        )
        extensions = frequent.groupBy("prefix").agg(
            F.collect_list("last").alias("extensions")
        )
        candidates = candidates.join(
            prepare_for_skew_join(extensions), "prefix"
        ).selectExpr("prefix", "array_intersect(tail, extensions) AS tail", "baskets")
    return union(*itemsets)


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend the prefix by each tail item except the last; the items after it form the new tail."""
    heads = F.expr("posexplode(slice(tail, 1, greatest(size(tail) - 1, 0)))").alias(
        "at", "head"
    )
    return candidates.select("*", heads).selectExpr(
        "array_append(prefix, head) AS prefix",
        "slice(tail, at + 2, size(tail)) AS tail",
        "baskets",
    )
