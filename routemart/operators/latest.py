"""Deduplication of a log to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, with nulls sorting lowest.

    The result has the keys, the ``order_by`` columns of the latest record and any additional
    ``aggregates`` over all rows of the key. Every value taken from the record is part of the sort
    key, so ties are deterministic. This is an aggregation rather than a window, so each task
    shuffles one row per key however many duplicates it reads.
    """
    latest = F.max(F.struct(*order_by)).alias("_newest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(
        *("_newest.*" if name == "_newest" else name for name in grouped.columns)
    )
