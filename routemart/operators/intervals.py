"""Joins and set operations on validity intervals.

An interval runs from ``__start_date`` to ``__end_date``, inclusive. It is empty if it ends before
it starts or has a null bound.

Every join here is an equi-join on the entity key with the dates as a residual condition. None
has a broadcast hint: dimensions grow with the business, so Spark broadcasts one only while its
measured size allows, and otherwise uses a sort-merge join with adaptive skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, VALIDITY
from routemart.operators.frames import explode_variants, union

# SQL sentinel dates for an unbounded start or end.
FIRST_DAY = "DATE'0001-01-01'"
LAST_DAY = "DATE'9999-12-31'"

_RIGHT_START = f"_right_{START}"
_RIGHT_END = f"_right_{END}"


def drop_empty_intervals(intervals: DataFrame) -> DataFrame:
    """Keep only intervals that cover at least one day."""
    return intervals.filter(f"{START} <= {END}")


def with_unbounded_validity(df: DataFrame) -> DataFrame:
    """Add an unbounded validity interval to every row."""
    return df.withColumns({START: F.expr(FIRST_DAY), END: F.expr(LAST_DAY)})


def lookup_version(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    date_col: str,
    how: str = "left",
    extra_condition: str = "true",
) -> DataFrame:
    """Point-in-time join each fact to every version of its key that is valid on ``date_col``.

    The result has the facts' columns and the versions' attributes. ``extra_condition`` is a SQL
    predicate added to the join condition.
    """
    condition = f"`{date_col}` >= {_RIGHT_START} AND `{date_col}` <= {_RIGHT_END} AND ({extra_condition})"
    return _range_join(facts, versions, on, condition, how).drop(
        _RIGHT_START, _RIGHT_END
    )


def overlap_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by key where either interval starts within the other, returning their intersection."""
    overlaps = (
        f"{START} >= {_RIGHT_START} AND {START} <= {_RIGHT_END} "
        f"OR {_RIGHT_START} >= {START} AND {_RIGHT_START} <= {END}"
    )
    intersection = {
        START: F.greatest(START, _RIGHT_START),
        END: F.least(END, _RIGHT_END),
    }
    return (
        _range_join(left, right, on, overlaps, how)
        .withColumns(intersection)
        .drop(_RIGHT_START, _RIGHT_END)
    )


def temporal_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Split the left intervals so that the result on any day is the left join of that day's rows.

    This lets a chain of point-in-time lookups be resolved among the dimensions first. The fact
    table then needs one join, and one shuffle, instead of one per lookup.
    """
    gap_filled = union(drop_empty_intervals(right), find_gaps(right, on))
    return overlap_join(drop_empty_intervals(left), gap_filled, on, "left")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals, so lookups on them cannot fan out."""
    is_new_island = F.expr(f"if({START} <= date_add(_reach, 1), 0, 1)")
    return (
        with_prior_max_end(intervals, keys)
        .withColumn(
            "_stretch",
            F.sum(is_new_island).over(Window.partitionBy(*keys).orderBy(START)),
        )
        .groupBy(*keys, "_stretch")
        .agg(F.min(START).alias(START), F.max(END).alias(END))
        .drop("_stretch")
    )


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps before, between and after the intervals of each key."""
    is_last = F.lead(START).over(Window.partitionBy(*keys).orderBy(START)).isNull()
    gap_before = {
        START: f"coalesce(date_add(_reach, 1), {FIRST_DAY})",
        END: f"date_sub({START}, 1)",
    }
    gap_after = {
        START: f"if(_is_last, date_add(greatest(_reach, {END}), 1), NULL)",
        END: LAST_DAY,
    }
    gaps = explode_variants(
        with_prior_max_end(intervals, keys).withColumn("_is_last", is_last),
        gap_before,
        gap_after,
    )
    return drop_empty_intervals(gaps).drop("_reach", "_is_last")


def with_prior_max_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest interval per key and start date, adding the prior max end as ``_reach``.

    Aggregating first limits the window to one row per key and day.
    """
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = (
        drop_empty_intervals(intervals).groupBy(*keys, START).agg(F.max(END).alias(END))
    )
    return longest.withColumn("_reach", F.max(END).over(prior_window))


def split_at_boundaries(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Split each key's timeline into segments at every interval boundary in ``dfs``."""
    boundary = F.expr(f"explode(array({START}, date_add({END}, 1)))").alias(START)
    boundaries = union(
        *(drop_empty_intervals(df).select(*keys, boundary) for df in dfs)
    ).distinct()
    next_boundary = F.lead(START).over(Window.partitionBy(*keys).orderBy(START))
    return drop_empty_intervals(
        boundaries.withColumn(END, F.date_sub(next_boundary, 1))
    )


def resolve_overlaps(
    versions: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Split overlapping versions into disjoint intervals, keeping the highest priority in each.

    Priority goes to the greatest ``priority_cols``, with nulls lowest; those columns are the
    attributes returned. Versions are first deduplicated by key and interval, so the data a task
    holds per key is bounded by the calendar, however many rows the key has. Versions dominated by
    a longer, higher-priority one with the same start can never be selected and are pruned too.
    """
    longest_first_window = Window.partitionBy(*keys, START).orderBy(F.desc(END))
    candidates = (
        drop_empty_intervals(versions)
        .groupBy(*keys, *VALIDITY)
        .agg(F.max(F.struct(*priority_cols)).alias("_best"))
        .repartition(*keys)
        .withColumn("_lasting", F.max("_best").over(longest_first_window))
        .filter("_best = _lasting")
    )
    return (
        lookup_version(
            split_at_boundaries(keys, candidates), candidates, keys, START, "inner"
        )
        .groupBy(*keys, *VALIDITY)
        .agg(F.max("_best").alias("_best"))
        .select(*keys, "_best.*", *VALIDITY)
    )


def accumulate_deltas(
    deltas: DataFrame, keys: Sequence[str], date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Accumulate dated deltas into running totals, each valid until the key's next delta.

    Nulls are skipped, so a total is null until its first non-null delta. A key's last total is
    open-ended. Deltas are summed per day first, so the window has one row per key and day.
    """
    date_window = Window.partitionBy(*keys).orderBy(START)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_date = F.coalesce(
        F.date_sub(F.lead(START).over(date_window), 1), F.expr(LAST_DAY)
    )
    return (
        deltas.groupBy(*keys, F.col(date_col).alias(START))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {END: end_date}
            | {name: F.sum(name).over(running_window) for name in measures}
        )
    )


def sum_over_intervals(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over the intervals covering each day, as intervals of constant totals."""
    reversal = {START: f"date_add({END}, 1)"} | {name: f"-{name}" for name in measures}
    return accumulate_deltas(
        explode_variants(drop_empty_intervals(intervals), {}, reversal),
        keys,
        START,
        measures,
    )


def _range_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], range_condition: str, how: str
) -> DataFrame:
    right = right.withColumnsRenamed(
        {name: f"_right_{name}" for name in (*on, *VALIDITY)}
    )
    key_condition = " AND ".join(f"`{name}` = `_right_{name}`" for name in on)
    joined = left.join(right, F.expr(f"{key_condition} AND ({range_condition})"), how)
    return joined.drop(*(f"_right_{name}" for name in on))
