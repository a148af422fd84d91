"""Sets of dates encoded as bitmasks.

Daily exports repeat the same row for weeks. Packing a row's dates into one bitmask per block of
days is a plain aggregation, so duplicates are combined before the shuffle and downstream sorts and
window functions process a small fraction of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START

# The widest mask that can be shifted or incremented without reaching the sign bit of a bigint.
MAX_BLOCK_DAYS = 62


def block_start_sql(date_col: str, block_days: int) -> str:
    """Return a SQL expression for the start date of the block containing ``date_col``."""
    return f"date_sub(`{date_col}`, pmod(unix_date(`{date_col}`), {block_days}))"


def pack_days(
    df: DataFrame, keys: Sequence[str], date_col: str, block_days: int
) -> DataFrame:
    """Aggregate dates into one bitmask per key and block.

    ``_block`` is the block's start date, and bit i of ``_days`` represents the date i days later.
    """
    if not 1 <= block_days <= MAX_BLOCK_DAYS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_DAYS} days, not {block_days}")
    offset = f"pmod(unix_date(`{date_col}`), {block_days})"
    block_start = F.expr(block_start_sql(date_col, block_days)).alias("_block")
    return df.groupBy(*keys, block_start).agg(
        F.expr(f"bit_or(shiftleft(1L, {offset}))").alias("_days")
    )


def unpack_days(
    packed: DataFrame, mask: Column, date_col: str, block_days: int
) -> DataFrame:
    """Explode each packed row into one row per date set in ``mask``."""
    return (
        packed.withColumn("_mask", mask)
        .withColumn("_offset", F.expr(f"explode(sequence(0, {block_days - 1}))"))
        .filter("getbit(_mask, _offset) = 1")
        .withColumn(date_col, F.date_add("_block", "_offset"))
        .drop("_mask", "_offset")
    )


def count_distinct_per_day(
    df: DataFrame, keys: Sequence[str], value_col: str, date_col: str
) -> DataFrame:
    """Count the distinct non-null values of ``value_col`` per key and day, as ``<value_col>_count``.

    Each value is shuffled once per block of days, rather than once per day as in a distinct count.
    """
    packed = pack_days(
        df.filter(F.isnotnull(value_col)), [*keys, value_col], date_col, MAX_BLOCK_DAYS
    )
    daily_rows = unpack_days(packed, F.col("_days"), date_col, MAX_BLOCK_DAYS)
    return daily_rows.groupBy(*keys, date_col).agg(
        F.count("*").alias(f"{value_col}_count")
    )


def sessionize_days(
    df: DataFrame, keys: Sequence[str], date_col: str, max_step_days: int = 1
) -> DataFrame:
    """Group each key's dates into sessions, with successive dates at most ``max_step_days`` apart.

    Returns the keys, the first and last date as a validity interval, and ``day_count``, the number
    of distinct dates in the session.
    """
    packed = pack_days(df, keys, date_col, MAX_BLOCK_DAYS)
    # A run of consecutive days starts at each set bit after a clear bit and extends to the next clear bit.
    run_start_mask = F.expr("_days & ~shiftleft(_days, 1)")
    shifted_mask = f"shiftright(_days, datediff({START}, _block))"
    runs = (
        unpack_days(packed, run_start_mask, START, MAX_BLOCK_DAYS)
        .withColumn(
            "day_count", F.expr(f"bit_count({shifted_mask} ^ ({shifted_mask} + 1)) - 1")
        )
        .withColumn(END, F.expr(f"date_add({START}, day_count - 1)"))
    )
    window_spec = Window.partitionBy(*keys).orderBy(START)
    is_new_session = F.expr(
        f"if(datediff({START}, _previous_end) <= {max_step_days}, 0, 1)"
    )
    return (
        runs.withColumn("_previous_end", F.lag(END).over(window_spec))
        .withColumn("_run", F.sum(is_new_session).over(window_spec))
        .groupBy(*keys, "_run")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum("day_count").alias("day_count"),
        )
        .drop("_run")
    )
