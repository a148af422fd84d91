"""Building a slowly changing dimension (SCD type 2) from repeated snapshots."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START, is_current, surrogate_key
from routemart.functions.signatures import null_safe_signature
from routemart.operators.day_sets import pack_days, unpack_days
from routemart.operators.frames import null_safe_join, prepare_for_skew_join, union


@dataclass(frozen=True)
class Versioning:
    """Rules for collapsing the snapshots of one entity type into SCD type 2 versions.

    An entity's distinct rows are ordered by day and then by attributes. A row is a change when
    the previous signature is missing or null, or when both are non-null and differ. Each change
    starts a period, and a version is one combination of attributes within one period.

    No task ever holds an entity's whole history, even for a hot key such as null with an unbounded
    number of states. The states in a block of days are hashed into buckets (``lanes``), where all
    but a few per day are resolved. Periods are computed per block from the rest, and only the
    first and last period of each block are then merged across block boundaries.
    """

    key: str
    attributes: tuple[str, ...]
    signature: Callable[[Sequence[str]], Column] = null_safe_signature
    # Whether a change starts the period for all rows of its day, or only from the changed row on.
    whole_days: bool = True
    # Snapshots further apart than this count as a change even if equal. None ignores gaps.
    max_step_days: int | None = None
    # Shorter blocks spread an entity over more tasks; longer ones compress better.
    block_days: int = 14
    # Number of hash buckets, and so the maximum number of tasks, per entity and block.
    lanes: int = 1024

    def collapse(self, snapshots: DataFrame, date_col: str) -> DataFrame:
        """Return the key, attributes and validity interval of each version.

        Without ``whole_days``, ``is_latest`` flags the versions in each entity's last period.
        """
        states = pack_days(
            snapshots, [self.key, *self.attributes], date_col, self.block_days
        )
        states = states.withColumn("_signature", self.signature(self.attributes))
        states = self._with_inner_mark(states)
        single_day_bounds = [f"_day AS {name}" for name in (START, END, "_opened")]
        inner_versions = self._each_day(
            states.filter("_is_inner"), F.col("_days")
        ).selectExpr(
            self.key, *self.attributes, *single_day_bounds, "false AS is_latest"
        )
        boundary_versions = self._stitch(
            self._periods_per_block(states.filter("NOT _is_inner"))
        )
        versions = union(boundary_versions, inner_versions)
        if not self.whole_days:
            return versions.drop("_opened")
        # An inner state belongs to the period that starts on its day, and may recur within it.
        periods = versions.groupBy(self.key, *self.attributes, "_opened")
        return periods.agg(F.min(START).alias(START), F.max(END).alias(END)).drop(
            "_opened"
        )

    def dimension(self, versions: DataFrame, run_date: date) -> DataFrame:
        """Build the dimension from versions, adding the surrogate key and current-record flag."""
        sid = surrogate_key(self.key).alias(f"{self.key}_sid")
        return versions.select(
            sid, self.key, *self.attributes, START, END, is_current(run_date)
        )

    def _with_inner_mark(self, states: DataFrame) -> DataFrame:
        """Flag the days on which a state has at least two changes on each side within its bucket.

        Only a day's first and last run of states can link it to other days, and only the adjacent
        runs determine where those end. A change within a bucket is also a change among all states,
        so an inner state is in none of these runs and need not be sorted against other buckets.
        """
        # Null signatures never compare equal, so those states are bucketed by their attributes.
        state_hash = F.xxhash64(
            "_signature", F.when(F.isnull("_signature"), F.struct(*self.attributes))
        )
        bucket_keys = [self.key, "_block", "_deal"]
        day_bits = f"transform(sequence(0, {self.block_days - 1}), i -> _days & shiftleft(1L, i))"
        # An inner state requires at least five states, so smaller buckets keep their days packed.
        masks = f"explode(if(_states < 5, array(_days), array_remove({day_bits}, 0L)))"
        day_window = Window.partitionBy(*bucket_keys, "_days")
        ordered_window = day_window.orderBy(*self.attributes)
        signature_changed = "_before._signature IS NULL OR coalesce(_before._signature != _signature, false)"
        change_count = F.expr(
            f"count_if(_before IS NOT NULL AND ({signature_changed}))"
        )
        return (
            states.withColumn("_deal", F.pmod(state_hash, F.lit(self.lanes)))
            .withColumn("_states", F.count("*").over(Window.partitionBy(*bucket_keys)))
            .withColumn("_days", F.expr(masks))
            .withColumn("_before", F.lag(F.struct("_signature")).over(ordered_window))
            .withColumns(
                {
                    "_so_far": change_count.over(ordered_window),
                    "_in_all": change_count.over(day_window),
                }
            )
            .selectExpr(
                *states.columns, "_so_far >= 2 AND _in_all - _so_far >= 2 AS _is_inner"
            )
        )

    def _periods_per_block(self, states: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(self.key, "_block")
        ordered_window = block_window.orderBy("_day", *self.attributes)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = (
            block_window.orderBy("_day") if self.whole_days else ordered_window
        )
        states = states.withColumn("_states", F.count("*").over(block_window))
        change_flag = F.expr(
            f"int(_before IS NOT NULL AND {self._is_change('_before', '_seen')})"
        )
        return (
            self._each_day(states, self._telling_days())
            .withColumn("_seen", F.struct("_day", "_signature"))
            .withColumns(
                {
                    "_before": F.lag("_seen").over(ordered_window),
                    "_opening": F.first("_seen").over(full_window),
                    "_closing": F.last("_seen").over(full_window),
                }
            )
            .withColumns(
                {
                    "_period": F.sum(change_flag).over(running_window),
                    "_periods": F.sum(change_flag).over(block_window),
                }
            )
            .groupBy(
                self.key,
                "_block",
                "_opening",
                "_closing",
                "_periods",
                "_period",
                *self.attributes,
            )
            .agg(F.min("_day").alias(START), F.max("_day").alias(END))
        )

    def _stitch(self, periods: DataFrame) -> DataFrame:
        # A block's interior periods are final, and each gets its own window partition. Boundary
        # periods share the entity's null ``_lane``, where period 0 may continue the previous block.
        is_interior = F.expr("_period > 0 AND _period < _periods")
        merge_window = Window.partitionBy(self.key, "_lane")
        period_window = Window.partitionBy(self.key, "_lane", "_version")
        ordered_window = merge_window.orderBy("_block", "_period")
        is_continuation = f"""
            _before._block = _block AND _before._period = _period
            OR _period = 0 AND NOT {self._is_change("_before._closing", "_opening")}"""
        is_latest = F.isnull("_lane") & (
            F.col("_version") == F.max("_version").over(merge_window)
        )
        return (
            periods.withColumn(
                "_lane", F.when(is_interior, F.struct("_block", "_period"))
            )
            .withColumn(
                "_before",
                F.lag(F.struct("_block", "_period", "_closing")).over(ordered_window),
            )
            .withColumn(
                "_version",
                F.expr(f"sum(if({is_continuation}, 0, 1))").over(ordered_window),
            )
            .groupBy(self.key, "_lane", "_version", *self.attributes)
            .agg(F.min(START).alias(START), F.max(END).alias(END))
            .withColumns(
                {"is_latest": is_latest, "_opened": F.min(START).over(period_window)}
            )
            .drop("_lane", "_version")
        )

    def _each_day(self, states: DataFrame, day_mask: Column) -> DataFrame:
        return unpack_days(states, day_mask, "_day", self.block_days)

    def _telling_days(self) -> Column:
        """Return the bitmask of days to unpack: only the first and last in a single-state block."""
        if self.max_step_days is not None:
            return F.col("_days")
        first_and_last = "(_days & -_days) | shiftleft(1L, length(bin(_days)) - 1)"
        return F.expr(
            f"if(_states = 1 AND _signature IS NOT NULL, {first_and_last}, _days)"
        )

    def _is_change(self, previous: str, current: str) -> str:
        conditions = [
            f"{previous}._signature IS NULL",
            f"coalesce({previous}._signature != {current}._signature, false)",
        ]
        if self.max_step_days is not None:
            conditions.append(
                f"datediff({current}._day, {previous}._day) > {self.max_step_days}"
            )
        return f"({' OR '.join(conditions)})"


def find_state_intervals(
    states: DataFrame, observations: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Find each state's maximal runs of consecutive observation days (gaps and islands).

    ``observations`` has the days on which each entity was observed, with or without a state.
    States on the same day are tracked independently. ``date_col`` is replaced by ``first_day``,
    ``last_day`` and the entity's ``next_day`` after the run, if any. Each window partition has at
    most one row per day.
    """
    state_cols = [name for name in states.columns if name != date_col]
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    sequence_cols = {
        "_number": F.row_number().over(date_window),
        "_next": F.lead(date_col).over(date_window),
    }
    observed_days = prepare_for_skew_join(
        observations.select(*keys, date_col).distinct().withColumns(sequence_cols)
    )
    island_id = F.col("_number") - F.row_number().over(
        Window.partitionBy(*state_cols).orderBy(date_col)
    )
    return (
        null_safe_join(states.distinct(), observed_days, [*keys, date_col], "inner")
        .withColumn("_missed", island_id)
        .groupBy(*state_cols, "_missed")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.max_by("_next", date_col).alias("next_day"),
        )
        .drop("_missed")
    )


def select_version_keys(
    dimension: DataFrame, natural_key: str, *attributes: str
) -> DataFrame:
    """Select a dimension's distinct natural keys, surrogate keys and validity for lookups."""
    return dimension.select(
        natural_key, f"{natural_key}_sid", *attributes, START, END
    ).distinct()
