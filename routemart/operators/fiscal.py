"""Operators for the 4-4-5 fiscal calendar.

The calendar has one row per day, so it and anything else keyed by calendar day stay small at any
data volume. This makes the broadcast joins in this module safe.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START
from routemart.operators.intervals import drop_empty_intervals, accumulate_deltas

MONTH_KEY = ("year", "month")

# The first ISO week of each of the twelve fiscal months.
_MONTH_START_WEEKS = (1, 5, 9, 14, 18, 22, 27, 31, 35, 40, 44, 48)

# Salt buckets per month. Intervals explode into many daily rows, so even a month with little
# input may be written by this many tasks.
_SHARES_PER_MONTH = 4


def previous_week_end(day: date) -> date:
    """Return the last Sunday before ``day``."""
    return day - timedelta(days=day.isoweekday())


def fiscal_week(day: date) -> tuple[int, int, int]:
    """Return the fiscal year, month and week of month for ``day``."""
    year, week, _ = day.isocalendar()
    return year, *_month_and_week(week)


def previous_month_end(day: date) -> date:
    """Return the last day of the fiscal month before the one containing ``day``."""
    return previous_week_end(day) - timedelta(weeks=fiscal_week(day)[2] - 1)


def month_start_sql(date_sql: str) -> str:
    """Return a SQL expression for the first day of the fiscal month containing ``date_sql``."""
    day_offsets = ", ".join(
        str(7 * _month_and_week(week)[1] - 7) for week in range(1, 54)
    )
    return f"date_sub(trunc({date_sql}, 'week'), element_at(array({day_offsets}), weekofyear({date_sql})))"


def _month_and_week(week_of_year: int) -> tuple[int, int]:
    month = bisect_right(_MONTH_START_WEEKS, week_of_year)
    return month, week_of_year - _MONTH_START_WEEKS[month - 1] + 1


def build_fiscal_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Generate ``dim_date`` for whole fiscal years.

    A fiscal year is an ISO week year. Each quarter has months of 4, 4 and 5 weeks, and a 53rd
    week is week 6 of month 12.
    """
    start_date = date.fromisocalendar(first_year, 1, 1)
    num_days = (date.fromisocalendar(last_year + 1, 1, 1) - start_date).days
    days = spark.range(num_days).selectExpr(
        f"date_add(DATE'{start_date}', int(id)) AS d_date",
        "least((weekofyear(d_date) - 1) DIV 13, 3) AS quarters_before",
        "weekofyear(d_date) - 13 * quarters_before AS week_of_quarter",
        "least((week_of_quarter - 1) DIV 4, 2) AS months_before",
        "extract(YEAROFWEEK FROM d_date) AS year",
        "int(3 * quarters_before + months_before + 1) AS month",
    )
    return days.withColumn(
        "eomonth", F.max("d_date").over(Window.partitionBy(*MONTH_KEY))
    ).selectExpr(
        "d_date",
        *MONTH_KEY,
        "eomonth",
        "int(week_of_quarter - 4 * months_before) AS week",
        "date_add(d_date, 6 - weekday(d_date)) AS eoweek",
        "weekday(d_date) + 1 AS day_week",
        "int(datediff(eomonth, d_date) < 7) AS is_last_week",
    )


def with_calendar(
    df: DataFrame, calendar: DataFrame, date_col: str, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add calendar ``columns`` by ``date_col``. An inner join drops dates outside the calendar."""
    return df.join(
        F.broadcast(calendar.selectExpr(f"d_date AS {date_col}", *columns)),
        date_col,
        how,
    )


def expand_publications_to_days(
    publications: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Expand twice-monthly publications, keyed by year, month and week, to their effective days.

    The second publication comes in week 3, or week 4 in the long month that ends a quarter, and
    is valid for two weeks. All other weeks use the week 1 publication. ``week`` is renamed to
    ``map_week``.
    """
    days = calendar.selectExpr(
        "d_date",
        *MONTH_KEY,
        "if(month % 3 = 0, 4, 3) AS second_issue",
        "if(week - second_issue IN (0, 1), second_issue, 1) AS map_week",
    ).drop("second_issue")
    renamed = publications.withColumnRenamed("week", "map_week")
    return renamed.join(F.broadcast(days), [*MONTH_KEY, "map_week"])


def filter_month_end_rows(daily_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep rows whose ``d_date`` is a fiscal month end, adding the fiscal year and month."""
    return with_calendar(
        daily_df.drop(*MONTH_KEY),
        calendar.filter("d_date = eomonth"),
        "d_date",
        *MONTH_KEY,
    )


def filter_month_end_intervals(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter single-month intervals to those ending at month end, with that day as ``d_date``."""
    return filter_month_end_rows(
        intervals.withColumnRenamed(END, "d_date").drop(START), calendar
    )


def min_calendar_date(calendar: DataFrame) -> Column:
    return calendar.agg(F.min("d_date")).scalar()


def max_calendar_date(calendar: DataFrame) -> Column:
    return calendar.agg(F.max("d_date")).scalar()


def clip_to_calendar(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clip intervals to the calendar's date range, dropping those entirely outside it."""
    return (
        drop_empty_intervals(intervals)
        .withColumns(
            {
                "_first": min_calendar_date(calendar),
                "_last": max_calendar_date(calendar),
            }
        )
        .filter(f"{START} <= _last AND {END} >= _first")
        .withColumns({START: F.greatest(START, "_first"), END: F.least(END, "_last")})
        .drop("_first", "_last")
    )


def explode_days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``d_date``. Clip open-ended intervals first."""
    days = F.explode(F.sequence(START, END))
    return drop_empty_intervals(intervals).withColumn("d_date", days).drop(START, END)


def explode_days_by_month(intervals: DataFrame) -> DataFrame:
    """Rebalance single-month intervals by ``year`` and ``month``, then apply ``explode_days``.

    Shuffling before the explode moves far fewer rows, and each month is written to few files.
    """
    salted = intervals.withColumn(
        "_share", F.expr(f"pmod(hash(*), {_SHARES_PER_MONTH})")
    )
    return explode_days(salted.hint("rebalance", *MONTH_KEY, "_share")).drop("_share")


def split_at_month_ends(intervals: DataFrame) -> DataFrame:
    """Split closed intervals into one row per fiscal ``year`` and ``month``, without a calendar."""
    mondays = f"sequence(trunc({START}, 'week'), {END}, INTERVAL 7 DAYS)"
    month_starts = (
        f"array_distinct(transform({mondays}, monday -> {month_start_sql('monday')}))"
    )
    # A month start plus 42 days always falls in the next month: no month exceeds six weeks, and
    # any two consecutive months do.
    segment_cols = {
        START: F.greatest(START, "_opens"),
        END: F.least(
            END, F.date_sub(F.expr(month_start_sql("date_add(_opens, 42)")), 1)
        ),
        "year": F.expr("extract(YEAROFWEEK FROM _opens)"),
        "month": F.expr(
            f"int(array_position(array{_MONTH_START_WEEKS}, weekofyear(_opens)))"
        ),
    }
    exploded = drop_empty_intervals(intervals).withColumn(
        "_opens", F.explode(F.expr(month_starts))
    )
    return exploded.withColumns(segment_cols).drop("_opens")


def explode_months(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repeat each interval for every fiscal month it overlaps, adding year, month and eomonth."""
    month_starts = calendar.filter("week = 1 AND day_week = 1").withColumnRenamed(
        "d_date", "_opens"
    )
    months = month_starts.agg(
        F.collect_list(F.struct(*MONTH_KEY, "eomonth", "_opens"))
    ).scalar()
    overlapping_months = (
        f"inline(filter(_months, m -> m._opens <= {END} AND m.eomonth >= {START}))"
    )
    exploded = (
        drop_empty_intervals(intervals)
        .withColumn("_months", months)
        .selectExpr("*", overlapping_months)
    )
    return exploded.drop("_months", "_opens")


def compute_month_to_date(
    df: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    date_col: str,
    settled_on: str | None = None,
) -> DataFrame:
    """Compute fiscal month-to-date ``measures`` per key, as intervals of constant totals.

    A row takes effect on its ``date_col``. With ``settled_on``, it is deferred until its
    settlement week or, at the latest, the month's last week, when all rows count. Either way each
    row has one effective date, so the totals are a running sum rather than a range join of days
    to all earlier rows, and the result has one row per change rather than per day.
    """
    effective_date = date_col
    if settled_on:
        effective_date = f"greatest({date_col}, least(trunc({settled_on}, 'week'), date_sub(eomonth, 6)))"
    deltas = with_calendar(
        df.drop(*MONTH_KEY, "eomonth"), calendar, date_col, *MONTH_KEY, "eomonth"
    )
    deltas = deltas.withColumn("_counts_from", F.expr(effective_date))
    running_totals = accumulate_deltas(
        deltas, [*keys, *MONTH_KEY, "eomonth"], "_counts_from", measures
    )
    return running_totals.withColumn(END, F.least(END, "eomonth"))
