"""Test the interval operators against brute-force, day-by-day reference results."""

import random
from collections import Counter, defaultdict

import pytest

from routemart.operators.day_sets import sessionize_days
from routemart.operators.intervals import (
    merge_intervals,
    sum_over_intervals,
    lookup_version,
    overlap_join,
    temporal_left_join,
    resolve_overlaps,
)
from routemart.operators.latest import get_latest_per_key
from tests.support import to_multiset, day, frame

DAYS = [day(offset) for offset in range(-5, 50)]


def make_random_intervals(seed: int, keys: str, count: int = 30) -> list[tuple]:
    """Generate random (key, value, start, end) rows.

    Includes adjacent, nested, duplicate and inverted intervals, as well as null keys.
    """
    rng = random.Random(seed)
    starts = [rng.randint(0, 35) for _ in range(count)]
    rows = [
        (
            rng.choice([*keys, None]),
            rng.randint(1, 4),
            day(s),
            day(s + rng.randint(-2, 7)),
        )
        for s in starts
    ]
    return rows + rows[:3]


def table(spark, value_col: str, rows):
    return frame(
        spark, f"key string, {value_col} int, __start_date date, __end_date date", rows
    )


def explode_by_day(rows) -> Counter:
    """Expand rows ending in (start, end) into a multiset with one entry per covered day."""
    return Counter(
        (*row[:-2], d) for row in rows for d in DAYS if row[-2] <= d <= row[-1]
    )


def test_lookup_version_returns_all_versions_valid_on_date(spark):
    versions = make_random_intervals(1, "ab")
    facts = [(key, d) for key in ("a", "c", None) for d in [*DAYS, None]]
    expected = [
        (key, d, value)
        for key, d in facts
        for value in [
            v for k, v, s, e in versions if key and d and k == key and s <= d <= e
        ]
        or [None]
    ]
    facts = frame(spark, "key string, d date", facts)
    assert to_multiset(
        lookup_version(facts, table(spark, "v", versions), ["key"], "d")
    ) == to_multiset(expected)


def test_overlap_join_matches_when_either_interval_starts_within_the_other(spark):
    left = make_random_intervals(2, "ab")
    right = make_random_intervals(3, "ab")
    expected = [
        (left_key, x, max(s1, s2), min(e1, e2), y)
        for left_key, x, s1, e1 in left
        for right_key, y, s2, e2 in right
        if left_key and left_key == right_key and (s2 <= s1 <= e2 or s1 <= s2 <= e1)
    ]
    assert any(start > end for _, _, start, end, _ in expected)
    joined_df = overlap_join(table(spark, "x", left), table(spark, "y", right), ["key"])
    assert to_multiset(joined_df) == to_multiset(expected)


def test_temporal_left_join_matches_daily_left_join(spark):
    left = make_random_intervals(4, "abc")
    right = make_random_intervals(5, "abd", count=16)
    expected = Counter(
        (key, x, y, d)
        for key, x, d in explode_by_day(left).elements()
        for y in [v for k, v, s, e in right if key and k == key and s <= d <= e]
        or [None]
    )
    joined_df = temporal_left_join(
        table(spark, "x", left), table(spark, "y", right), ["key"]
    )
    assert (
        explode_by_day(
            joined_df.select("key", "x", "y", "__start_date", "__end_date").collect()
        )
        == expected
    )


def test_merge_intervals_returns_minimal_non_overlapping_cover(spark):
    rows = make_random_intervals(6, "abc")
    covered_days = {(key, d) for key, _, d in explode_by_day(rows)}
    merged = merge_intervals(table(spark, "v", rows), ["key"]).collect()
    assert explode_by_day(merged) == Counter(covered_days)
    assert all(
        (key, DAYS[DAYS.index(end) + 1]) not in covered_days for key, _, end in merged
    )


def test_resolve_overlaps_keeps_highest_priority_version_per_day(spark):
    rows = [row for row in make_random_intervals(7, "ab") if row[0]]
    daily_max = defaultdict(int)
    for key, value, d in explode_by_day(rows):
        daily_max[key, d] = max(daily_max[key, d], value)
    resolved = resolve_overlaps(table(spark, "v", rows), ["key"], ["v"]).collect()
    assert explode_by_day(resolved) == Counter(
        (key, value, d) for (key, d), value in daily_max.items()
    )


def test_sum_over_intervals_matches_daily_totals(spark):
    rows = make_random_intervals(8, "ab")
    totals = Counter()
    for key, value, d in explode_by_day(rows).elements():
        totals[key, d] += value
    summed_df = sum_over_intervals(table(spark, "v", rows), ["key"], ["v"]).filter(
        "v != 0"
    )
    actual = explode_by_day(
        summed_df.select("key", "v", "__start_date", "__end_date").collect()
    )
    assert actual == Counter((key, total, d) for (key, d), total in totals.items())


@pytest.mark.parametrize("max_step", [1, 3])
def test_sessionize_days_across_bitmask_blocks_and_unix_epoch(spark, max_step):
    rng = random.Random(9)
    offsets_by_key = {
        "unbroken": list(range(200)),
        "before 1970": rng.choices(range(-18700, -18560), k=90),
        None: rng.choices(range(150), k=120),
    }
    expected = []
    for key, offsets in offsets_by_key.items():
        sessions = []
        for offset in sorted(set(offsets)):
            if not sessions or offset - sessions[-1][-1] > max_step:
                sessions.append([])
            sessions[-1].append(offset)
        expected += [
            (key, day(session[0]), day(session[-1]), len(session))
            for session in sessions
        ]
    df = frame(
        spark,
        "key string, d date",
        [(k, day(n)) for k in offsets_by_key for n in offsets_by_key[k]],
    )
    assert to_multiset(sessionize_days(df, ["key"], "d", max_step)) == to_multiset(
        expected
    )


def test_get_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        ("b", 1, None),
        ("b", 1, "x"),
        (None, None, None),
    ] * 2
    latest_df = get_latest_per_key(
        frame(spark, "k string, n int, s string", rows), ["k"], ["n", "s"]
    )
    assert to_multiset(latest_df) == to_multiset(
        [("a", 2, None), ("b", 1, "x"), (None, None, None)]
    )
