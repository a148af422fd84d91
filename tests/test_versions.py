"""Tests that block-based versioning matches a single pass over each entity's full history."""

import random
from collections import defaultdict
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from routemart.functions.signatures import (
    null_safe_signature,
    concat_signature,
    null_filled_signature,
)
from routemart.operators.versions import Versioning
from tests.support import to_multiset, day, frame

SCHEMA = "code string, a string, b string, d date"
DEFAULT_VERSIONING = Versioning("code", ("a", "b"))
SIGNATURES = {
    concat_signature: lambda state: None if None in state else "".join(state),
    null_filled_signature: lambda state: "".join(
        "Blank" if s is None else s for s in state
    ),
    null_safe_signature: tuple,
}


def make_random_snapshots() -> list[tuple]:
    rng = random.Random(3)
    states = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "c"),
        ("Blank", "c"),
        ("x", None),
        ("x", "y"),
    ]
    rows = []
    for code in [None, *"pqrstuv"]:
        state = rng.choice(states)
        for offset in range(70):
            state = rng.choice(states) if rng.random() < 0.08 else state
            daily_states = rng.choices(
                [[], [state], [state, rng.choice(states)]], [4, 20, 1]
            )[0]
            rows += [
                (code, *exported_state, day(offset)) for exported_state in daily_states
            ]
    skewed_key_states = states + [
        (a, b) for a in ("B", "Blank", "a", "ab", "m", None) for b in (None, *"bdf")
    ]
    for offset in range(40):
        daily_states = rng.sample(skewed_key_states, rng.choice([1, 1, 12, 25, 30]))
        rows += [
            ("crowd", *(exported_state if daily_states[1:] else state), day(offset))
            for exported_state in daily_states
        ]
    return rows


def compute_versions_single_pass(
    rows: list[tuple], versioning: Versioning
) -> list[tuple]:
    versions = []
    for code in {row[0] for row in rows}:
        history = {(d, (a, b)) for c, a, b, d in rows if c == code}
        history = sorted(
            history, key=lambda row: (row[0], [(s is not None, s) for s in row[1]])
        )
        period_rows, period, prev_signature, prev_date = [], 0, None, None
        for d, state in history:
            signature = SIGNATURES[versioning.signature](state)
            step_days = (d - (prev_date or d)).days
            exceeds_max_step = (
                versioning.max_step_days and step_days > versioning.max_step_days
            )
            period += bool(
                prev_signature is None
                or signature not in (None, prev_signature)
                or exceeds_max_step
            )
            period_rows.append((d, state, period))
            prev_signature, prev_date = signature, d
        period_by_date = {d: period_id for d, _, period_id in period_rows}
        dates_by_version = defaultdict(list)
        for d, state, period_id in period_rows:
            dates_by_version[
                period_by_date[d] if versioning.whole_days else period_id, state
            ].append(d)
        versions += [
            (code, *s, min(dates), max(dates), n == period)
            for (n, s), dates in dates_by_version.items()
        ]
    return [version[:-1] for version in versions] if versioning.whole_days else versions


@pytest.mark.parametrize(
    "options",
    [
        {"signature": concat_signature},
        {"signature": concat_signature, "block_days": 1},
        {"signature": null_filled_signature, "block_days": 5},
        {"signature": null_filled_signature, "whole_days": False},
        {"signature": null_filled_signature, "whole_days": False, "block_days": 62},
        {"signature": null_safe_signature, "block_days": 3},
        {"signature": null_safe_signature, "max_step_days": 2},
        {"signature": concat_signature, "lanes": 1},
        {"signature": concat_signature, "whole_days": False, "lanes": 2},
        {"signature": null_filled_signature, "lanes": 2},
        {"signature": null_filled_signature, "whole_days": False, "lanes": 1},
        {"signature": null_safe_signature, "max_step_days": 2, "lanes": 2},
    ],
)
def test_block_versioning_matches_single_pass_reference(spark, options):
    rows = make_random_snapshots()
    versioning = replace(DEFAULT_VERSIONING, **options)
    assert to_multiset(
        versioning.collapse(frame(spark, SCHEMA, rows), "d")
    ) == to_multiset(compute_versions_single_pass(rows, versioning))


def test_reverted_state_creates_new_version_but_date_gap_does_not(spark):
    history = [("x", 0), ("x", 40), ("y", 41), ("x", 42)]
    snapshots_df = frame(
        spark, SCHEMA, [("p", state, None, day(n)) for state, n in history]
    )
    assert to_multiset(
        DEFAULT_VERSIONING.dimension(
            DEFAULT_VERSIONING.collapse(snapshots_df, "d"), run_date=day(42)
        )
    ) == to_multiset(
        [
            ("p|20210104|20210213", "p", "x", None, day(0), day(40), 0),
            ("p|20210214|20210214", "p", "y", None, day(41), day(41), 0),
            ("p|20210215|20210215", "p", "x", None, day(42), day(42), 1),
        ]
    )


def test_collapse_scans_source_once_and_preaggregates_skewed_key(spark, tmp_path):
    skewed_df = spark.range(4000).selectExpr(
        "string(NULL) code", "string(id) a", "'' b"
    )
    skewed_df.withColumn("d", F.lit(day(0))).write.parquet(str(tmp_path / "crowd"))
    versioning = replace(DEFAULT_VERSIONING, lanes=8)
    with mock.patch.object(
        Versioning,
        "_periods_per_block",
        autospec=True,
        side_effect=Versioning._periods_per_block,
    ) as periods_per_block_spy:
        versions_df = versioning.collapse(
            spark.read.parquet(str(tmp_path / "crowd")), "d"
        )
    assert len(versions_df.collect()) == 4000
    assert periods_per_block_spy.call_args.args[1].count() == 4 * versioning.lanes
    final_plan = (
        versions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
