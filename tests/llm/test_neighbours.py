import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from routemart.llm import neighbours
from routemart.llm.neighbours import CodeBlock, OneBitIndex, Quantizer
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame

SCHEMA = "vec_id long, embedding array<double>"


def make_random_vectors(count, dimensions=48):
    """Generate random vectors with varying norms and a non-zero mean."""
    rng = np.random.default_rng(1)
    return rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, (count, 1)) + 0.5


def test_recall_against_brute_force_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 48 * 400)
    vectors = make_random_vectors(1500)
    vectors_df = with_conflicting_columns(
        frame(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    actual = (
        OneBitIndex(vectors_df)
        .search(vectors_df.filter("vec_id % 3 = 0"), k=10)
        .collect()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, vec_id) for q in range(0, 1500, 3) for vec_id in np.argsort(-scores[q])[:10]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.99 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id]) for row in actual
    )


def test_error_bounds_hold_and_prune_most_exact_scoring():
    vectors = make_random_vectors(3000)
    quantizer = Quantizer(vectors.mean(axis=0), bits=256, seed=0)
    batch = pa.record_batch({"vec_id": np.arange(3000), "embedding": vectors.tolist()})
    block = CodeBlock(quantizer, pa.table(quantizer.encode(batch)))
    estimates, errors = block.estimate(vectors[:50])
    deviations = (estimates - vectors[:50] @ vectors.T) / errors
    assert abs(deviations.mean()) < 0.05 and (abs(deviations) < 3).mean() > 0.99
    with mock.patch.object(block, "_scores", wraps=block._scores) as scores_spy:
        block.nearest(batch[:50], k=10, confidence=3)
    assert (
        sum(len(call.args[0]) for call in scores_spy.call_args_list) < 0.1 * 50 * 3000
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = frame(
        spark, SCHEMA, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = OneBitIndex(rows).search(rows.filter("vec_id = 0 OR vec_id >= 10"), k=5)
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = OneBitIndex(frame(spark, SCHEMA, []))
    assert index.search(frame(spark, SCHEMA, [(0, [1.0])]), k=3).collect() == []
