"""Tests for the production queries against the sample tables."""

import zlib

import pytest

from routemart.llm import queries
from tests.support import DuckDBReference, data_dir


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "repeated_passages", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, name):
    source_dir = data_dir("sf0.01")
    result = getattr(queries, name)(spark, source_dir)
    DuckDBReference(source_dir).assert_matches(result, queries.get_reference_sql(name))


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_is_accurate_on_held_out_documents(spark, query, label, fold, folds):
    reference = DuckDBReference(data_dir("sf0.1"))
    reference.register(query(spark, data_dir("sf0.1")))
    rows = reference.rows(
        "SELECT doc_id, held_out FROM documents LEFT JOIN actual USING (doc_id)"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, held_out in rows
    )
    recalls = reference.rows(
        f"""SELECT avg((predicted = {label})::int) FROM actual JOIN labels USING (doc_id)
            WHERE held_out GROUP BY {label} ORDER BY count(*)"""
    )
    assert recalls[0][0] > 0.9 and recalls[1][0] > 0.99
