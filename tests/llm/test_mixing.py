from collections import Counter

import pytest

from routemart.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    repeat_documents,
    water_fill,
    count_document_words,
)
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    split_words,
)
from tests.support import to_multiset, frame

SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_targets(spark, rows, **options):
    targets_df = water_fill(frame(spark, SOURCES_SCHEMA, rows), **options)
    return {row.source: row.target for row in targets_df.collect()}


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Source "b" exceeds its cap only after receiving its share of the excess from "a".
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 500, 2.0),
        ("d", 400, 1.0),
        ("e", 0, 3.0),
    ]
    expected = {"a": 30, "b": 270, "c": 1400 / 3, "d": 700 / 3, "e": 0}
    assert compute_targets(spark, rows, max_epochs=3) == pytest.approx(expected)


def test_targets_are_capped_when_mix_exceeds_total_capacity(spark):
    rows = [("a", 10, 1.0), ("b", 20, 9.0), ("c", 50, None), ("d", 50, -1.0)]
    assert compute_targets(spark, rows, max_epochs=2) == {
        "a": 20,
        "b": 40,
        "c": 0,
        "d": 0,
    }


def test_mix_meets_targets_regardless_of_partitioning(spark):
    sources = ["B"] * 2 + ["a"] * 30 + ["b"] * 160 + ["é"] * 40
    rows = [(n, "word " * (1 + n % 7) * 40, source) for n, source in enumerate(sources)]
    docs = make_documents_df(spark, rows + make_edge_case_rows(1000), ", source string")
    sizes = count_document_words(docs)
    weights = assign_cyclic_weights(sizes, (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}

    plan = plan_mix(sizes, weights, max_epochs=3)
    plan_rows = plan.collect()
    texts = deduplicate_by_id([row[:2] for row in rows] + make_edge_case_rows(1000))
    assert to_multiset(row[:3:2] for row in plan_rows) == to_multiset(
        (n, len(split_words(t))) for n, t in texts.items()
    )
    for source, target in {row.source: row.target for row in plan_rows}.items():
        source_rows = [row for row in plan_rows if row.source == source and row.size]
        abs_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )
    assert {row.copies for row in plan_rows if row.source == "B"} == {3}
    assert to_multiset(
        plan_mix(sizes.repartition(5), weights, max_epochs=3)
    ) == to_multiset(plan_rows)

    mixed = repeat_documents(docs, plan)
    assert mixed.columns == docs.columns
    copies = Counter({(row.doc_id, "copies"): row.copies for row in plan_rows})
    assert to_multiset(mixed.select("doc_id", "copies")) == +copies


@pytest.mark.parametrize("step", [1, -1])
def test_plan_and_mix_break_duplicate_id_ties_consistently_in_any_row_order(
    spark, step
):
    rows = [
        (1, "one text", *metadata)
        for metadata in (("fr", "a"), ("en", "b"), ("de", "b"))
    ]
    docs = frame(
        spark, "doc_id long, text string, lang string, source string", rows[::step]
    )
    docs = docs.coalesce(1).selectExpr("*", "map('kind', 'page') AS `meta.tags`")
    sizes = count_document_words(docs)
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, [1]), max_epochs=1)
    assert to_multiset(plan.select("source", "copies")) == {("b", 1): 1}
    assert to_multiset(repeat_documents(docs, plan).select("lang", "source")) == {
        ("en", "b"): 1
    }


def test_empty_input_returns_empty_plan(spark):
    sizes = count_document_words(make_documents_df(spark, [], ", source string"))
    assert (
        plan_mix(sizes, assign_cyclic_weights(sizes, [1]), max_epochs=3).collect() == []
    )
