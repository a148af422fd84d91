import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from routemart.llm import jaccard_join
from routemart.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import to_multiset


def brute_force_jaccard_join(rows, shingle_length, threshold):
    """Return links between distinct shingle sets, and each document's set size and component."""
    shingle_sets = {}
    for doc_id, text in sorted(deduplicate_by_id(rows).items()):
        words = split_words(text, lower_case=True)
        starts = range(max(len(words) - shingle_length + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[i : i + shingle_length]) for i in starts
        )
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    component_ids, links = {doc_id: doc_id for doc_id in shingle_sets}, []
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union_size:
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
            if (canonical_ids[shingle_sets[a]], canonical_ids[shingle_sets[b]]) == (
                a,
                b,
            ):
                links.append((a, b, overlap / union_size))
    return links, [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def make_overlapping_corpus():
    rng = random.Random(1)
    source_words = generate_words(1, 200)
    common_prefix = generate_words(2, 60)
    texts = [source_words[i : i + 100] for i in range(0, 60, 5)]
    texts += [
        generate_words(3, 12),
        generate_words(3, 11),
        generate_words(4, 14),
        generate_words(4, 12),
        ["Two", "words"],
    ]
    texts += [["two", "WORDS"], ["two"], ["la"] * 9, ["la"] * 40]
    texts += [common_prefix + generate_words(10 + n, n) for n in range(14)]
    for cluster in range(3):
        base_words = generate_words(50 + cluster, 90, vocabulary=12)
        texts += [
            replace_words(base_words, *rng.sample(range(0, 90, 9), rng.randrange(4)))
            for _ in range(25)
        ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts), -5), *make_edge_case_rows(1000)]


@pytest.mark.parametrize("length, threshold, block", [(3, 0.9, 1024), (5, 0.8, 2)])
def test_links_and_components_match_brute_force(
    spark, monkeypatch, length, threshold, block
):
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", block)
    rows = make_overlapping_corpus()
    join = JaccardJoin(make_documents_df(spark, rows), length, threshold)
    expected_links, expected_components = brute_force_jaccard_join(
        rows, length, threshold
    )
    assert threshold in [jaccard for *_, jaccard in expected_links]
    assert to_multiset(join.links()) == to_multiset(expected_links)
    assert to_multiset(join.components()) == to_multiset(expected_components)


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(spark):
    base_words = generate_words(1, 300)
    docs = make_documents_df(
        spark, [(i, " ".join(replace_words(base_words, i))) for i in range(300)]
    )
    with mock.patch.object(
        jaccard_join, "stored", wraps=jaccard_join.stored
    ) as stored_spy:
        components = JaccardJoin(docs).components()
    assert {row.component_id for row in components.collect()} == {0}
    stored_dfs = [call.args[0] for call in stored_spy.call_args_list]
    assert 299 <= sum(df.count() for df in stored_dfs if "sizes" in df.columns) < 3000


def test_separates_clusters_with_shared_prefixes_at_component_level(spark, monkeypatch):
    base_words = generate_words(1, 78)
    rows = [
        (n, " ".join([*base_words[: 60 if n < 48 else 78], f"x{n}"]))
        for n in range(120)
    ]
    join = JaccardJoin(make_documents_df(spark, rows))
    visitor_dfs = []
    sizes = join._prefixes.select("shingle", "size").distinct()
    assert sizes.count() > sizes.select("shingle").distinct().count()

    def visitors_spy(entries, original=join._visitors):
        visitor_dfs.append(original(entries))
        return visitor_dfs[-1]

    monkeypatch.setattr(join, "_visitors", visitors_spy)
    assert to_multiset(join.components().select("component_id")) == {
        (0,): 48,
        (48,): 72,
    }
    assert visitor_dfs[0].isEmpty()


def test_finds_cross_component_links_missed_by_hubs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", 2)
    rows = make_overlapping_corpus()
    join = JaccardJoin(make_documents_df(spark, rows))
    hub_subset = join._hubs().filter("set_id % 4 = 0")
    monkeypatch.setattr(join, "_hubs", lambda: hub_subset)
    assert to_multiset(join.components()) == to_multiset(
        brute_force_jaccard_join(rows, 5, 0.8)[1]
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().collect() == []
