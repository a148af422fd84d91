import random

import pyarrow as pa
import pytest

from routemart.llm.substring_dedup import remove_duplicate_substrings
from routemart.llm.suffix_trees import choose_prefixes, find_repeat_boundaries
from routemart.llm.words import Words
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import to_multiset, frame


def find_removed_word_positions(
    texts: dict[int, str], length: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                removed[doc_id].update(range(start, start + length))
            seen.add(window)
    return removed


def make_passages_df(spark, texts):
    rows = [
        (doc_id, 0, len(words), " ".join(words)) for doc_id, words in enumerate(texts)
    ]
    return frame(spark, "doc_id long, start long, n_words long, text string", rows)


@pytest.mark.parametrize("length, group_suffixes", [(20, 50_000), (6, 40)])
def test_removal_matches_brute_force(spark, length, group_suffixes):
    shared = generate_words(1, 55)
    base = generate_words(2, 150)
    texts = [
        generate_words(10 + n, 3 * n) + shared[n:] + generate_words(30 + n, n % 3)
        for n in range(12)
    ]
    texts += [
        base,
        base,
        replace_words(base, 40, 59, 100),
        [word.upper() for word in base],
    ]
    texts += [
        ["la"] * 70,
        ["la", "di", "da"] * 30,
        shared[:length],
        shared[: length - 1],
    ]
    texts += [generate_words(60 + n, 80, vocabulary=3) for n in range(6)] + [
        generate_words(5, 30) * 2
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(map(" \n".join, texts), -3), *make_edge_case_rows(100)]
    expected = find_removed_word_positions(deduplicate_by_id(rows), length)

    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, group_suffixes
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        words, removed = (
            split_words(deduplicate_by_id(rows)[row.doc_id]),
            expected[row.doc_id],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.text == " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        assert {
            pos for start, n in row.removed for pos in range(start, start + n)
        } == removed
        assert all(
            start - 1 not in removed and start + n not in removed
            for start, n in row.removed
        )


def test_repeat_emits_only_start_and_end_boundaries(spark):
    shared = generate_words(1, 100)
    texts = [
        generate_words(2, 5) + shared,
        generate_words(3, 9) + shared + generate_words(4, 7),
    ]
    boundaries = find_repeat_boundaries(
        make_passages_df(spark, texts), depth=4, group_suffixes=20
    )
    assert to_multiset(boundaries) == to_multiset([(1, 9, 1), (1, 109, -1)])


def test_detects_repeats_when_window_frequency_exceeds_group_limit(spark):
    texts = [
        generate_words(n, n % 4) + ["a", "b", "c", "d", "ef"[n % 9 > 0], "g"]
        for n in range(30)
    ]
    boundaries = find_repeat_boundaries(
        make_passages_df(spark, texts), depth=3, group_suffixes=10
    ).collect()
    for doc_id, removed in find_removed_word_positions(
        dict(enumerate(map(" ".join, texts))), 3
    ).items():
        doc_boundaries = [row for row in boundaries if row.doc_id == doc_id]
        assert {
            pos
            for pos in range(12)
            if sum(r.step for r in doc_boundaries if r.position <= pos)
        } == removed


def test_frequent_prefixes_are_extended_until_groups_are_within_limit(spark):
    texts = [
        [
            word
            for random_word in generate_words(n, 50)
            for word in ("of", "the", random_word)
        ]
        for n in range(8)
    ]
    prefixes = choose_prefixes(
        make_passages_df(spark, texts), depth=8, group_suffixes=30
    )
    _, prefix, is_open = prefixes.follow(Words(pa.array(map(" ".join, texts))))
    assert [length for length, _ in prefixes.extended] == [1, 2, 4]
    assert not is_open.any() and max(to_multiset(zip(prefix)).values()) <= 30


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
