import random
import re

import pytest

from routemart.llm import decontamination
from routemart.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    find_overlaps,
)
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    uses_python_udf,
)
from tests.support import to_multiset, frame

BENCHMARK_SCHEMA = "item_id long, text string"
LONG = generate_words(1, 30)
EXACT = generate_words(2, 13)
SHORT = generate_words(3, 8)
TINY = generate_words(4, 4)
BENCHMARK_ITEMS = [
    *enumerate(map(" ".join, (LONG, EXACT, SHORT, TINY))),
    (7, None),
    (8, ""),
]


def brute_force_contamination(rows):
    for doc_id, text in deduplicate_by_id(rows).items():
        tokens = re.findall(r"[^\W_]+", text.lower())
        for item_id, item in enumerate((LONG, EXACT, SHORT)):
            candidate_offsets = {
                i - item.index(word) for i, word in enumerate(tokens) if word in item
            }
            for offset in candidate_offsets:
                pairs = zip(tokens[max(offset, 0) :], item[max(-offset, 0) :])
                matches = [doc_token == item_token for doc_token, item_token in pairs]
                window_counts = [
                    sum(matches[i : i + 13]) for i in range(len(matches) - 12)
                ]
                if sum(matches) == len(item) or max(window_counts, default=0) >= 11:
                    yield doc_id, item_id, offset, len(item), sum(matches)


@pytest.mark.parametrize("broadcast_seeds", [10**6, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, sql_conf, broadcast_seeds):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    texts = [replace_words(EXACT, *rng.sample(range(13), n % 4)) for n in range(80)]
    texts = [
        generate_words(100 + n, n % 5) + text + generate_words(200 + n, n % 3)
        for n, text in enumerate(texts)
    ]
    texts += [
        LONG[10:],
        LONG[:14],
        LONG[:12],
        LONG * 2,
        SHORT,
        replace_words(SHORT, 7),
        TINY,
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (500, ", ".join(LONG).upper()),
        *make_edge_case_rows(1000),
    ]
    overlaps = find_overlaps(
        make_documents_df(spark, rows),
        frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS * 2),
    )
    assert not uses_python_udf(overlaps)
    assert to_multiset(overlaps) == to_multiset(brute_force_contamination(rows))


def test_report_has_one_row_per_document(spark):
    null_id_text = " ".join(generate_words(9, 20))
    rows = [
        (1, " ".join(LONG + SHORT + LONG)),
        (2, "clean"),
        (3, None),
        (4, null_id_text),
    ]
    benchmark = frame(spark, BENCHMARK_SCHEMA, [*BENCHMARK_ITEMS, (None, null_id_text)])
    expected = [(1, True, 2, 30), (2, False, 0, 0), (3, False, 0, 0), (4, True, 1, 20)]
    assert to_multiset(
        build_contamination_report(make_documents_df(spark, rows), benchmark)
    ) == to_multiset(expected)


def test_empty_input_has_no_overlaps(spark):
    docs = make_documents_df(spark, BENCHMARK_ITEMS)
    benchmark = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert find_overlaps(docs.limit(0), benchmark).collect() == []
    assert find_overlaps(docs, benchmark.limit(0)).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
