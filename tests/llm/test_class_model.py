import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routemart.llm.class_model import ClassModel
from routemart.llm.word_classes import (
    END,
    RARE,
    ClusteringConfig,
    count_class_bigrams,
    run_exchange_clustering,
)
from routemart.llm.words import hash_strings
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    split_words,
)

# A synthetic language in which every sentence has these parts of speech, in this order.
PARTS_OF_SPEECH = ("det", "noun", "verb")


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{pos_tag}{int(rng.expovariate(0.15))}"
        for _ in range(12)
        for pos_tag in PARTS_OF_SPEECH
    )


ROWS = [
    (n, generate_sentences(n).title() if n % 2 else generate_sentences(n))
    for n in range(150)
] + make_edge_case_rows(199)


@pytest.fixture(scope="module")
def model(spark):
    config = ClusteringConfig(classes=5, frequent_words=30)
    is_training = F.col("doc_id") % 5 != 0
    return ClassModel(
        make_documents_df(spark, ROWS), is_training, 2, config, broadcast_words=10
    )


@pytest.fixture(scope="module")
def class_of(model):
    class_by_hash = {row.word: row.word_class for row in model.vocabulary.collect()}
    words = sorted(
        {word for _, text in ROWS for word in split_words(text, lower_case=True)}
    )
    return {
        word: class_by_hash.get(key, RARE)
        for word, key in zip(words, hash_strings(pa.array(words)))
    }


def test_clusters_frequent_and_infrequent_words_by_part_of_speech(class_of):
    classes_per_tag = [
        {class_of[f"{pos_tag}{i}"] for i in range(16)} for pos_tag in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, classes_per_tag)) == [[2], [3], [4]]


def test_scores_match_reference_implementation(model, class_of):
    tokens_by_doc = {
        doc_id: [*split_words(text, lower_case=True), ""]
        for doc_id, text in deduplicate_by_id(ROWS).items()
    }
    class_of = class_of | {"": END}
    token_counts = Counter()
    transition_counts = {class_id: Counter() for class_id in range(5)}
    for tokens in (tokens for doc_id, tokens in tokens_by_doc.items() if doc_id % 5):
        token_counts.update(tokens)
        for prev_token, token in zip(["", *tokens], tokens):
            transition_counts[class_of[prev_token]][class_of[token]] += 1
    emission_totals = Counter({RARE: 1})
    class_counts = sum(transition_counts.values(), Counter())
    for token, count in token_counts.items():
        emission_totals[class_of[token]] += count + 1

    def witten_bell(counts: Counter, class_id: int, backoff_prob: float) -> float:
        return (counts[class_id] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    def probability(prev_token: str, token: str) -> float:
        class_id = class_of[token]
        transition_prob = witten_bell(
            transition_counts[class_of[prev_token]],
            class_id,
            witten_bell(class_counts, class_id, 1 / 5),
        )
        return transition_prob * (token_counts[token] + 1) / emission_totals[class_id]

    actual = model.score().collect()
    unigram_total = token_counts.total() + len(token_counts) + 1
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_doc)
    assert model.train_tokens == token_counts.total()
    for row in actual:
        tokens = tokens_by_doc[row.doc_id]
        base_score = sum(
            math.log10((token_counts[token] + 1) / unigram_total) for token in tokens
        )
        score = sum(map(math.log10, map(probability, ["", *tokens], tokens)))
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in token_counts for token in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_unseen_text_beats_unigram_baseline_unless_reversed(spark, model):
    text = generate_sentences(1000)
    docs = make_documents_df(spark, enumerate([text, " ".join(reversed(text.split()))]))
    original_row, reversed_row = sorted(model.score(docs).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(1).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)

    def log_likelihood(classes):
        pair_counts = count_class_bigrams(bigrams, classes, 6)
        class_counts = pair_counts.sum(axis=0)
        return (pair_counts * np.log(pair_counts.clip(1))).sum() - 2 * (
            class_counts * np.log(class_counts.clip(1))
        ).sum()

    best = run_exchange_clustering(bigrams, n_classes=6, sweeps=50)
    neighbors = [
        np.where(np.arange(14) == word_id, class_id, best)
        for word_id in range(2, 14)
        for class_id in range(2, 6)
    ]
    assert max(map(log_likelihood, neighbors)) == pytest.approx(log_likelihood(best))
    assert log_likelihood(best) > log_likelihood(
        run_exchange_clustering(bigrams, n_classes=6, sweeps=0)
    )


def test_model_trained_on_empty_input_has_no_known_words(spark):
    model = ClassModel(make_documents_df(spark, []))
    assert model.score().collect() == []
    row = model.score(make_documents_df(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(1 / 2))
