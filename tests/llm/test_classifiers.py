from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from routemart.llm.quality import (
    FactorizationMachine,
    fit_factorization_machine,
    train_quality,
)
from routemart.llm.toxicity import (
    fit_positive_unlabelled,
    extract_text_features,
    train_toxicity,
)
from routemart.llm.training import (
    FEATURE_SCHEMA,
    SparseRows,
    collect_features,
    sample_rows,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words
from tests.support import to_multiset, frame

# Made-up placeholders for insults.
TOXIC_WORDS = ("grumblewort", "Snarfle!", "blatherskite,")
LABELS_SCHEMA = "doc_id long, label int"


def make_comment(number: int) -> str:
    """Generate a comment. Every fifth one is toxic."""
    toxic_words = [TOXIC_WORDS[number % 3]] * 3 if number % 5 == 0 else []
    return " ".join(generate_words(number, 60, vocabulary=400) + toxic_words)


def make_article(number: int) -> str:
    """Generate an article. Every fourth one uses one of three low-quality patterns."""
    words = generate_words(number, 40 + number % 90)
    low_quality_texts = (
        " | ".join(words),
        " ".join(words[:1] * 80),
        "!! ".join(words).upper(),
    )
    return " ".join(words) if number % 4 else low_quality_texts[number % 3]


def test_detects_toxic_texts_with_half_of_positives_unlabelled(spark):
    rows = [
        (doc_id, make_comment(doc_id)) for doc_id in range(700)
    ] + make_edge_case_rows(1000)
    docs = make_documents_df(spark, rows)
    positives = frame(spark, "doc_id long", zip([*range(0, 600, 10), 0, None, 9999]))
    model = train_toxicity(
        docs.filter("NOT doc_id DIV 100 <=> 6"), positives, prior=0.2
    )
    scores = model.score(docs).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.7} == set(range(0, 700, 5))


def test_detects_toxic_words_at_end_of_long_text():
    features = extract_text_features(pa.array(map(make_comment, range(600))))
    model = fit_positive_unlabelled(features.take(np.arange(0, 600, 10)), features, 0.2)
    long_text = " ".join(generate_words(1, 20_000, vocabulary=400))
    toxic_suffix = " ".join(TOXIC_WORDS * 10)
    clean_score, toxic_score = model.probabilities(
        extract_text_features(pa.array([long_text, f"{long_text} {toxic_suffix}"]))
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_empty_training_set_gives_prior_toxicity_and_neutral_quality(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, "some text")])
    toxicity_model = train_toxicity(empty_df, empty_df, prior=0.1)
    quality_model = train_quality(empty_df, frame(spark, LABELS_SCHEMA, []))
    assert (
        toxicity_model.score(empty_df).collect()
        == quality_model.score(empty_df).collect()
        == []
    )
    assert toxicity_model.score(docs).first().score == pytest.approx(0.1)
    assert quality_model.score(docs).first().score == pytest.approx(0.5)


def test_detects_low_quality_held_out_documents(spark):
    rows = [
        (n, make_article(n), (None, "en")[n % 2], (None, -1, n)[n % 3])
        for n in range(400)
    ]
    docs = make_documents_df(
        spark, rows + make_edge_case_rows(1000), ", lang string, n_chars long"
    )
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (1000, 0),
    ]
    scores = train_quality(
        docs, frame(spark, LABELS_SCHEMA, labels), ["lang", "n_chars"]
    ).score(docs)
    scores = scores.collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    rejected_ids = {row.doc_id for row in scores if row.score < 0.3}
    assert rejected_ids & set(range(300, 400)) == set(range(300, 400, 4))


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(5, 4))
    values = rng.normal(size=4)
    labels = np.ones(2)
    features = SparseRows(np.array([0, 4]), np.arange(4), values)
    vectors = parameters[:4, 1:] * values[:, None]
    expected_margin = parameters[:4, 0] @ values + sum(
        a @ b for a, b in combinations(vectors, 2)
    )
    assert FactorizationMachine(parameters).margins(features) == pytest.approx(
        [0, expected_margin]
    )

    def loss(weights):
        return np.logaddexp(0, -FactorizationMachine(weights).margins(features)).mean()

    step = rng.normal(size=parameters.shape) * 1e-6
    predicted_delta = (
        FactorizationMachine(parameters).gradient(features, labels) * step
    ).sum()
    assert loss(parameters + step) - loss(parameters) == pytest.approx(
        predicted_delta, rel=1e-3
    )


def test_factorization_machine_learns_feature_interactions():
    features = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    labels = np.array([1, 0, 0, 1])
    assert (
        (fit_factorization_machine(features, labels).margins(features) > 0) == labels
    ).all()


def test_sample_respects_row_and_value_limits(spark):
    features = frame(
        spark, FEATURE_SCHEMA, [(doc_id, [1, 2, 3], [1.0] * 3) for doc_id in range(50)]
    )
    sample = sample_rows(features, features.filter("doc_id >= 20"), rows=10, seed=0)
    assert sample.count() == sample.filter("doc_id >= 20").count() == 10
    assert collect_features(sample, values=20, seed=0).num_rows == 6
