"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic texts (positives) but says little about the rest. Given the class prior,
the loss on negatives can still be estimated as the loss on unlabelled texts minus the contribution
of the positives among them. A flexible model can drive that estimate below zero by overfitting the
confirmed texts, so it is constrained to be non-negative (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import list_sums
from routemart.llm.corpus import get_texts_by_id
from routemart.llm.tasks import Columns, map_batches, score_column
from routemart.llm.training import (
    FEATURE_SCHEMA,
    Adam,
    SampleBound,
    SparseRows,
    collect_features,
    sample_rows,
    sigmoid,
)
from routemart.llm.words import Words, hash_strings

FEATURE_BITS = 30
STEM_BYTES = 5
TYPICAL_WORDS = 256

# A feature is selected only if it exceeds both thresholds: the log-likelihood ratio of its
# overrepresentation in toxic texts, and the estimated toxic fraction of the texts containing it.
MIN_EVIDENCE = 3.0
MIN_PRECISION = 0.3

STEPS = 200
LEARNING_RATE = 0.2
SPARSITY_PENALTY = 3e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the sorted hash buckets in ``cues``; the last weight is the bias."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] based only on its full text.

        Null or empty text has no features and is scored from the bias alone. Null and duplicate IDs
        are preserved, and other columns are ignored. Empty input returns no rows.
        """
        text = F.col("text").cast("string")
        score = score_column(docs.sparkSession, self._score_batch, text=text)
        return docs.select("doc_id", score.alias("score"))

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return sigmoid(
            _compute_margins(_project_features(features, self.cues), self.weights)
        )

    def _score_batch(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.probabilities(extract_text_features(batch["text"]))


def train_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    bound: SampleBound = SampleBound(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on seeded samples of ``positive_ids`` and all ``docs``, jointly limited by ``bound``.

    ``prior`` is the fraction of ``docs`` that is toxic, whether labelled or not. Rows with a null
    ID are excluded, and duplicate IDs count once. With no positive examples, every score equals
    the prior.
    """
    texts = get_texts_by_id(docs)

    def sample(ids: DataFrame, fraction: float) -> SparseRows:
        sampled_texts = sample_rows(texts, ids, int(fraction * bound.rows), seed)
        features = map_batches(sampled_texts, _featurize_batch, FEATURE_SCHEMA)
        return SparseRows.from_arrow(
            collect_features(features, int(fraction * bound.values), seed)
        )

    return fit_positive_unlabelled(
        sample(positive_ids, 0.25), sample(texts, 0.75), prior
    )


def fit_positive_unlabelled(
    positive: SparseRows, unlabelled: SparseRows, prior: float
) -> ToxicityModel:
    """Minimize the non-negative PU risk with sigmoid loss, keeping feature weights non-negative."""
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    buckets = _select_features(positive, unlabelled, prior)
    positive = _project_features(positive, buckets)
    unlabelled = _project_features(unlabelled, buckets)
    weights = np.append(np.zeros(len(buckets)), np.log(prior / (1 - prior)))
    optimizer = Adam(weights, LEARNING_RATE, epsilon=1e-4)
    for _ in range(STEPS if len(buckets) else 0):
        unlabelled_score, unlabelled_grad = _compute_mean_score_and_gradient(
            unlabelled, weights
        )
        pos_score, pos_grad = _compute_mean_score_and_gradient(positive, weights)
        neg_risk = unlabelled_score - prior * pos_score
        neg_grad = unlabelled_grad - prior * pos_grad
        # Total risk is prior * (1 - pos_score) + neg_risk. If neg_risk < 0, do gradient ascent on
        # that term instead.
        gradient = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient[:-1] += SPARSITY_PENALTY
        optimizer.descend(gradient)
        weights[:-1] = weights[:-1].clip(min=0)
    return ToxicityModel(buckets, weights)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word and stem features with sublinear term frequency and length scaling."""
    words = Words(texts, lower_case=True)
    tokens = pc.ascii_trim(words.strings, string.punctuation)
    hashes = np.concatenate(
        [hash_strings(tokens), hash_strings(tokens, STEM_BYTES) + 1]
    )
    term_freqs = SparseRows.tally(
        np.tile(words.owners, 2), hashes, len(texts), FEATURE_BITS
    )
    scale = term_freqs.per_entry((TYPICAL_WORDS / words.counts.clip(min=1)) ** 0.25)
    return SparseRows(
        term_freqs.counts, term_freqs.columns, np.sqrt(term_freqs.values) * scale
    )


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    return extract_text_features(batch["text"]).to_arrow(batch["doc_id"])


def _select_features(
    positive: SparseRows, unlabelled: SparseRows, prior: float
) -> np.ndarray:
    buckets, pos_freq = np.unique(positive.columns, return_counts=True)
    if not len(buckets) or not len(unlabelled.columns):
        return buckets[:0]
    unlabelled_freq = np.bincount(
        _project_features(unlabelled, buckets).columns, minlength=len(buckets)
    )
    expected = (
        (pos_freq + unlabelled_freq)
        * pos_freq.sum()
        / (pos_freq.sum() + len(unlabelled.columns))
    )
    llr = pos_freq * np.log(pos_freq / expected)
    llr += unlabelled_freq * np.log(
        unlabelled_freq.clip(min=1) / (pos_freq + unlabelled_freq - expected)
    )
    precision = (
        prior
        * (pos_freq / len(positive.counts))
        / ((unlabelled_freq + 0.5) / len(unlabelled.counts))
    )
    return buckets[
        (pos_freq > expected) & (llr > MIN_EVIDENCE) & (precision > MIN_PRECISION)
    ]


def _compute_mean_score_and_gradient(
    features: SparseRows, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean predicted score and its gradient with respect to ``weights``."""
    scores = sigmoid(_compute_margins(features, weights))
    margin_grads = scores * (1 - scores) / len(scores)
    entry_grads = features.values * features.per_entry(margin_grads)
    weight_grads = np.bincount(features.columns, entry_grads, len(weights) - 1)
    return scores.mean(), np.append(weight_grads, margin_grads.sum())


def _project_features(features: SparseRows, buckets: np.ndarray) -> SparseRows:
    """Keep only the features in ``buckets``, reindexed by their position in that array."""
    indices = np.searchsorted(buckets, features.columns)
    is_selected = np.append(buckets, -1)[indices] == features.columns
    counts = list_sums(is_selected.astype(np.int64), features.counts)
    return SparseRows(counts, indices[is_selected], features.values[is_selected])


def _compute_margins(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return (
        list_sums(weights[features.columns] * features.values, features.counts)
        + weights[-1]
    )
