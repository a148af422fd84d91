"""A quality classifier: a factorization machine over word, structural and metadata features.

Each pairwise feature interaction is the inner product of two latent vectors. All interactions are
summed in time linear in the number of features, as half the difference between the square of the
sum and the sum of the squares (Rendle, "Factorization Machines", 2010).
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from routemart.llm.arrays import split_lists, from_binary, from_lists, list_sums
from routemart.llm.corpus import deduplicate_by_key
from routemart.llm.tasks import Columns, map_batches, score_column, stored
from routemart.llm.training import (
    FEATURE_SCHEMA,
    Adam,
    SampleBound,
    SparseRows,
    collect_features,
    sample_rows,
    sigmoid,
)
from routemart.llm.words import Words

FEATURE_BITS = 16
METADATA_VALUE = 0.3
RANK = 4

EPOCHS = 4
MIN_STEPS = 300
BATCH_ROWS = 128
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

# Byte classes whose relative frequencies are features; the last covers non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STRUCTURAL_FEATURES = len(_BYTE_CLASSES) + 6


@dataclass(frozen=True)
class FactorizationMachine:
    """Each row of ``parameters`` holds a feature's linear weight followed by its latent vector."""

    parameters: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        margins, terms, sums = self._forward(features)
        grads = features.per_entry(sums) - terms
        grads[:, 0] = 1
        grads *= (
            features.per_entry((sigmoid(margins) - labels) / len(labels))
            * features.values
        )[:, None]
        n_features = len(self.parameters)
        return np.stack(
            [np.bincount(features.columns, grad, n_features) for grad in grads.T],
            axis=1,
        )

    def _forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = (
            self.parameters.take(features.columns, axis=0) * features.values[:, None]
        )
        sums = list_sums(terms, features.counts)
        sum_squares = list_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.counts
        )
        return (
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
            terms,
            sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the names of its metadata columns."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] from its full text and metadata.

        A null text is scored as empty, and null metadata adds no features. Null and duplicate ids
        are passed through, other columns are ignored, and empty input gives empty output.
        """
        return docs.select("doc_id", self._score_of(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all their columns."""
        return docs.filter(self._score_of(docs) >= threshold)

    def _score_of(self, docs: DataFrame) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            self.machine.parameters
        )

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            margins = FactorizationMachine(broadcast_params.value).margins(
                extract_document_features(batch)
            )
            return sigmoid(margins.astype(np.float64))

        return score_column(
            docs.sparkSession, score_batch, **_build_input_columns(docs, self.metadata)
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    bound: SampleBound = SampleBound(),
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on a seeded sample of the labelled documents, limited by ``bound``.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. Null ids and labels are
    dropped, and multiple labels for one id are averaged. With no labels, every score is 0.5.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("double")
    ).dropna()
    labels = stored(labels.groupBy("doc_id").agg(F.avg("label").alias("label")))
    input_columns = {"doc_id": F.col("doc_id").cast("long")} | _build_input_columns(
        docs, metadata
    )
    docs = deduplicate_by_key(docs.withColumns(input_columns).select(*input_columns))
    sample = sample_rows(docs, labels, bound.rows, seed)
    features = map_batches(sample, _featurize_batch, FEATURE_SCHEMA).join(
        labels, "doc_id"
    )
    table = collect_features(features, bound.values, seed)
    model = fit_factorization_machine(
        SparseRows.from_arrow(table), table["label"].to_numpy(), seed
    )
    return QualityModel(model, tuple(metadata))


def fit_factorization_machine(
    features: SparseRows, labels: np.ndarray, seed: int = 0
) -> FactorizationMachine:
    """Minimize the logistic loss over seeded mini-batches; unseen features keep zero weights."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(
        ((1 << FEATURE_BITS) + _NUM_STRUCTURAL_FEATURES, 1 + RANK), np.float32
    )
    is_seen = np.bincount(features.columns, minlength=len(parameters)) > 0
    parameters[is_seen, 1:] = rng.normal(0, 0.01, (is_seen.sum(), RANK))
    model = FactorizationMachine(parameters)
    optimizer = Adam(parameters, LEARNING_RATE, 1e-3)
    n_steps = (
        max(MIN_STEPS, math.ceil(EPOCHS * len(labels) / BATCH_ROWS))
        if len(labels)
        else 0
    )
    for step in range(n_steps):
        batch = rng.integers(len(labels), size=min(BATCH_ROWS, len(labels)))
        gradient = model.gradient(features.take(batch), labels[batch]).astype(
            np.float32
        )
        optimizer.rate = LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
        optimizer.descend(gradient + WEIGHT_DECAY * parameters)
    return model


def extract_document_features(batch: pa.RecordBatch) -> SparseRows:
    """Extract L2-normalized hashed word features, structural features and hashed metadata."""
    words = Words(batch["text"], lower_case=True)
    bag_of_words = SparseRows.tally(
        words.owners, words.hashes, batch.num_rows, FEATURE_BITS
    )
    term_freqs = bag_of_words.values / bag_of_words.per_entry(words.counts)
    structural_features = _extract_structural_features(
        batch["text"],
        words,
        bag_of_words.counts,
        list_sums(term_freqs**2, bag_of_words.counts),
    )
    tokens, token_counts = from_lists(batch["metadata"])
    n_buckets = 1 << FEATURE_BITS
    return SparseRows.side_by_side(
        SparseRows(bag_of_words.counts, bag_of_words.columns, np.sqrt(term_freqs)),
        SparseRows(
            token_counts, tokens % n_buckets, np.full(len(tokens), METADATA_VALUE)
        ),
        SparseRows(
            np.full(batch.num_rows, _NUM_STRUCTURAL_FEATURES),
            np.tile(n_buckets + np.arange(_NUM_STRUCTURAL_FEATURES), batch.num_rows),
            structural_features.ravel(),
        ),
    )


def _extract_structural_features(
    texts: pa.Array, words: Words, n_distinct: np.ndarray, concentration: np.ndarray
) -> np.ndarray:
    """Return a bias term and statistics for each text, scaled to a similar, small range."""
    data, lengths = from_binary(texts)
    n_bytes = lengths.clip(min=1)
    n_words = words.counts.clip(min=1)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in split_lists(data, lengths)]
    )
    class_counts = (
        histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log(n_words / 256).clip(max=3) / 2,
            8 / np.sqrt(n_words + 1),
            2 * np.log(n_bytes / n_words / 6).clip(-1, 1),
            2 * (1 - n_distinct / n_words),
            3 * np.sqrt(concentration),
            *(4 * np.sqrt(count / n_bytes) for count in class_counts),
        ]
    )


def _build_input_columns(docs: DataFrame, metadata: Sequence[str]) -> dict[str, Column]:
    tokens = F.array(*(_metadata_token(docs, name) for name in metadata)).cast(
        "array<long>"
    )
    return {"text": F.col("text").cast("string"), "metadata": F.array_compact(tokens)}


def _metadata_token(docs: DataFrame, column_name: str) -> Column:
    """Hash a column's value, or its order of magnitude if the column is numeric."""
    value = F.col(column_name)
    if isinstance(docs.schema[column_name].dataType, NumericType):
        value = F.rint(F.asinh(value))
    return F.when(value.isNotNull(), F.xxhash64(F.lit(column_name), value))


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    return extract_document_features(batch).to_arrow(batch["doc_id"])
