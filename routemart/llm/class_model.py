"""A class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(token | class). Transitions use
Witten-Bell interpolation down to a uniform class distribution. Emissions use add-one smoothing
and reserve one pseudocount in the rare class for out-of-vocabulary (OOV) words.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import (
    from_binary,
    from_lists,
    list_sums,
    counts_to_offsets,
    expand_ranges,
    to_binary,
    to_lists,
)
from routemart.llm.corpus import (
    collect_lists_by_document,
    deduplicate_by_key,
    get_texts_by_id,
)
from routemart.llm.tasks import Columns, dense_counts, map_batches, stored
from routemart.llm.word_classes import (
    END,
    RARE,
    ClusteringConfig,
    cluster_words,
    get_most_frequent_words,
)
from routemart.llm.words import Words

# Every task holds the full class transition table in memory.
MAX_TRANSITIONS = 1 << 24

_ENCODED = (
    "doc_id long, training boolean, n_known long, log_counts double, classes binary"
)


class ClassModel:
    """A language model trained on the rows of ``docs`` that match ``training`` (default: all).

    Each text is tokenized into ASCII-lowercased words followed by an end token. Null text is
    treated as empty. Rows with a null ``doc_id`` are dropped, duplicate ids keep the text that
    sorts last, and other columns are ignored. Texts are never truncated or deduplicated by content.
    Empty input produces no scores and a model that treats every word as OOV.

    The full ``vocabulary`` stays in a DataFrame. The ``broadcast_words`` most frequent words are
    also broadcast, which keeps hot keys out of the join without affecting the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column | None = None,
        order: int = 3,
        clustering: ClusteringConfig = ClusteringConfig(),
        broadcast_words: int = 1 << 19,
    ):
        if order < 1 or clustering.classes**order > MAX_TRANSITIONS:
            raise ValueError(
                f"classes to the power of order must be 1 to {MAX_TRANSITIONS}"
            )
        is_training = F.lit(True) if training is None else training.eqNullSafe(True)
        texts = deduplicate_by_key(
            docs.select(
                F.col("doc_id").cast("long"), "text", is_training.alias("training")
            )
        )
        self.vocabulary = cluster_words(texts.where("training"), clustering)
        frequent_words = (
            get_most_frequent_words(self.vocabulary, broadcast_words)
            .to_pandas()
            .set_index("word")
        )
        self._common = docs.sparkSession.sparkContext.broadcast(frequent_words)
        self._corpus = self._encode(texts)

        shape = (clustering.classes,) * order
        sequences = self._corpus.where("training").select("classes")
        ngram_counts = dense_counts(
            sequences, lambda batch: _compute_ngram_indices(batch, shape)[0], shape
        )
        self.train_tokens = int(ngram_counts.sum())
        self._train_texts = int(ngram_counts[..., END].sum())
        self._fit(ngram_counts)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score ``docs``, defaulting to the constructor's documents, including held-out rows.

        Returns one row per ``doc_id`` with the ``training`` flag, ``n_tokens``, ``n_known``
        (in-vocabulary tokens), ``score`` (log10 probability), ``perplexity`` and ``base_score``
        (log10 probability under a unigram model with add-one smoothing).
        """
        encoded = self._corpus
        if docs is not None:
            encoded = self._encode(
                get_texts_by_id(docs).withColumn("training", F.lit(False))
            )
        log_factors = encoded.sparkSession.sparkContext.broadcast(self._log_factors)
        schema = _ENCODED.replace("classes binary", "n_tokens long, log_factors double")
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        log_counts = F.col("log_counts") + math.log10(self._train_texts + 1)
        score = log_counts + F.col("log_factors")
        return map_batches(
            encoded, partial(_sum_log_factors, log_factors), schema, growth=2
        ).select(
            "doc_id",
            "training",
            "n_tokens",
            (F.col("n_known") + min(self._train_texts, 1)).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _fit(self, ngram_counts: np.ndarray) -> None:
        """Precompute log10(token probability / (token count + 1)) for each class n-gram."""
        class_totals = np.zeros(len(ngram_counts))
        class_totals[END], class_totals[RARE] = self._train_texts + 1, 1
        self.distinct_tokens = min(self._train_texts, 1)
        class_stats = self.vocabulary.groupBy("word_class").agg(
            F.count("*"), F.sum("count")
        )
        for word_class, n_words, n_tokens in class_stats.collect():
            class_totals[word_class] += n_tokens + n_words
            self.distinct_tokens += n_words
        transitions = _apply_witten_bell(
            ngram_counts, (class_totals > 0) / (class_totals > 0).sum()
        )
        factors = np.divide(
            transitions,
            class_totals,
            out=np.ones(ngram_counts.shape),
            where=class_totals > 0,
        )
        self._log_factors = np.log10(factors)

    def _encode(self, texts: DataFrame) -> DataFrame:
        """Encode each text as one class id byte per word, and sum its words' log10(count + 1)."""
        schema = f"{_ENCODED}, position array<long>, word array<long>"
        first_pass = stored(
            map_batches(texts, partial(_encode_frequent_words, self._common), schema)
        )
        infrequent = first_pass.select(
            "doc_id", F.inline(F.arrays_zip("position", "word"))
        )
        infrequent = collect_lists_by_document(
            infrequent.join(self.vocabulary, "word").drop("word")
        )
        joined = first_pass.drop("position", "word").join(infrequent, "doc_id", "left")
        return stored(map_batches(joined, _encode_infrequent_words, _ENCODED))


def _apply_witten_bell(counts: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Compute P(class | preceding classes) from n-gram counts with Witten-Bell smoothing."""
    lower_order = (
        _apply_witten_bell(counts.sum(axis=0), uniform) if counts.ndim > 1 else uniform
    )
    n_successors = (counts > 0).sum(axis=-1, keepdims=True).clip(min=1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _encode_frequent_words(common: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Encode broadcast words; mark the rest as OOV and emit their positions for a second pass."""
    lookup: pd.DataFrame = common.value
    words = Words(batch["text"], lower_case=True)
    row_indices = lookup.index.get_indexer(words.hashes)
    counts = np.append(lookup["count"], 0)[row_indices]
    unmatched = np.flatnonzero(row_indices < 0)
    n_unmatched = np.bincount(words.owners[unmatched], minlength=batch.num_rows)
    return {
        "doc_id": batch["doc_id"],
        "training": batch["training"],
        "n_known": words.counts - n_unmatched,
        "log_counts": list_sums(np.log10(counts + 1), words.counts),
        "classes": to_binary(
            np.append(lookup["word_class"], RARE)[row_indices], words.counts
        ),
        "position": to_lists(
            unmatched - words.starts[words.owners[unmatched]], n_unmatched
        ),
        "word": to_lists(words.hashes[unmatched], n_unmatched),
    }


def _encode_infrequent_words(batch: pa.RecordBatch) -> Columns:
    classes, lengths = from_binary(batch["classes"])
    positions, n_matched = from_lists(batch["position"])
    classes = classes.copy()
    starts = counts_to_offsets(lengths)[:-1]
    classes[np.repeat(starts, n_matched) + positions] = from_lists(batch["word_class"])[
        0
    ]
    log_counts = list_sums(np.log10(from_lists(batch["count"])[0] + 1), n_matched)
    return {
        "doc_id": batch["doc_id"],
        "training": batch["training"],
        "n_known": batch["n_known"].to_numpy() + n_matched,
        "log_counts": batch["log_counts"].to_numpy() + log_counts,
        "classes": to_binary(classes, lengths),
    }


def _compute_ngram_indices(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the class n-gram ending at each token, and token counts per text."""
    classes, lengths = from_binary(batch["classes"])
    order = len(shape)
    starts = counts_to_offsets(lengths + order) + order
    padded = np.full(starts[-1], END, np.uint8)
    padded[expand_ranges(starts[:-1], lengths)] = classes
    token_positions = expand_ranges(starts[:-1], lengths + 1)
    ngram_classes = [padded[token_positions - lag] for lag in reversed(range(order))]
    return np.ravel_multi_index(ngram_classes, shape), lengths + 1


def _sum_log_factors(log_factors: Broadcast, batch: pa.RecordBatch) -> Columns:
    ngram_indices, n_tokens = _compute_ngram_indices(batch, log_factors.value.shape)
    totals = list_sums(log_factors.value.take(ngram_indices), n_tokens)
    return dict(
        zip(batch.column_names, batch.columns), n_tokens=n_tokens, log_factors=totals
    )
