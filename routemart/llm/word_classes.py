"""Brown word clustering using the exchange algorithm.

Each word is reassigned to the class that maximizes the corpus likelihood under a class bigram
model (Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering", 1998). The
most frequent words are clustered iteratively on a fixed-size bigram matrix computed over the whole
corpus. The remaining words are then assigned in a single parallel pass, based on the classes of
all their neighbours. Words are identified by 64-bit hashes after ASCII lowercasing.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import (
    from_binary,
    list_sums,
    counts_to_parent_indices,
    find_runs,
    to_binary,
)
from routemart.llm.tasks import (
    Columns,
    dense_counts,
    map_batches,
    split_batches,
    stored,
)
from routemart.llm.words import Words

# Reserved classes: the text boundary token, and the initial class of all infrequent words.
END, RARE = 0, 1
_NUM_SPECIAL_TOKENS = 2

# Keep batches small: a few input bytes per word expand to a dense row of two counts per class.
_NEIGHBOUR_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering words into ``classes`` classes.

    The top ``frequent_words`` words get up to ``sweeps`` exchange passes. Words seen fewer than
    ``min_count`` times stay in the rare class, as they have too little context to assign reliably.
    """

    classes: int = 64
    frequent_words: int = 2048
    sweeps: int = 5
    min_count: int = 3

    def __post_init__(self):
        if not _NUM_SPECIAL_TOKENS < self.classes <= 128:
            raise ValueError("there must be 3 to 128 classes")


def cluster_words(
    texts: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Return each ``word`` in the ``text`` column with its ``count`` and ``word_class``."""
    texts = texts.select("text")
    batch_counts = map_batches(texts, _count_words, "word long, count long")
    vocabulary = stored(batch_counts.groupBy("word").agg(F.sum("count").alias("count")))
    eligible_words = vocabulary.where(F.col("count") >= config.min_count)
    frequent = pd.Index(
        get_most_frequent_words(eligible_words, config.frequent_words)[
            "word"
        ].to_numpy()
    )

    n_tokens = _NUM_SPECIAL_TOKENS + len(frequent)
    bigrams = dense_counts(
        texts, partial(_compute_bigram_indices, frequent), (n_tokens, n_tokens)
    )
    classes = run_exchange_clustering(bigrams, config.classes, config.sweeps)
    class_bigrams = count_class_bigrams(bigrams, classes, config.classes)

    frequent_assignments = pa.table(
        {"word": frequent.to_numpy(), "word_class": classes[_NUM_SPECIAL_TOKENS:]}
    )
    infrequent_assignments = (
        map_batches(
            texts,
            partial(_encode_neighbours, frequent, classes),
            "word long, slots binary",
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            _make_class_assigner(class_bigrams, config.min_count),
            "word long, word_class long",
        )
    )
    assignments = infrequent_assignments.unionByName(
        texts.sparkSession.createDataFrame(frequent_assignments)
    )
    return stored(
        vocabulary.join(assignments, "word", "left").fillna({"word_class": RARE})
    )


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, sweeps: int
) -> np.ndarray:
    """Return the class of each word in a bigram matrix whose first rows are ``END`` and ``RARE``."""
    classes = np.arange(len(bigrams))
    classes[_NUM_SPECIAL_TOKENS:] = _NUM_SPECIAL_TOKENS + classes[
        :-_NUM_SPECIAL_TOKENS
    ] % (n_classes - _NUM_SPECIAL_TOKENS)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in range(_NUM_SPECIAL_TOKENS, len(bigrams)):
            self_count = bigrams[word, word]
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts[classes[word]] -= self_count
            right_counts[classes[word]] -= self_count
            _add_word(
                class_bigrams, classes[word], -left_counts, -right_counts, -self_count
            )
            classes[word] = (
                _NUM_SPECIAL_TOKENS
                + _compute_likelihood_gains(
                    class_bigrams, left_counts, right_counts, self_count
                )[_NUM_SPECIAL_TOKENS:].argmax()
            )
            _add_word(
                class_bigrams, classes[word], left_counts, right_counts, self_count
            )
        if (classes == previous_classes).all():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count; ties are kept or dropped as a group."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    top_words = vocabulary.where(
        F.col("count") >= int(counts[-1]) if len(counts) else F.lit(False)
    )
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _add_word(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the per-class log-likelihood gain of adding a word excluded from ``class_bigrams``."""
    baseline = _x_log_x(class_bigrams)
    incoming = _x_log_x(class_bigrams + left_counts[:, None]) - baseline
    outgoing = _x_log_x(class_bigrams + right_counts) - baseline
    inter_class_gain = (
        incoming.sum(axis=0)
        + outgoing.sum(axis=1)
        - incoming.diagonal()
        - outgoing.diagonal()
    )
    intra_class_gain = (
        _x_log_x(class_bigrams.diagonal() + left_counts + right_counts + self_count)
        - baseline.diagonal()
    )
    class_totals = class_bigrams.sum(axis=1) + left_counts
    return (
        inter_class_gain
        + intra_class_gain
        - 2
        * (
            _x_log_x(class_totals + right_counts.sum() + self_count)
            - _x_log_x(class_totals)
        )
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _make_class_assigner(class_bigrams: np.ndarray, min_count: int) -> Callable:
    """Return a function that assigns each word its best class, given batches sorted by word.

    These words are too rare to affect class statistics, so the gain is linear in neighbour counts.
    """
    smoothed = class_bigrams + 0.5
    context_probs = smoothed / smoothed.sum(axis=0), smoothed.T / smoothed.sum(axis=1)
    gain_per_slot = np.log(np.stack(context_probs, axis=1)).reshape(
        -1, len(class_bigrams)
    )
    n_slots = len(gain_per_slot)

    def assign_classes(
        words: np.ndarray, neighbour_counts: np.ndarray
    ) -> pa.RecordBatch:
        is_eligible = neighbour_counts.sum(axis=1) >= 2 * min_count
        best_classes = RARE + (
            neighbour_counts[is_eligible] @ gain_per_slot[:, RARE:]
        ).round(6).argmax(axis=1)
        return pa.record_batch({"word": words[is_eligible], "word_class": best_classes})

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer the last word of each batch, since its rows may continue in the next batch.
        pending_word = np.empty(0, np.int64)
        pending_counts = np.empty((0, n_slots), np.int64)
        for batch in split_batches(batches, _NEIGHBOUR_BATCH_BYTES):
            hashes, (slots, lengths) = batch["word"].to_numpy(), from_binary(
                batch["slots"]
            )
            run_starts, run_lengths = find_runs(hashes)
            flat_indices = (
                counts_to_parent_indices(list_sums(lengths, run_lengths)) * n_slots
                + slots
            )
            neighbour_counts = np.bincount(
                flat_indices, minlength=len(run_starts) * n_slots
            ).reshape(-1, n_slots)
            if hashes[0] in pending_word:
                neighbour_counts[:1] += pending_counts
            else:
                yield assign_classes(pending_word, pending_counts)
            yield assign_classes(hashes[run_starts[:-1]], neighbour_counts[:-1])
            pending_word = hashes[-1:]
            pending_counts = neighbour_counts[-1:]
        yield assign_classes(pending_word, pending_counts)

    return process_partition


def _count_words(batch: pa.RecordBatch) -> Columns:
    hashes = Words(batch["text"], lower_case=True).hashes
    return dict(zip(("word", "count"), np.unique(hashes, return_counts=True)))


def _encode_word_ids(frequent: pd.Index, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as ``END``-delimited bigram matrix row indices, and each word's position."""
    positions = np.arange(len(words.hashes)) + words.owners + 1
    word_ids = np.full(len(positions) + len(words.counts) + 1, END)
    rank = frequent.get_indexer(words.hashes)
    word_ids[positions] = np.where(rank < 0, RARE, _NUM_SPECIAL_TOKENS + rank)
    return word_ids, positions


def _compute_bigram_indices(frequent: pd.Index, batch: pa.RecordBatch) -> np.ndarray:
    word_ids, _ = _encode_word_ids(frequent, Words(batch["text"], lower_case=True))
    return word_ids[:-1] * (_NUM_SPECIAL_TOKENS + len(frequent)) + word_ids[1:]


def _encode_neighbours(
    frequent: pd.Index, classes: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    """Encode each neighbour of an infrequent word as a byte: 2 * class, plus 1 if on the right."""
    words = Words(batch["text"], lower_case=True)
    word_ids, positions = _encode_word_ids(frequent, words)
    rare_indices = np.flatnonzero(word_ids[positions] == RARE)
    rare_indices = rare_indices[np.argsort(words.hashes[rare_indices])]
    slots = 2 * classes[word_ids[positions[rare_indices, None] + [-1, 1]]] + [0, 1]
    run_starts, run_lengths = find_runs(words.hashes[rare_indices])
    return {
        "word": words.hashes[rare_indices[run_starts]],
        "slots": to_binary(slots.ravel(), 2 * run_lengths),
    }
