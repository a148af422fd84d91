"""Substring deduplication: remove passages that repeat text seen earlier in the corpus.

Repeats are detected by ``suffix_trees``. Most suffixes are leaves near the root and are not worth
adding to a tree, so they are filtered out first. Each window of words is represented by its anchor
(a minimizer: its n-gram with the lowest hash), and a window whose anchor occurs only once cannot
repeat. Duplicates within a batch are combined map-side, before the shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import (
    from_lists,
    list_sums,
    counts_to_parent_indices,
    expand_ranges,
    find_runs,
    to_lists,
)
from routemart.llm.corpus import collect_lists_by_document, get_texts_by_id
from routemart.llm.suffix_trees import (
    find_repeat_boundaries,
    mark_duplicates,
    spans_to_boundaries,
)
from routemart.llm.tasks import Columns, map_batches, stored
from routemart.llm.words import Words, hash_ngrams

_ANCHOR_SHARE = 0.4
_ANCHOR_SCHEMA = "anchor long, sightings int, doc_id long, start int, windows int"
_PASSAGE_SCHEMA = "doc_id long, start long, n_words long, text string"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, n_words: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, group_suffixes: int = 50_000
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ID, or at a lower offset in the same
    document. Windows are matched against the original input, without normalizing words. For each
    ``doc_id``, the result has ``n_words``, ``n_removed``, the remaining words joined by single
    spaces as ``text``, and the maximal ``removed`` spans. Each task builds subtrees for about
    ``group_suffixes`` suffixes at a time.

    Null or blank text has no words and becomes an empty string. Rows with a null ID are dropped,
    duplicate IDs resolve to their maximum text, and other columns are ignored. Texts are never
    truncated. Empty input returns no rows.
    """
    texts = get_texts_by_id(docs)
    select_candidates = partial(_select_candidate_passages, min_words)
    annotated_texts = texts.join(
        _find_unique_windows(texts, min_words), "doc_id", "left"
    )
    passages = stored(map_batches(annotated_texts, select_candidates, _PASSAGE_SCHEMA))

    # Only the first occurrence of a passage needs the suffix tree; the rest are exact duplicates.
    first_occurrences = stored(
        passages.filter("text != ''")
        .groupBy("text")
        .agg(F.min(F.struct("doc_id", "start", "n_words")).alias("first"))
        .select("first.*", "text")
    )
    duplicates = passages.drop("text").join(
        first_occurrences, ["doc_id", "start"], "left_anti"
    )
    boundaries = find_repeat_boundaries(first_occurrences, min_words, group_suffixes)
    boundaries = collect_lists_by_document(
        boundaries.unionByName(spans_to_boundaries(duplicates))
    )
    return map_batches(
        texts.join(boundaries, "doc_id", "left"), _remove_spans, _CLEANED_SCHEMA
    )


def _find_unique_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs of windows whose anchor occurs only once in the corpus."""
    unique_anchors = (
        map_batches(texts, partial(_extract_anchors, length), _ANCHOR_SCHEMA)
        .groupBy("anchor")
        .agg(
            F.sum("sightings").alias("sightings"),
            *(F.min(name).alias(name) for name in ("doc_id", "start", "windows")),
        )
        .filter("sightings = 1")
    )
    return stored(
        collect_lists_by_document(unique_anchors.select("doc_id", "start", "windows"))
    )


def _extract_anchors(length: int, batch: pa.RecordBatch) -> Columns:
    """Return one row per run of consecutive windows with the same anchor."""
    words = Words(batch["text"])
    anchor_length = math.ceil(_ANCHOR_SHARE * length)
    ngrams_per_window = length - anchor_length + 1
    hashes = np.pad(hash_ngrams(words.hashes, anchor_length), (0, ngrams_per_window))
    windows = expand_ranges(words.starts, words.window_counts(length))
    anchors = (
        windows + sliding_window_view(hashes, ngrams_per_window).argmin(axis=1)[windows]
    )
    run_starts, counts = find_runs(hashes[anchors], words.owners[windows])
    doc_indices = words.owners[windows[run_starts]]
    return {
        "anchor": hashes[anchors[run_starts]],
        # If the anchor's position changes within a run, the same anchor occurs more than once.
        "sightings": 1 + (anchors[run_starts + counts - 1] != anchors[run_starts]),
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": windows[run_starts] - words.starts[doc_indices],
        "windows": counts,
    }


def _select_candidate_passages(length: int, batch: pa.RecordBatch) -> Columns:
    """Return runs of windows that may repeat, with empty text for duplicates within this batch."""
    batch = batch.sort_by("doc_id")
    words = Words(batch["text"])
    (starts, runs_per_doc), (counts, _) = from_lists(batch["start"]), from_lists(
        batch["windows"]
    )
    is_candidate = np.zeros(len(words.strings), bool)
    is_candidate[expand_ranges(words.starts, words.window_counts(length))] = True
    is_candidate[
        expand_ranges(np.repeat(words.starts, runs_per_doc) + starts, counts)
    ] = False
    windows = np.flatnonzero(is_candidate)

    is_dup = mark_duplicates(hash_ngrams(words.hashes, length)[windows])
    run_starts, counts = find_runs(
        windows - np.arange(len(windows)), words.owners[windows], is_dup
    )
    doc_indices = words.owners[windows[run_starts]]
    n_words = counts + length - 1
    text_lengths = np.where(is_dup[run_starts], 0, n_words)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": windows[run_starts] - words.starts[doc_indices],
        "n_words": n_words,
        "text": words.joined(
            expand_ranges(windows[run_starts], text_lengths), text_lengths
        ),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    (positions, counts), (deltas, _) = from_lists(batch["position"]), from_lists(
        batch["step"]
    )
    positions = positions + words.starts[counts_to_parent_indices(counts)]
    is_removed = (
        np.cumsum(np.bincount(positions, deltas, len(words.strings) + 1))[:-1] > 0
    )
    n_removed = list_sums(is_removed.astype(np.int64), words.counts)

    removed = np.flatnonzero(is_removed)
    run_starts, lengths = find_runs(
        removed - np.arange(len(removed)), words.owners[removed]
    )
    doc_indices = words.owners[removed[run_starts]]
    starts = removed[run_starts] - words.starts[doc_indices]
    spans = pa.StructArray.from_arrays([starts, lengths], ["start", "n_words"])
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
        "removed": to_lists(spans, np.bincount(doc_indices, minlength=batch.num_rows)),
    }
