"""Find maximal repeats with a word-level suffix tree built one subtree at a time.

Variable-length prefixes partition the suffixes into groups that fit in a task's memory: a prefix
shared by too many suffixes is extended until it is rare enough (Hunt et al., "A Database Index to
Large Biological Sequences", 2001; Mansour et al., "ERA", 2011). A subtree is represented by its
sorted leaves and their longest common prefix (LCP) array. It is truncated one word beyond the
minimum repeat length, which is deep enough to find where each repeat starts and ends.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import counts_to_parent_indices, expand_ranges, find_runs
from routemart.llm.tasks import Columns, ddl_to_arrow_schema, map_batches, stored
from routemart.llm.words import Words, hash_ngrams
from routemart.operators.frames import explode_variants, prepare_for_skew_join, union

BOUNDARY_SCHEMA = "doc_id long, position long, step int"

# Limit the extended prefixes of each length to bound the broadcast size. The target group size is
# raised only if the total suffix count exceeds this multiple of it.
MAX_EXTENDED_PREFIXES = 1 << 23

# Each suffix is shuffled with its words. To bound disk usage, subtrees are built in waves that each
# shuffle at most this multiple of the input text size.
WAVE_GROWTH = 8

_SUFFIX_SCHEMA = (
    "group long, doc_id long, start long, before string, window string, after string"
)
_SKEWED_GROUP = -1


@dataclass(frozen=True)
class Prefixes:
    """The top levels of the tree, stored as the hashes of the extended prefixes of each length."""

    depth: int
    extended: tuple[tuple[int, Broadcast], ...] = ()

    def follow(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's position, prefix hash and whether the prefix is extended further."""
        positions = expand_ranges(words.starts, words.window_counts(self.depth))
        prefixes = np.zeros_like(positions)
        is_extended = np.ones(len(positions), bool)
        for length, hashes in self.extended:
            prefixes[is_extended] = hash_ngrams(words.hashes, length)[
                positions[is_extended]
            ]
            is_extended[is_extended] = _isin_sorted(prefixes[is_extended], hashes.value)
        return positions, prefixes, is_extended


def find_repeat_boundaries(
    passages: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    """Find the start (``step`` 1) and end (-1) of spans repeating ``depth`` or more earlier words.

    Each passage holds ``n_words`` words of ``text`` at offset ``start`` in document ``doc_id``.
    """
    num_passages, n_words = passages.agg(
        F.count("*"), F.zeroifnull(F.sum("n_words"))
    ).first()
    num_suffixes = n_words - num_passages * (depth - 1)
    group_suffixes = max(
        group_suffixes, math.ceil(num_suffixes / MAX_EXTENDED_PREFIXES)
    )
    prefixes = choose_prefixes(passages, depth, group_suffixes)
    groups = 1 + num_suffixes // group_suffixes
    num_waves = min(
        groups, 1 + num_suffixes * (depth + 2) // max(WAVE_GROWTH * n_words, 1)
    )

    def get_leaves(wanted: range) -> DataFrame:
        extract_leaves = partial(_extract_leaves, prefixes, groups, wanted)
        return map_batches(passages, extract_leaves, _SUFFIX_SCHEMA, growth=depth // 4)

    arrow_schema = ddl_to_arrow_schema(BOUNDARY_SCHEMA)
    boundary_dfs = [
        stored(
            get_leaves(
                range(wave * groups // num_waves, (wave + 1) * groups // num_waves)
            )
            .groupBy("group")
            .applyInArrow(
                lambda group: pa.table(
                    find_subtree_repeats(group, depth), arrow_schema
                ),
                BOUNDARY_SCHEMA,
            )
        )
        for wave in range(num_waves)
    ]
    if len(prefixes.extended[-1][1].value):
        boundary_dfs.append(
            _find_skewed_repeats(stored(get_leaves(range(_SKEWED_GROUP, 0))), depth)
        )
    return union(*boundary_dfs)


def choose_prefixes(passages: DataFrame, depth: int, group_suffixes: int) -> Prefixes:
    """Repeatedly double the length of prefixes shared by more than ``group_suffixes`` suffixes."""
    prefixes, length = Prefixes(depth), 1
    while True:
        count_prefixes = partial(_count_prefixes, prefixes, length)
        frequent_prefixes = (
            map_batches(
                passages.select("text"), count_prefixes, "prefix long, suffixes long"
            )
            .groupBy("prefix")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(F.col("suffixes") > group_suffixes)
        )
        hashes = np.sort(frequent_prefixes.toArrow()["prefix"].to_numpy())
        level = (length, passages.sparkSession.sparkContext.broadcast(hashes))
        prefixes = Prefixes(depth, (*prefixes.extended, level))
        if not len(hashes) or length == depth:
            return prefixes
        length = min(2 * length, depth)


def find_subtree_repeats(leaves: pa.Table, depth: int) -> Columns:
    """Build the subtrees of one group and return the boundaries of maximal repeats.

    Under a node of ``depth`` words, every leaf except the earliest is a repeat. A leaf starts a
    maximal repeat unless an earlier leaf of that node has the same preceding word, and ends one
    unless an earlier leaf is under the same child. A repeat's start and end are usually in
    different subtrees.
    """
    leaves = leaves.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    labels = pc.binary_join_element_wise(leaves["window"], leaves["after"], " ")
    order = pc.sort_indices(labels).to_numpy()
    lcp = _compute_lcp_lengths(labels.take(order).combine_chunks(), depth + 1)

    node_ids, child_ids = np.empty((2, len(order)), np.int64)
    node_ids[order], child_ids[order] = np.cumsum(lcp < depth), np.cumsum(lcp <= depth)
    prev_word_ids = (
        leaves["before"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    has_prev, has_next = (
        pc.not_equal(leaves[side], "").to_numpy() for side in ("before", "after")
    )
    is_repeat = mark_duplicates(node_ids)
    is_start = is_repeat & ~(
        has_prev & mark_duplicates(node_ids * len(order) + prev_word_ids)
    )
    is_end = is_repeat & ~(has_next & mark_duplicates(child_ids))

    doc_ids = leaves["doc_id"].to_numpy()
    starts = leaves["start"].to_numpy()
    return {
        "doc_id": np.concatenate([doc_ids[is_start], doc_ids[is_end]]),
        "position": np.concatenate([starts[is_start], starts[is_end] + depth]),
        "step": np.repeat([1, -1], [is_start.sum(), is_end.sum()]),
    }


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that also occur at an earlier index."""
    order = np.argsort(keys)
    is_dup = np.ones(len(keys), bool)
    is_dup[np.minimum.reduceat(order, find_runs(keys[order])[0])] = False
    return is_dup


def spans_to_boundaries(spans: DataFrame) -> DataFrame:
    """Convert each (``start``, ``n_words``) span into a start row and an end row."""
    boundaries = {"position": "start", "step": "1"}, {
        "position": "start + n_words",
        "step": "-1",
    }
    return explode_variants(spans, *boundaries).select("doc_id", "position", "step")


def _compute_lcp_lengths(labels: pa.Array, length: int) -> np.ndarray:
    """Count the leading words each ``length``-word label shares with the previous label."""
    words = pc.ascii_split_whitespace(labels).flatten()
    matches = pc.equal(words[length:], words[: len(words) - length])
    matches = matches.to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.concatenate(
        [[0], np.where(matches.all(axis=1), length, matches.argmin(axis=1))]
    )


def _find_skewed_repeats(leaves: DataFrame, depth: int) -> DataFrame:
    """Find repeats under nodes that exceed the group size, without collecting them in one task."""
    location = F.struct("doc_id", "start")
    earliest = leaves.groupBy("window").agg(F.min(location).alias("earliest"))
    repeats = leaves.join(prepare_for_skew_join(earliest), "window").filter(
        location > F.col("earliest")
    )
    return spans_to_boundaries(
        repeats.select("doc_id", "start", F.lit(depth).alias("n_words"))
    )


def _count_prefixes(prefixes: Prefixes, length: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    positions, _, is_extended = prefixes.follow(words)
    extended_hashes = hash_ngrams(words.hashes, length)[positions[is_extended]]
    return dict(
        zip(("prefix", "suffixes"), np.unique(extended_hashes, return_counts=True))
    )


def _extract_leaves(
    prefixes: Prefixes, groups: int, wanted: range, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"])
    depth = prefixes.depth
    positions, prefix_hashes, is_skewed = prefixes.follow(words)
    group_ids = np.where(is_skewed, _SKEWED_GROUP, prefix_hashes % groups)
    row_indices = counts_to_parent_indices(words.window_counts(depth))

    # Extend a repeat across adjacent leaves only if both belong to a subtree (neither is skewed).
    is_linked = (row_indices[1:] == row_indices[:-1]) & ~is_skewed[1:] & ~is_skewed[:-1]
    is_linked = np.concatenate([[False], is_linked, [False]])
    selected = np.flatnonzero((wanted.start <= group_ids) & (group_ids < wanted.stop))
    starts = positions[selected]
    row_indices = row_indices[selected]
    lengths = np.full(len(selected), depth)
    return {
        "group": group_ids[selected],
        "doc_id": batch["doc_id"].take(row_indices),
        "start": (batch["start"].to_numpy() - words.starts)[row_indices] + starts,
        "before": words.strings.take(
            pa.array(starts - 1, mask=~is_linked[selected])
        ).fill_null(""),
        "window": words.joined(expand_ranges(starts, lengths), lengths),
        "after": words.strings.take(
            pa.array(starts + depth, mask=~is_linked[selected + 1])
        ).fill_null(""),
    }


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values, "right") > np.searchsorted(
        sorted_keys, values
    )
