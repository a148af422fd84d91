"""Vectorized word tokenization and hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routemart.llm.arrays import (
    from_binary,
    list_sums,
    counts_to_offsets,
    counts_to_parent_indices,
    expand_ranges,
    mix64,
    to_lists,
)

# Multiplier for order-sensitive hash combining; any large odd number works.
_MULTIPLIER = 0x2545F4914F6CDD1D
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


class Words:
    """A flattened array of the words in a batch of texts, split on ASCII whitespace.

    Text ``i`` has ``counts[i]`` words in ``strings`` at offset ``starts[i]``; null texts have none.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        texts = pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
        texts = pc.ascii_lower(texts) if lower_case else texts
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        self.strings = word_lists.flatten()
        self.counts = np.asarray(
            pc.list_value_length(word_lists).fill_null(0), np.int64
        )
        self.starts = counts_to_offsets(self.counts)[:-1]

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.strings)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's parent text."""
        return counts_to_parent_indices(self.counts)

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of n-grams of ``length`` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces into texts of ``counts`` words."""
        space = pa.scalar(" ", pa.large_string())
        return pc.binary_join(to_lists(self.strings.take(positions), counts), space)


def hash_strings(strings: pa.Array, max_bytes: int | None = None) -> np.ndarray:
    """Compute a 64-bit hash of each string, or of its first ``max_bytes``, in 8-byte chunks."""
    data, lengths = from_binary(strings)
    offsets = counts_to_offsets(lengths)
    lengths = lengths.clip(max=max_bytes)
    padded = np.pad(data, (0, 8))
    int64_windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (int64_windows[starts] & _LOW_BYTE_MASKS[remaining.clip(max=8)])
            + remaining * _MULTIPLIER
        )

    hashes = hash_chunks(offsets[:-1], lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    parent_indices = np.repeat(long_indices, n_extra_chunks)
    chunk_offsets = 8 * expand_ranges(np.ones_like(long_indices), n_extra_chunks)
    hashes[long_indices] += list_sums(
        hash_chunks(
            offsets[parent_indices] + chunk_offsets,
            lengths[parent_indices] - chunk_offsets,
        ),
        n_extra_chunks,
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, zero-padded past the end."""
    combined = np.zeros_like(hashes)
    for offset in range(length):
        combined *= _MULTIPLIER
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(combined)
