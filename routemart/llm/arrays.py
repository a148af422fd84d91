"""NumPy helpers for ragged arrays, stored as a flat array of values plus list lengths."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uniform signed values with the bijective SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_threshold(fraction: Fraction) -> int:
    """Return the inclusive upper bound that selects ``fraction`` of all signed 64-bit hashes."""
    return int(fraction * (2**64 - 1)) - 2**63


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def split_lists(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into one view per list."""
    return [
        values[start:stop]
        for start, stop in pairwise(counts_to_offsets(counts).tolist())
    ]


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all ``keys`` are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def list_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis; empty lists sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, counts_to_offsets(counts)[:-1][non_empty])
    return sums


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of Arrow lists, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(counts, np.int64)


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each list into an Arrow byte string. Values must be below 256."""
    buffers = map(pa.py_buffer, (counts_to_offsets(counts), values.astype(np.uint8)))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, *buffers])


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and lengths of Arrow strings, treating nulls as empty."""
    strings = strings.cast(pa.large_binary())
    strings = strings.fill_null(b"") if strings.null_count else strings
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )
