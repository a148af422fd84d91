"""Shared classifier training utilities: sparse features, bounded sampling and an optimizer."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.llm.arrays import (
    from_lists,
    hash_threshold,
    counts_to_offsets,
    expand_ranges,
    to_lists,
)
from routemart.llm.tasks import Columns, stored

FEATURE_SCHEMA = "doc_id long, columns array<int>, values array<float>"


@dataclass(frozen=True)
class SampleBound:
    """Limits on the number of rows and total feature values in a training sample."""

    rows: int = 20_000
    values: int = 8_000_000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix whose row ``i`` has the next ``counts[i]`` ``columns`` and ``values``."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(
        cls, rows: np.ndarray, hashes: np.ndarray, num_rows: int, bits: int
    ) -> Self:
        """Count the occurrences of each of 2^``bits`` hash buckets per row."""
        mask = (1 << bits) - 1
        flat_indices, freqs = np.unique(
            (rows << bits) | (hashes & mask), return_counts=True
        )
        return cls(
            np.bincount(flat_indices >> bits, minlength=num_rows),
            flat_indices & mask,
            freqs,
        )

    @classmethod
    def side_by_side(cls, *matrices: Self) -> Self:
        """Concatenate each row's entries across ``matrices``, which must have equal row counts."""
        counts = sum(matrix.counts for matrix in matrices)
        columns = np.empty(counts.sum(), np.int32)
        values = np.empty(counts.sum(), np.float32)
        write_offsets = counts_to_offsets(counts)[:-1]
        for matrix in matrices:
            indices = expand_ranges(write_offsets, matrix.counts)
            columns[indices], values[indices] = matrix.columns, matrix.values
            write_offsets = write_offsets + matrix.counts
        return cls(counts, columns, values)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Self:
        columns, counts = from_lists(table["columns"])
        return cls(counts, columns, from_lists(table["values"])[0])

    def to_arrow(self, doc_ids: pa.Array) -> Columns:
        return {
            "doc_id": doc_ids,
            "columns": to_lists(self.columns.astype(np.int32), self.counts),
            "values": to_lists(self.values.astype(np.float32), self.counts),
        }

    def take(self, rows: np.ndarray) -> Self:
        indices = expand_ranges(counts_to_offsets(self.counts)[rows], self.counts[rows])
        return type(self)(
            self.counts[rows], self.columns[indices], self.values[indices]
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.counts, axis=0)


def sample_rows(docs: DataFrame, ids: DataFrame, rows: int, seed: int) -> DataFrame:
    """Sample up to ``rows`` of the documents in ``ids`` using a seeded hash of ``doc_id``."""
    candidates = stored(
        docs.select("doc_id").join(ids.select("doc_id"), "doc_id", "left_semi")
    )
    # The lowest hashes fall well within this fraction of the range, so the rest need no sorting.
    fraction = min(Fraction(2 * rows + 100, candidates.count() + 1), 1)
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_ids = (
        candidates.filter(id_hash <= hash_threshold(fraction))
        .orderBy(id_hash, "doc_id")
        .limit(rows)
    )
    return docs.join(F.broadcast(stored(sampled_ids)), "doc_id", "left_semi")


def collect_features(features: DataFrame, values: int, seed: int) -> pa.Table:
    """Collect the lowest-hash rows totalling at most ``values`` entries, sorted by ``doc_id``."""
    features = stored(features)
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    sizes = (
        features.select(id_hash.alias("draw"), F.size("columns"))
        .toArrow()
        .sort_by("draw")
    )
    excess_hashes = sizes["draw"].to_numpy()[np.cumsum(sizes[1].to_numpy()) > values]
    sampled_df = (
        features.filter(id_hash < int(excess_hashes[0]))
        if len(excess_hashes)
        else features
    )
    return sampled_df.toArrow().sort_by("doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class Adam:
    """Adam optimizer that updates ``parameters`` in place (Kingma and Ba, 2015)."""

    def __init__(
        self, parameters: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.epsilon = epsilon
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + self.epsilon
        self.parameters -= self.rate / (1 - 0.9**self._steps) * self._mean / denominator
