"""Nearest neighbour search by inner product, using randomly rotated one-bit codes.

Each vector is centred on the dataset centroid, randomly rotated and quantized to its sign bits. Two
scalars turn the product of those bits with a query into an unbiased estimate of the inner product
and a bound on its error (Gao and Long, "RaBitQ", 2024). Only the vectors whose upper bound reaches
the best exact scores so far are rescored exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.llm.arrays import from_lists
from routemart.llm.corpus import deduplicate_by_key
from routemart.llm.tasks import Columns, map_batches, stored

# Vector components per block. Each task compares one query block with one index block.
BLOCK_COMPONENTS = 1 << 19

_QUERY_BATCH_SIZE = 64
_INITIAL_CANDIDATE_FACTOR = 3
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors using the centroid and rotation shared by all codes in an index."""

    centre: np.ndarray
    bits: int
    seed: int

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ _make_random_rotation(len(self.centre), self.bits, self.seed)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the centroid's dimension."""
        values, lengths = from_lists(vectors)
        matrix = np.zeros((len(lengths), max(len(self.centre), lengths.max())))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return matrix[:, : len(self.centre)]

    def encode(self, batch: pa.RecordBatch) -> Columns:
        rotated = self.rotate(self.matrix(batch["embedding"]) - self.centre)
        norms = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each vector and its code; a vector at the centroid has no error.
        projections = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        cosine = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        ).clip(max=1)
        return {
            "vec_id": batch["vec_id"],
            "code": pa.array(list(map(bytes, np.packbits(rotated > 0, axis=1)))),
            "scale": norms / (cosine * math.sqrt(self.bits)),
            "error": norms * np.sqrt((1 - cosine**2) / (self.bits - 1)) / cosine,
            "embedding": batch["embedding"],
        }


class OneBitIndex:
    """An index of one-bit ``codes`` for the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null, empty or zero, or contain a null or non-finite component, are excluded as
    both candidates and queries, as are rows with a null id. Duplicate ids keep their greatest
    vector. Shorter vectors are zero-padded. Other columns are ignored. A code has one bit per
    dimension and at least ``min_bits``.
    """

    def __init__(self, vectors: DataFrame, min_bits: int = 256, seed: int = 0):
        vectors = _filter_valid_vectors(vectors)
        by_dimension = vectors.select(F.posexplode("embedding")).groupBy("pos")
        totals = sorted(by_dimension.agg(F.sum("col"), F.count("*")).collect()) or [
            (0, 0.0, 0)
        ]
        self.size = totals[0][2]
        centroid = np.array([total for _, total, _ in totals]) / max(self.size, 1)
        self.quantizer = Quantizer(
            centroid, 8 * math.ceil(max(min_bits, len(centroid)) / 8), seed
        )
        schema = "vec_id long, code binary, scale double, error double, embedding array<double>"
        self.codes = stored(map_batches(vectors, self.quantizer.encode, schema))

    def search(self, queries: DataFrame, k: int, confidence: float = 3.0) -> DataFrame:
        """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Self-matches are excluded. The score is the exact inner product in double precision, and
        ties are broken by the smaller id. Error bounds are ``confidence`` standard deviations wide;
        a true neighbour is missed only if it is underestimated by more than that. With fewer than
        ``k`` candidates all are returned, so an empty index or query set gives no rows.
        """
        queries = stored(_filter_valid_vectors(queries))
        block_rows = math.ceil(BLOCK_COMPONENTS / len(self.quantizer.centre))
        query_blocks, code_blocks = (
            1 + n // block_rows for n in (queries.count(), self.size)
        )
        queries = queries.select(
            "*", _own(query_blocks, "row"), _explode_block_ids(code_blocks, "column")
        )
        codes = self.codes.select(
            "*", _explode_block_ids(query_blocks, "row"), _own(code_blocks, "column")
        )
        candidates = (
            queries.groupBy("row", "column")
            .cogroup(codes.groupBy("row", "column"))
            .applyInArrow(
                _make_tile_search(self.quantizer, k, confidence),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


class CodeBlock:
    """One block of the index, unpacked in memory."""

    def __init__(self, quantizer: Quantizer, codes: pa.Table):
        self.quantizer = quantizer
        self.ids = codes["vec_id"].to_numpy()
        self.scale = codes["scale"].to_numpy()
        self.error = codes["error"].to_numpy()
        self.vectors = quantizer.matrix(codes["embedding"])
        packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8)
        self.signs = (
            np.unpackbits(packed).reshape(len(self.ids), -1).astype(np.float32) * 2 - 1
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner products estimated from the codes, and their standard errors."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        directions = self.quantizer.rotate(queries / np.where(norms > 0, norms, 1))
        offsets = (directions.astype(np.float32) @ self.signs.T) * self.scale * norms
        return offsets + (queries @ self.quantizer.centre)[:, None], self.error * norms

    def nearest(
        self, batch: pa.RecordBatch, k: int, confidence: float
    ) -> pa.RecordBatch:
        """Return the top ``k`` vectors in this block for each query in ``batch``."""
        query_ids = batch["vec_id"].to_numpy()
        queries = self.quantizer.matrix(batch["embedding"])
        results = []
        for query_id, query, estimates, errors in zip(
            query_ids, queries, *self.estimate(queries)
        ):
            candidates = np.flatnonzero(self.ids != query_id)
            if len(candidates) > (n_initial := _INITIAL_CANDIDATE_FACTOR * k):
                # Rescore the top estimates to get the cutoff that other upper bounds must reach.
                shortlist = candidates[
                    np.argpartition(estimates[candidates], -n_initial)[-n_initial:]
                ]
                cutoff = np.partition(self._scores(shortlist, query), -k)[-k]
                should_rescore = estimates + confidence * errors >= cutoff
                should_rescore[shortlist] = True
                candidates = candidates[should_rescore[candidates]]
            ids = self.ids[candidates]
            scores = self._scores(candidates, query)
            top_k = np.lexsort((ids, -scores))[:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
        return (self.vectors[rows] * query).sum(axis=1)


def _make_tile_search(
    quantizer: Quantizer, k: int, confidence: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(queries: pa.Table, codes: pa.Table) -> pa.Table:
        if not queries.num_rows or not codes.num_rows:
            return _RESULT_SCHEMA.empty_table()
        block = CodeBlock(quantizer, codes)
        batches = queries.to_batches(_QUERY_BATCH_SIZE)
        return pa.Table.from_batches(
            [block.nearest(batch, k, confidence) for batch in batches]
        )

    return search_tile


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so a finite maximum magnitude means all values are finite.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.forall("embedding", F.isnotnull)
    valid_vectors = vectors.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    return deduplicate_by_key(valid_vectors, "vec_id", ["embedding"])


def _own(n_blocks: int, name: str) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_blocks)).alias(name)


def _explode_block_ids(n_blocks: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias(name)


@lru_cache(maxsize=1)
def _make_random_rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows, which preserves norms and inner products."""
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimensions))
    )
    return basis.T
