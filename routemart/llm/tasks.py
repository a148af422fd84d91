"""Helpers for running NumPy code in Spark tasks and materializing the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routemart.session import prepare_session
from routemart.sources.scratch import materialize
from routemart.workers import ship_package

Columns = Mapping[str, np.ndarray | pa.Array]

# Bytes of text that a task tokenizes at a time. A longer text gets its own batch and is not split.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the shuffle files used to compute them.

    Each shuffle of a corpus is as large as the corpus itself. Spark would otherwise retain the
    files until the next garbage collection, although the materialized table no longer needs them.
    """
    conf = prepare_session(rows.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    growth: int = 1,
) -> DataFrame:
    """Apply ``batch_fn``, which returns named arrays, to non-empty batches of ``BATCH_BYTES``.

    ``growth`` is the function's relative memory usage; the batch size is divided by this factor.
    """
    ship_package(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    max_bytes = BATCH_BYTES // max(growth, 1)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.RecordBatch.from_pydict(dict(batch_fn(batch)), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def score_column(
    spark: SparkSession,
    score_fn: Callable[[pa.RecordBatch], np.ndarray],
    **inputs: Column
) -> Column:
    """Return a column of per-row scores computed by ``score_fn`` over batches of ``inputs``.

    A column expression can filter rows directly, avoiding a join and its shuffle.
    """
    ship_package(spark)
    column_names = list(inputs)

    def score(*columns: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch(list(columns), column_names)], BATCH_BYTES
        )
        return pa.array(np.concatenate([np.empty(0), *map(score_fn, batches)]))

    return F.arrow_udf(score, "double")(*inputs.values())


def dense_counts(
    rows: DataFrame,
    index_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices from ``index_fn`` across ``rows`` into a dense array of ``shape``."""

    def count_indices(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(("cell", "times"), np.unique(index_fn(batch), return_counts=True))
        )

    totals = (
        map_batches(rows, count_indices, "cell int, times long")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of up to ``max_bytes``; an oversized row gets its own batch."""
    for batch in batches:
        sizes = sum(_row_bytes(column) for column in batch.columns)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(ends, ends[start] - sizes[start] + max_bytes)
            )
            yield batch.slice(start, stop - start)
            start = stop


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
