"""Transactional ``foreachBatch`` sink that applies micro-batches to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routemart.session import prepare_session
from routemart.sources.scratch import scratch_scope
from routemart.sources.store import TableStore, Transaction


def apply_batches(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch of ``stream`` in one transaction.

    ``every`` is the trigger interval, such as '10 minutes'; without it the query processes all
    available input and stops. Checkpoints are stored alongside the tables. On restart, Spark may
    replay a batch that was committed just before shutdown, so ``process_batch`` must be idempotent.
    """
    prepare_session(stream.sparkSession)

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as tx:
            process_batch(tx, batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.root.path}/_checkpoints/{checkpoint_name}"
    ).start()
