"""Incremental SCD Type 2 updates of the product dimension from product master exports."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import VALIDITY
from routemart.incremental.arrivals import catch_up
from routemart.models.products import PRODUCTS, to_product_dimension, product_snapshots
from routemart.operators.fiscal import previous_month_end
from routemart.operators.frames import union
from routemart.plans import Warehouse
from routemart.sources.catalog import CODE_LISTS, SKU_MASTER
from routemart.sources.store import Table, Transaction

log = logging.getLogger(__name__)

DIMENSION = Table("live_dim_product")
# The dimension's versions with their actual last-seen dates and an is_latest flag per product.
HISTORY = Table("live_product_history")


class LateExportError(ValueError):
    """Raised when new or changed rows are dated on or before the latest merged export."""


def extend_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Extend the version history with newer snapshots.

    Only a product's latest versions can be extended. Their start and end dates summarize the
    exports they were built from, so those exports need not be reread.
    """
    bounds = history.filter("is_latest").withColumn(
        "export_date", F.explode(F.array(*VALIDITY))
    )
    updated_versions = PRODUCTS.collapse(union(bounds, snapshots), "export_date")
    return history.filter("NOT is_latest").unionByName(updated_versions)


def merge_product_exports(
    tx: Transaction, exports: DataFrame, code_lists: DataFrame, run_date: date
) -> None:
    """Merge complete exports in date order and publish the dimension as of ``run_date``.

    Reprocessing an already merged export is a no-op. Any other rows dated on or before the latest
    merged export raise ``LateExportError``.
    """
    merged_hashes = tx.notes.get(HISTORY.name, {})
    batch_hashes = _hash_exports_by_date(exports)
    watermark = max(merged_hashes, default="")
    if late_dates := [
        day
        for day in batch_hashes
        if day <= watermark and merged_hashes.get(day) != batch_hashes[day]
    ]:
        raise LateExportError(
            f"product rows of {min(late_dates)} arrived after the export of {watermark}"
        )
    if merged_hashes:
        snapshots = product_snapshots(
            exports.filter(F.col("__export_date") > watermark), code_lists
        )
        history = extend_history(tx.read(HISTORY.name), snapshots)
    else:
        history = PRODUCTS.collapse(
            product_snapshots(exports, code_lists), "export_date"
        )
    tx.replace(HISTORY, history)
    tx.replace(DIMENSION, to_product_dimension(tx.read(HISTORY.name), run_date))
    tx.notes[HISTORY.name] = merged_hashes | batch_hashes


def _hash_exports_by_date(exports: DataFrame) -> dict[str, int]:
    """Return a hash of the distinct rows for each export date."""
    row_hashes = exports.selectExpr(
        "string(__export_date) AS day", "xxhash64(to_json(struct(*))) AS row"
    )
    return dict(row_hashes.distinct().groupBy("day").agg(F.bit_xor("row")).collect())


def dim_product_merge(
    spark: SparkSession, source_dir: str, cutoff: date | None = None, **options
) -> DataFrame:
    """Merge new exports into the product dimension, extending, closing and opening versions.

    If the dimension does not exist, it is initialized from the exports through ``cutoff`` (default:
    the previous fiscal month end), as of the following day. Late-arriving rows cannot be merged
    into existing versions, so they trigger a full rebuild of the history from all exports.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    code_lists = warehouse.frame(CODE_LISTS)
    cutoff = cutoff or previous_month_end(warehouse.run_date)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        as_of = warehouse.run_date if HISTORY.name in tx else cutoff + timedelta(days=1)
        try:
            merge_product_exports(tx, batch, code_lists, as_of)
        except LateExportError as exc:
            log.warning("%s; rebuilding the product history", exc)
            tx.notes[HISTORY.name] = {}
            merge_product_exports(tx, warehouse.frame(SKU_MASTER), code_lists, as_of)

    catch_up(warehouse, DIMENSION, [SKU_MASTER], cutoff, process_batch)
    return warehouse.store.read(DIMENSION.name)
