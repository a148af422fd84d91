"""Build a change feed of new and updated products from the stream of daily full exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routemart.operators.day_sets import block_start_sql, pack_days, unpack_days
from routemart.operators.frames import union
from routemart.operators.latest import get_latest_per_key
from routemart.sources.scratch import materialize
from routemart.sources.store import Table, TableStore, Transaction
from routemart.streaming.sink import apply_batches

BLOCK_DAYS = 14
CHANGE_FEED = Table("product_changes", block_start_sql("export_date", BLOCK_DAYS))
# Every exported product state with a day bitmask per block, enough to rebuild any part of the feed.
EXPORTED_STATES = Table("product_export_states", "_block")

TRACKED_COLUMNS = (
    "sku_description",
    "sku_group",
    "sku_category",
    "units_of_measure",
    "pack_size",
    "conversion",
)
_FEED_COLUMNS = ("version_no", "export_date", *TRACKED_COLUMNS)


def product_changes(
    exports: DataFrame, last_changes: DataFrame | None = None
) -> DataFrame:
    """Return a change record whenever a product first appears or differs from its previous export.

    ``last_changes`` holds each product's latest change record before these exports, if any.
    """
    valid_exports = exports.filter("sku_code IS NOT NULL").withColumnRenamed(
        "__export_date", "export_date"
    )
    states = get_latest_per_key(
        valid_exports, ["sku_code", "export_date"], TRACKED_COLUMNS
    )
    states = states.withColumn("version_no", F.lit(None).cast("int"))
    if last_changes is not None:
        states = union(states, last_changes)
    sku_window = Window.partitionBy("sku_code").orderBy("export_date")
    state = F.struct(*TRACKED_COLUMNS)
    version_offset = F.coalesce(F.first("version_no").over(sku_window), F.lit(1)) - 1
    return (
        states.withColumn("unchanged", state.eqNullSafe(F.lag(state).over(sku_window)))
        .filter("NOT unchanged")
        .withColumn("number", version_offset + F.row_number().over(sku_window))
        .filter("version_no IS NULL")
        .selectExpr(
            "sku_code",
            "export_date",
            "if(number = 1, 'new', 'changed') AS change_type",
            "number AS version_no",
            *TRACKED_COLUMNS,
        )
    )


def publish_product_changes(
    exports: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Update the change feed as exports arrive. A product missing from an export is not a change.

    An export may be split across batches, duplicated or late, so the feed is recomputed from the
    earliest date block that a batch affects, which is usually the current one.
    """
    return apply_batches(exports, store, CHANGE_FEED.name, _update_change_feed, every)


def _update_change_feed(tx: Transaction, batch: DataFrame) -> None:
    state_cols = ["sku_code", *TRACKED_COLUMNS]
    states = pack_days(
        batch.filter("sku_code IS NOT NULL"), state_cols, "__export_date", BLOCK_DAYS
    )
    states = materialize(states)
    affected_blocks = EXPORTED_STATES.partitions_of(states)
    if EXPORTED_STATES.name in tx:
        states = union(states, tx.read(EXPORTED_STATES.name, affected_blocks))
        states = states.groupBy(*state_cols, "_block").agg(
            F.bit_or("_days").alias("_days")
        )
    tx.replace_partitions(EXPORTED_STATES, states, affected_blocks)

    blocks = set(tx.layout(EXPORTED_STATES.name))
    stale_blocks = {
        block for block in blocks if affected_blocks and block >= min(affected_blocks)
    }
    packed_states = tx.read(EXPORTED_STATES.name, stale_blocks)
    exports = unpack_days(packed_states, F.col("_days"), "__export_date", BLOCK_DAYS)
    last_changes = None
    if CHANGE_FEED.name in tx:
        last_changes = get_latest_per_key(
            tx.read(CHANGE_FEED.name, blocks - stale_blocks),
            ["sku_code"],
            _FEED_COLUMNS,
        )
    tx.replace_partitions(
        CHANGE_FEED, product_changes(exports, last_changes), stale_blocks
    )
