from pathlib import Path
from types import SimpleNamespace

import pytest

from routemart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_dir,
    scratch_scope,
)
from routemart.sources.store import MAX_FOLDERS, ConcurrentWriteError, Table
from tests.support import to_multiset, day, frame, reopen_store

UNPARTITIONED_TABLE = Table("plain")
WEEKLY_PARTITIONED_TABLE = Table("weekly", "trunc(d, 'week')")


@pytest.fixture
def days(spark):
    return lambda *offsets: frame(
        spark, "d date", [(None if n is None else day(n),) for n in offsets]
    )


def test_failed_transaction_rolls_back_all_tables(store, days):
    with store.transaction() as tx:
        tx.replace(UNPARTITIONED_TABLE, days(1))
    with pytest.raises(InterruptedError), store.transaction() as tx:
        tx.replace(UNPARTITIONED_TABLE, days(2))
        tx.replace(WEEKLY_PARTITIONED_TABLE, days(3))
        tx.notes["progress"] = 1
        assert to_multiset(tx.read("plain")) == to_multiset(days(2))
        raise InterruptedError

    for store_instance in (store, reopen_store(store)):
        assert (store_instance.table_names, store_instance.notes) == (["plain"], {})
        assert to_multiset(store_instance.read("plain")) == to_multiset(days(1))


def test_replace_partitions_overwrites_only_specified_partitions(store, days):
    with store.transaction() as tx:
        tx.replace(WEEKLY_PARTITIONED_TABLE, days(0, 7, 14, None))
    original_df = store.read("weekly")
    original_layout = store.layout("weekly")
    with store.transaction() as tx:
        tx.replace_partitions(
            WEEKLY_PARTITIONED_TABLE,
            days(1, 15),
            WEEKLY_PARTITIONED_TABLE.partitions_of(days(0, 7)),
        )

    assert to_multiset(store.read("weekly")) == to_multiset(days(1, 14, 15, None))
    assert to_multiset(store.read("weekly", [str(day(14))])) == to_multiset(
        days(14, 15)
    )
    assert to_multiset(original_df) == to_multiset(days(0, 7, 14, None))
    replaced_folders = [
        f"{store.root.path}/{original_layout[str(day(n))][0]}" for n in (0, 7)
    ]
    assert store.unused_folders() == replaced_folders
    assert all(Path(folder).exists() for folder in replaced_folders)


def test_empty_tables_keep_their_schema_and_can_be_queried(spark, store, days):
    with store.transaction() as tx:
        tx.replace(UNPARTITIONED_TABLE, days())
        tx.replace(WEEKLY_PARTITIONED_TABLE, days())
    reopen_store(store).create_views()
    assert spark.sql("SELECT d FROM plain UNION ALL SELECT d FROM weekly").count() == 0


def test_concurrent_transactions_conflict_only_on_same_table(store, days):
    with store.transaction() as outer_tx:
        outer_tx.append(UNPARTITIONED_TABLE, days(1))
        with reopen_store(store).transaction() as concurrent_tx:
            concurrent_tx.append(WEEKLY_PARTITIONED_TABLE, days(2))
    assert store.table_names == ["plain", "weekly"]

    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_tx:
        outer_tx.append(UNPARTITIONED_TABLE, days(3))
        with reopen_store(store).transaction() as concurrent_tx:
            concurrent_tx.append(UNPARTITIONED_TABLE, days(4))
    assert to_multiset(reopen_store(store).read("plain")) == to_multiset(days(1, 4))


def test_file_count_matches_table_partitions_not_tasks(store, days):
    with store.transaction() as tx:
        tx.replace(
            WEEKLY_PARTITIONED_TABLE, days(*list(range(21)) * 20).repartition(16)
        )
    assert len(store.read("weekly").inputFiles()) == 3


def test_repeated_appends_compact_folders_and_clean_up_checkpoints(
    spark, store, days, tmp_path, monkeypatch
):
    # Use a separate checkpoint directory, as other applications may write to the session's concurrently.
    checkpoint_dir = tmp_path / "checkpoints"
    monkeypatch.setattr(
        "routemart.sources.scratch._checkpoint_dir", lambda _: str(checkpoint_dir)
    )
    for _ in range(2 * MAX_FOLDERS + 2):
        with scratch_scope(spark), store.transaction() as tx:
            assert (
                tx.append(WEEKLY_PARTITIONED_TABLE, materialize(days(0))).count() == 1
            )
        assert len(store.folders("weekly")) <= MAX_FOLDERS
    assert store.read("weekly").count() == 2 * MAX_FOLDERS + 2
    assert list(checkpoint_dir.iterdir()) == []


def test_table_copy_retains_folders_replaced_in_original(store, days):
    with store.transaction() as tx:
        tx.replace(WEEKLY_PARTITIONED_TABLE, days(0, 7))
        tx.copy(WEEKLY_PARTITIONED_TABLE, "earlier")
        tx.replace_partitions(WEEKLY_PARTITIONED_TABLE, days(8), [str(day(7))])
    assert store.differing_partitions("weekly", "earlier") == {str(day(7))}
    assert (
        to_multiset(store.read("earlier")) == to_multiset(days(0, 7))
        and store.unused_folders() == []
    )


def test_materialize_writes_to_checkpoint_dir(spark, days):
    files = materialize(days(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
