"""Parquet tables with atomic commits.

Every write goes to a new folder, and a small versioned manifest lists the folders that make up
each table. Publishing the next manifest is the only step visible to readers, so a job that fails
before that point leaves the tables unchanged. Files are never overwritten or deleted::

    <root>/_manifests/0000000007.json
    <root>/<table>/<write id>/[part=<value>/]*.parquet

A store supports any number of readers and one writer application, whose jobs may run concurrently.
"""

import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routemart.sources.files import Folder

_MANIFEST_DIR = "_manifests"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOCK = threading.Lock()

# A partition is compacted into one folder once appends spread it over more folders than this.
MAX_FOLDERS = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to a table or note that this transaction also modified."""


@dataclass(frozen=True)
class Table:
    """A stored table's name and, optionally, the SQL date expression it is partitioned by.

    Rows are rebalanced by partition before writing, so the file count depends on the data rather
    than the number of tasks. Set ``laid_out`` to skip this for input that is already partitioned.
    """

    name: str
    partition_by: str | None = None
    laid_out: bool = False

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partition values in ``rows``. These are dates, so few enough to collect."""
        dates = rows.selectExpr(self.partition_by).distinct().collect()
        return {str(row[0] or _NULL_PARTITION) for row in dates}


class Snapshot:
    """A point-in-time view of a store's tables and job progress metadata (``notes``)."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def notes(self) -> dict:
        return self._manifest["notes"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def layout(self, name: str) -> dict[str, list[str]]:
        """Map each partition of a table to its folders, relative to the store root."""
        return self._manifest["tables"][name]["partitions"] if name in self else {}

    def stamp(self, name: str) -> str | None:
        """Return the fingerprint of the table's inputs, if its last write recorded one."""
        return self._manifest["tables"].get(name, {}).get("stamp")

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the folders of a table or of the given partitions, relative to the store root."""
        return [
            folder
            for partition, folders in self.layout(name).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def differing_partitions(self, name: str, other_name: str) -> set[str]:
        """Return the partitions whose folders differ between a table and its copy."""
        left = self.layout(name)
        right = self.layout(other_name)
        return {
            partition
            for partition in left | right
            if left.get(partition) != right.get(partition)
        }

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        schema = StructType.fromJson(self._manifest["tables"][name]["schema"])
        return self._read_folders(schema, self.folders(name, partitions))

    def _read_folders(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """Changes to any number of tables and notes, committed atomically."""

    def replace(self, table: Table, rows: DataFrame, stamp: str | None = None) -> None:
        """Replace the entire contents of ``table`` with ``rows``."""
        self.replace_partitions(table, rows, self.layout(table.name))
        self._manifest["tables"][table.name]["stamp"] = stamp

    def copy(self, table: Table, name: str) -> None:
        """Create a shallow clone of ``table`` under ``name``, sharing its current data files."""
        self._manifest["tables"][name] = deepcopy(self._manifest["tables"][table.name])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to ``table`` and return them, read back from storage."""
        return self.replace_partitions(table, rows, ())

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Drop ``partitions`` from ``table``, append ``rows`` and return the written rows."""
        layout = {
            partition: list(folders)
            for partition, folders in self.layout(table.name).items()
            if partition not in partitions
        }
        new_folders = self._write(table, rows)
        for partition, folder in new_folders.items():
            layout.setdefault(partition, []).append(folder)
        self._manifest["tables"][table.name] = {
            "schema": rows.schema.jsonValue(),
            "partitions": layout,
        }
        if to_compact := [
            name for name, folders in layout.items() if len(folders) > MAX_FOLDERS
        ]:
            self.replace_partitions(
                table, self.read(table.name, to_compact), to_compact
            )
        return self._read_folders(rows.schema, new_folders.values())

    def _write(self, table: Table, rows: DataFrame) -> dict[str, str]:
        folder = f"{table.name}/{uuid4().hex}"
        path = f"{self.root.path}/{folder}"
        if table.partition_by is None:
            rows.write.parquet(path)
            return {_UNPARTITIONED: folder}
        rows = rows.withColumn(_PARTITION_COLUMN, F.expr(table.partition_by))
        rows = rows if table.laid_out else rows.hint("rebalance", _PARTITION_COLUMN)
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in self.root.names(f"{folder}/{_PARTITION_COLUMN}=*")
        }


class TableStore(Snapshot):
    """The tables under ``root``, as of when the store was opened or last ran a transaction."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, Folder(spark, root), {"tables": {}, "notes": {}})
        self._version = 0
        self._catch_up()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception."""
        with _COMMIT_LOCK:
            self._catch_up()
            base = self._manifest
        staged = deepcopy(base)
        yield Transaction(self.spark, self.root, staged)
        if staged == base:
            return
        with _COMMIT_LOCK:
            self._catch_up()
            manifest = {
                section: _rebase_edits(
                    base[section], staged[section], self._manifest[section]
                )
                for section in staged
            }
            draft_path = f"{_MANIFEST_DIR}/{uuid4().hex}.draft"
            self.root.write_text(draft_path, json.dumps(manifest))
            self.root.rename(draft_path, _manifest_name(self._version + 1))
            self._version, self._manifest = self._version + 1, manifest

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or uncommitted writes, for a retention job to expire."""
        referenced = {
            folder for name in self.table_names for folder in self.folders(name)
        }
        unused = []
        for name in self.table_names:
            for write_id in self.root.names(f"{name}/*"):
                write_dir = f"{name}/{write_id}"
                part_dirs = {
                    f"{write_dir}/{part}"
                    for part in self.root.names(f"{write_dir}/{_PARTITION_COLUMN}=*")
                }
                unused += sorted(
                    (part_dirs if part_dirs & referenced else {write_dir}) - referenced
                )
        return [f"{self.root.path}/{folder}" for folder in unused]

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.table_names:
            self.read(name).createOrReplaceTempView(name)

    def _catch_up(self) -> None:
        if self._version and not self.root.has(_manifest_name(self._version + 1)):
            return
        latest_file = self.root.last_name(f"{_MANIFEST_DIR}/*.json")
        version = int(latest_file.removesuffix(".json")) if latest_file else 0
        if version > self._version:
            self._manifest = json.loads(self.root.read_text(_manifest_name(version)))
            self._version = version


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _rebase_edits(base: dict, staged: dict, current: dict) -> dict:
    """Apply a transaction's changed entries to the latest committed state, raising on conflict."""
    changed = {key: value for key, value in staged.items() if base.get(key) != value}
    for key, value in changed.items():
        # A full rebuild from source does not depend on the previous version, so it cannot conflict.
        is_rebuilt = isinstance(value, dict) and value.get("stamp")
        if current.get(key) != base.get(key) and not is_rebuilt:
            raise ConcurrentWriteError(key)
    return current | changed
