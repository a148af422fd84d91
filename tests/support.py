"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routemart.definitions import resolve_dependencies, load_statements
from routemart.session import create_session
from routemart.sources.catalog import Source
from routemart.sources.files import Folder
from routemart.sources.store import TableStore


def get_local_session() -> SparkSession:
    session = create_session("local[*]", {"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday 2021-01-04, the start of fiscal 2021."""
    return date(2021, 1, 4) + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_source(
    source_dir: Path, source: Source, rows: Iterable[tuple | Mapping]
) -> None:
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(source.schema, rows), source.path(str(source_dir)))


def append_source(
    source_dir: Path, source: Source, rows: Iterable[tuple | Mapping]
) -> None:
    """Append a Parquet file to a source table stored as a directory."""
    table_dir = Path(source.path(str(source_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(source.schema, rows),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_sales_row(
    order: str, exported: int, ordered: int | None = 0, **overrides
) -> dict:
    """Build a synthetic ``sales_data`` row.

    ``exported``, ``ordered`` and the optional ``settled`` keyword are offsets passed to ``day``.
    """
    settled = overrides.pop("settled", None)
    return {
        "order_code": order,
        "customer_code": "001",
        "vendor_code": "V1",
        "sku_code": "P1",
        "quantity_sold": 1,
        "net_revenue": Decimal(1),
        "isgift": "0",
        "order_date": None if ordered is None else f"{day(ordered):%d-%m-%Y}",
        "settlement_date": None if settled is None else f"{day(settled):%d-%m-%Y}",
        "__export_date": day(exported),
    } | overrides


def reopen_store(store: TableStore) -> TableStore:
    """Open a new store instance at the same path to simulate an application restart."""
    return TableStore(store.spark, store.root.path)


@contextmanager
def fail_before_commit(surfacing_as: type[Exception] = InterruptedError):
    """Inject a failure after all files are written but before they are committed.

    Assert that the enclosed block raises ``surfacing_as``.
    """
    with mock.patch.object(Folder, "rename", side_effect=InterruptedError):
        with pytest.raises(surfacing_as):
            yield


class DuckDBReference:
    """Evaluate the reference SQL definitions in DuckDB over a directory of raw tables."""

    def __init__(self, source_dir: str):
        self.db = duckdb.connect()
        self._stored: set[str] = set()
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            self.db.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")

    def rows(self, sql: str) -> list[tuple]:
        """Materialize the definitions that ``sql`` depends on, then run it and return the rows."""
        for name in resolve_dependencies(sql):
            if name not in self._stored:
                self.db.execute(f"CREATE TABLE {name} AS {load_statements()[name]}")
                self._stored.add(name)
        return self.db.execute(sql).fetchall()

    def register(self, result: DataFrame | pa.Table) -> None:
        """Register a Spark result in DuckDB as the table ``actual``."""
        self.db.register(
            "actual", result.toArrow() if isinstance(result, DataFrame) else result
        )

    def assert_matches(self, result: DataFrame | pa.Table, sql: str) -> None:
        """Assert that ``result`` matches the columns, types and multiset of rows from ``sql``."""
        self.rows(f"CREATE OR REPLACE TABLE wanted AS {sql}")
        self.register(result)
        expected_schema = [column[:2] for column in self.rows("DESCRIBE wanted")]
        actual_schema = [column[:2] for column in self.rows("DESCRIBE actual")]
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        projection = ", ".join(
            f'round("{name}", 8)' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in expected_schema
        )
        missing, unexpected = (
            self.rows(
                f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right}"
            )
            for left, right in (("wanted", "actual"), ("actual", "wanted"))
        )
        assert not missing and not unexpected, (
            f"{len(missing)} rows missing, such as {missing[:3]}; "
            f"{len(unexpected)} rows too many, such as {unexpected[:3]}"
        )
