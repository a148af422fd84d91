"""Source providers that read raw tables from a Parquet directory or by name from a catalog."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.sources.catalog import SchemaMismatchError, Source
from routemart.sources.files import Folder


class SourceProvider(Protocol):
    def read(self, source: Source) -> DataFrame:
        """Validate a source's schema and read its declared columns."""

    def fingerprints(self, sources: Iterable[Source]) -> dict[str, str]:
        """Map each source name to a fingerprint that changes whenever its data may have changed."""


@dataclass(frozen=True)
class FolderSourceProvider:
    """Reads from a directory with one Parquet file or subdirectory per source."""

    spark: SparkSession
    source_dir: str

    def read(self, source: Source) -> DataFrame:
        return source.read(self.spark, self.source_dir)

    def size(self, source: Source) -> int:
        """Return the total size of a source's files in bytes, or 0 if it has none."""
        return Folder(self.spark, self.source_dir).size(f"{source.name}.parquet")

    def files(self, source: Source) -> DataFrame:
        """List each source file's ``file_path``, size and modification time without opening it."""
        path = source.path(self.source_dir)
        listing = self.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return listing.selectExpr(
            "string(_metadata.file_path) AS file_path",
            "length",
            "unix_millis(modificationTime) AS modified",
        )

    def fingerprints(self, sources: Iterable[Source]) -> dict[str, str]:
        listings = [
            self.files(source).selectExpr(
                f"'{source.name}' AS source", "xxhash64(*) AS digest"
            )
            for source in sources
        ]
        digests = reduce(DataFrame.union, listings).groupBy("source")
        return dict(digests.agg(F.hex(F.bit_xor("digest"))).collect())


@dataclass(frozen=True)
class CatalogSourceProvider:
    """Reads catalog tables or views of any format; ``schemas`` maps each name to its database."""

    spark: SparkSession
    schemas: Mapping[str, str]

    def read(self, source: Source) -> DataFrame:
        table_name = f"{self.schemas[source.name]}.{source.name}"
        if not self.spark.catalog.tableExists(table_name):
            raise SchemaMismatchError(f"{table_name}: no such table")
        self.spark.catalog.refreshTable(table_name)
        table = self.spark.table(table_name)
        source.check(table.schema)
        return table.select(*source.fields.names)

    def fingerprints(self, sources: Iterable[Source]) -> dict[str, str]:
        """Return random fingerprints, since the catalog doesn't report whether a table changed."""
        return {source.name: uuid4().hex for source in sources}
