"""Load daily sales export files into a typed staging table and a quarantine table.

Deliveries are CSV files with a header, in one folder per export::

    <delivery_dir>/export_date=2021-03-31/*.csv

Each record is a single line, so large files are splittable across tasks; line breaks and percent
signs within a field are percent-encoded. Files with raw line breaks in quoted fields can be read
with ``multi_line``, which uses one task per file.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.dates import parse_day_first_date
from routemart.functions.measures import total_money, total_units
from routemart.operators.frames import union
from routemart.sources.catalog import SALES_DATA
from routemart.sources.files import Folder
from routemart.sources.scratch import materialize
from routemart.sources.store import Snapshot, Table, TableStore

STAGING = Table("staging_sales", "export_date")
QUARANTINE = Table("quarantine_sales", "export_date")

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
_FOLDER_PREFIX = "export_date="
_DATE_COLUMNS = ("order_date", "settlement_date", "invoice_date")
_AMOUNT_TYPES = {"quantity_sold": "bigint", "net_revenue": "decimal(18,2)"}


def escape_field(text: Column) -> Column:
    """Percent-encode the line breaks and percent signs in a field."""
    for character, encoded in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(encoded))
    return text


def _unescape_field(text: Column) -> Column:
    for character, encoded in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(encoded), F.lit(character))
    return text


def read_deliveries(
    spark: SparkSession,
    delivery_dir: str,
    export_dates: Collection[str],
    multi_line: bool = False,
) -> DataFrame:
    """Read the exports for ``export_dates``, with fields as strings and empty fields as null.

    ``malformed_line`` holds the raw text of any record with too many or too few fields.
    """
    columns = SALES_DATA.fields.names
    fields = [name for name in columns if name != "__export_date"] + ["malformed_line"]
    schema = ", ".join([*(f"{name} string" for name in fields), "export_date date"])
    folders = [f"{delivery_dir}/{_FOLDER_PREFIX}{day}" for day in export_dates]
    reader = spark.read.schema(schema).options(**CSV_DIALECT, enforceSchema=False)
    reader = reader.options(
        basePath=delivery_dir, columnNameOfCorruptRecord="malformed_line"
    )
    if multi_line:
        return reader.csv(folders, multiLine=True)
    return reader.csv(folders).withColumns(
        {name: _unescape_field(F.col(name)) for name in fields[:-1]}
    )


def with_validation_outcome(df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each row's first validation failure, or 'accepted'."""
    bad_order_date, *unparsed_dates = (
        parse_day_first_date(name).isNull() for name in _DATE_COLUMNS
    )
    bad_other_dates = [
        F.isnotnull(name) & unparsed
        for name, unparsed in zip(_DATE_COLUMNS[1:], unparsed_dates)
    ]
    missing_amounts = [
        F.col(name).try_cast(dtype).isNull() for name, dtype in _AMOUNT_TYPES.items()
    ]
    return df.withColumn(
        "outcome",
        F.when(F.isnotnull("malformed_line"), "malformed")
        .when(
            F.isnull(F.concat("customer_code", "vendor_code", "sku_code")),
            "missing_key",
        )
        .when(bad_order_date, "bad_order_date")
        .when(F.greatest(*bad_other_dates), "bad_other_date")
        .when(F.greatest(*missing_amounts), "missing_amount")
        .otherwise("accepted"),
    )


def load_deliveries(
    store: TableStore,
    delivery_dir: str,
    export_dates: Collection[date] | None = None,
    multi_line: bool = False,
) -> None:
    """Load the exports for ``export_dates`` (default: all), overwriting their partitions."""
    folders = Folder(store.spark, delivery_dir).names(f"{_FOLDER_PREFIX}*")
    partitions = [name.removeprefix(_FOLDER_PREFIX) for name in folders]
    if export_dates is not None:
        partitions = [str(day) for day in export_dates]
    validated = materialize(
        with_validation_outcome(
            read_deliveries(store.spark, delivery_dir, partitions, multi_line)
        )
    )
    accepted = _cast_amounts(
        validated.filter("outcome = 'accepted'").drop("outcome", "malformed_line")
    )
    parsed_dates = {name: parse_day_first_date(name) for name in _DATE_COLUMNS}
    with store.transaction() as tx:
        tx.replace_partitions(STAGING, accepted.withColumns(parsed_dates), partitions)
        tx.replace_partitions(
            QUARANTINE, validated.filter("outcome != 'accepted'"), partitions
        )


def summarize_loads(store: Snapshot) -> DataFrame:
    """Return the stored row count, quantity and revenue per export date and validation outcome."""
    accepted = store.read(STAGING.name).withColumn("outcome", F.lit("accepted"))
    rejected = _cast_amounts(store.read(QUARANTINE.name))
    return (
        union(accepted.drop(*_DATE_COLUMNS), rejected.drop(*_DATE_COLUMNS))
        .groupBy("export_date", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            total_units("quantity_sold").alias("quantity"),
            total_money("net_revenue").alias("nsr"),
        )
    )


def _cast_amounts(df: DataFrame) -> DataFrame:
    amounts = {
        name: F.col(name).try_cast(dtype) for name, dtype in _AMOUNT_TYPES.items()
    }
    return df.withColumns(amounts)
