"""The warehouse's raw source tables and their declared schemas."""

import re
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# A sentinel for each column type, far outside the range of real source values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "int": "-2147480123",
    "bigint": "-9223372036854770123L",
    "double": "-1.2345E307D",
    "decimal(18,2)": "-9999999999990123.45BD",
    "date": "DATE'9876-05-04'",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


@dataclass(frozen=True)
class Source:
    """A raw table, stored as a Parquet file or directory named ``<name>.parquet``."""

    name: str
    schema: str

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def path(self, source_dir: str) -> str:
        return f"{str(source_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the declared columns.

        Spark fills a missing Parquet column with nulls, which would silently produce empty
        downstream tables, so every file is validated against the declared schema first.
        """
        path = self.path(source_dir)
        inferred_df = spark.read.parquet(path)
        self.check(inferred_df.schema)
        if len(files := inferred_df._jdf.inputFiles()) > 1:
            data_fields = [
                field for field in self.fields if f"/{field.name}=" not in files[0]
            ]
            self._check_every_file(spark, path, data_fields)
        return spark.read.schema(self.schema).parquet(path)

    def check(self, schema: StructType) -> None:
        """Validate that ``schema`` has every declared column with its declared type."""
        actual_types = {field.name: field.dataType.simpleString() for field in schema}
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'missing')}"
            for field in self.fields
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")

    def _check_every_file(
        self, spark: SparkSession, path: str, fields: list[StructField]
    ) -> None:
        """Validate every file's schema on the executors, using the Parquet footers.

        Schema merging detects type conflicts but hides missing columns. To find those, each column
        gets a sentinel default that is then filtered on. Files that contain the column are skipped
        based on their footer statistics, so their data is not scanned.
        """
        try:
            spark.read.parquet(path, mergeSchema=True)
        except Py4JJavaError as error:
            if reason := re.search(
                r"CANNOT_MERGE_INCOMPATIBLE.*|Failed to merge .*", str(error)
            ):
                raise SchemaMismatchError(
                    f"{self.name}: its files differ: {reason[0]}"
                ) from error
            raise
        probe_schema, predicates = StructType(), {}
        for field in fields:
            data_type, sentinel, predicates[field.name] = _build_missing_column_probe(
                field
            )
            probe_schema.add(
                field.name, data_type, metadata={"EXISTS_DEFAULT": sentinel}
            )
        when_clauses = " ".join(
            f"WHEN {expr} THEN '{name}'" for name, expr in predicates.items()
        )
        invalid_df = (
            spark.read.schema(probe_schema)
            .parquet(path)
            .filter(" OR ".join(predicates.values()))
        )
        message_expr = (
            f"min(CASE {when_clauses} END || ' is missing in ' || _metadata.file_name)"
        )
        if message := invalid_df.selectExpr(message_expr).first()[0]:
            raise SchemaMismatchError(f"{self.name}: {message}")

    def stream(self, spark: SparkSession, landing_dir: str, **options) -> DataFrame:
        """Stream Parquet files from ``landing_dir``, passing ``options`` to the file source."""
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(landing_dir)
        )


def _build_missing_column_probe(field: StructField) -> tuple[DataType, str, str]:
    """Return a column's read type, its sentinel, and a predicate matching that sentinel.

    A struct is pruned to its first field, since footers have statistics for leaf columns only.
    """
    if not isinstance(field.dataType, StructType):
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString(), "NULL")
        return field.dataType, sentinel, f"{field.name} = {sentinel}"
    first_field = field.dataType[0]
    data_type, sentinel, predicate = _build_missing_column_probe(first_field)
    pruned = StructType().add(first_field.name, data_type)
    return (
        pruned,
        f"named_struct('{first_field.name}', {sentinel})",
        f"{field.name}.{predicate}",
    )


def split_exports(exports: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split an export log into rows exported on or before ``cutoff_date`` and rows after it."""
    within_cutoff = F.col("__export_date") <= cutoff_date
    return exports.filter(within_cutoff), exports.filter(~within_cutoff)


# Append-only log of order lines. An order is exported again when invoiced, settled or corrected.
SALES_DATA = Source(
    "sales_data",
    """order_code string, customer_code string, vendor_code string, order_date string,
    settlement_date string, invoice_code string, invoice_date string, sku_code string,
    quantity_sold bigint, net_revenue decimal(18,2), isgift string, __export_date date""",
)

# Daily full snapshot of all visit plans.
VISIT_PLAN_APPEND = Source(
    "visit_plan_append",
    """customerid string, routeid string, frequency string, starting_week_visit string,
    visitmonday string, visittuesday string, visitwednesday string, visitthursday string,
    visitfriday string, visitsaturday string, visitsunday string, active string,
    __export_date date""",
)

# Combined changelog of customer and vendor versions.
USER_CHANGELOG = Source(
    "user_changelog",
    """userid string, username string, country string, region string, subchannel string,
    ranking string, routeid string, vendorid string, province string, keyaccount string,
    category string, housenumber string, street string, suburb string, city string,
    longitude double, latitude double, isactive string, createdate string, changedate string,
    __active string, __start_date date, __end_date date, primaryindicator string,
    is_customer string, is_vendor string""",
)

# One row per route with its rep and managers, published twice a fiscal month.
ORG_CHART = Source(
    "org_chart",
    """year int, month int, week int, asm_code string, asm_name string, tsm_code string,
    tsm_name string, sales_rep_code string, sales_rep_name string, email string, route_id string,
    route_id_pace string, is_using string, channel string, target_new_customer string,
    region string""",
)

# Daily full snapshot of all listed products.
SKU_MASTER = Source(
    "sku_master",
    """sku_code string, sku_description string, sku_group string, sku_category string,
    units_of_measure string, pack_size string, conversion string, __export_date date""",
)

# The 4-4-5 fiscal calendar: one row per day, no gaps, whole months of Monday-to-Sunday weeks.
DIM_DATE = Source(
    "dim_date",
    """d_date date, year int, month int, eomonth date, week int, eoweek date, day_week int,
    is_last_week int""",
)

# Assortment rules: rankings require segments, segments require groups, groups list product groups.
ASSESSMENT_CONDITION_MAPPING = Source(
    "assessment_condition_mapping",
    """sales_region_code string, channel_code string, ranking_code string, sku_group string,
    assessment_segment_code string, assessment_group_code string, min_qty_ea_mix_bysku bigint,
    min_qty_ea_mix bigint, start_date date, end_date date""",
)

# Minimum quantity of one product group for a customer to count as active, per period.
DIM_QTY_CONDITION = Source(
    "dim_qty_condition", "start_date date, end_date date, qty_condition bigint"
)

MAPPING_AREA_REGION = Source(
    "mapping_area_region",
    """area_code string, area_name string, region_code string, region_short_name string,
    region_full_name string""",
)

CHANNEL_CODE_MAPPING = Source(
    "channel_code_mapping",
    """sub_channel_code string, sub_channel_description string, trade_channel_description string,
    channel string""",
)

SKU_GROUP = Source(
    "sku_group",
    "sku_group_code string, sku_group_name string, flavor string, brand string, category string",
)

# Several small code-to-name lookup tables, identified by list_name.
CODE_LISTS = Source(
    "code_lists",
    "list_name string, code string, code_name string, group_code string, group_name string",
)

# Master data CDC feed with delivery dates. Each row wraps a record from one of these sources.
_CDC_SOURCES = (
    USER_CHANGELOG,
    ORG_CHART,
    SKU_MASTER,
    ASSESSMENT_CONDITION_MAPPING,
    DIM_QTY_CONDITION,
)
MASTER_EXPORTS = Source(
    "master_exports",
    "export_date date, is_deleted string, "
    + ", ".join(f"{source.name} struct<{source.schema}>" for source in _CDC_SOURCES),
)
