"""Build the warehouse from catalog tables and publish its models as SQL views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.models.build import PUBLISHED
from routemart.operators.frames import union
from routemart.plans import Warehouse
from routemart.session import scale_shuffle_partitions
from routemart.sources.catalog import SALES_DATA, Source
from routemart.sources.origins import CatalogSourceProvider, FolderSourceProvider
from routemart.sources.scratch import new_scratch_dir
from routemart.sources.store import Snapshot

TARGET_SCHEMA = "routemart"

# Staging schema for each source system's tables. Calendar and rule tables use the target schema.
SOURCE_SCHEMAS = {
    "sales_data": "stg_dms",
    "visit_plan_append": "stg_pace",
    "user_changelog": "stg_sap",
    "org_chart": "stg_sap",
    "sku_master": "stg_sap",
    "mapping_area_region": "stg_sap",
    "channel_code_mapping": "stg_sap",
    "sku_group": "stg_sap",
    "code_lists": "stg_sap",
}

SOURCES = {
    node for model in PUBLISHED for node in model.upstream if isinstance(node, Source)
}


def catalog_publish(
    spark: SparkSession,
    source_dir: str | None,
    source_schemas: Mapping[str, str] = SOURCE_SCHEMAS,
    target_schema: str = TARGET_SCHEMA,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Build the warehouse from catalog tables, publish it as views, and return column metadata.

    If ``source_dir`` is given, its tables are first registered in the catalog; otherwise sources
    are resolved by name from the existing catalog. Views are updated only after all tables are
    written. Pass a ``target_dir`` if the catalog outlives the application.
    """
    schemas = {
        source.name: source_schemas.get(source.name, target_schema)
        for source in SOURCES
    }
    target_dir = target_dir or new_scratch_dir(spark)
    for schema in {target_schema, *(schemas.values() if source_dir else ())}:
        location = f"{target_dir}/_schemas/{schema}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    for source in SOURCES if source_dir else ():
        source.read(spark, source_dir)
        table_ref = _parquet_table_ref(source.path(source_dir))
        _create_or_alter_view(
            spark, f"{schemas[source.name]}.{source.name}", f"SELECT * FROM {table_ref}"
        )
    if source_dir:
        scale_shuffle_partitions(
            spark, FolderSourceProvider(spark, source_dir).size(SALES_DATA)
        )

    warehouse = Warehouse(
        spark, CatalogSourceProvider(spark, schemas), target_dir, **options
    )
    warehouse.build(*PUBLISHED)
    for model in PUBLISHED:
        _create_or_alter_view(
            spark,
            f"{target_schema}.{model.name}",
            _build_snapshot_query(warehouse.store, model.name),
        )
    return union(
        *(_describe_table(spark, target_schema, model.name) for model in PUBLISHED)
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} AS {query}")


def _build_snapshot_query(snapshot: Snapshot, name: str) -> str:
    """Return SQL for a table's current snapshot. Its folders are immutable, so results are stable."""
    if folders := snapshot.folders(name):
        return "SELECT * FROM " + _parquet_table_ref(
            snapshot.root.path + "/{" + ",".join(folders) + "}"
        )
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in snapshot.read(name).dtypes
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _parquet_table_ref(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def _describe_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    table = spark.table(f"{schema}.{name}")
    column_stats = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(column.lower()).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
        )
        for position, (column, data_type) in enumerate(table.dtypes, 1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
