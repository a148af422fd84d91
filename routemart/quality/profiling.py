"""Profiling and referential integrity checks to run on the raw sources before a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.measures import total_units
from routemart.operators.frames import explode_variants, union
from routemart.plans import Warehouse
from routemart.settings import PLAN_CUSTOMER_PREFIX
from routemart.sources.catalog import (
    CHANNEL_CODE_MAPPING,
    MAPPING_AREA_REGION,
    ORG_CHART,
    SALES_DATA,
    SKU_GROUP,
    SKU_MASTER,
    USER_CHANGELOG,
    VISIT_PLAN_APPEND,
)

PROFILED_SOURCES = (
    SALES_DATA,
    VISIT_PLAN_APPEND,
    USER_CHANGELOG,
    ORG_CHART,
    SKU_MASTER,
)

# Profile metric name -> SQL predicate matching the values it counts.
COUNT_PREDICATES = {
    "row_count": "true",
    "null_count": "value IS NULL",
    "blank_count": "trim(value) = ''",
    "padded_count": "trim(value) NOT IN ('', value)",
}

# Master table -> key column.
MASTER_KEY_COLUMNS = {
    USER_CHANGELOG: "userid",
    SKU_MASTER: "sku_code",
    ORG_CHART: "route_id",
    CHANNEL_CODE_MAPPING: "sub_channel_code",
    SKU_GROUP: "sku_group_code",
    MAPPING_AREA_REGION: "region_short_name",
}

# Source -> list of (check name, foreign key expression, referenced master table).
FOREIGN_KEY_CHECKS = {
    SALES_DATA: [
        ("sale_customer", "customer_code", USER_CHANGELOG),
        ("sale_vendor", "vendor_code", USER_CHANGELOG),
        ("sale_product", "sku_code", SKU_MASTER),
    ],
    VISIT_PLAN_APPEND: [
        ("plan_customer", f"'{PLAN_CUSTOMER_PREFIX}' || customerid", USER_CHANGELOG),
        ("plan_route", "routeid", ORG_CHART),
    ],
    USER_CHANGELOG: [
        ("user_route", "routeid", ORG_CHART),
        ("user_vendor", "vendorid", USER_CHANGELOG),
        ("user_subchannel", "subchannel", CHANNEL_CODE_MAPPING),
    ],
    SKU_MASTER: [("product_group", "sku_group", SKU_GROUP)],
    ORG_CHART: [("route_region", "region", MAPPING_AREA_REGION)],
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows and the null, blank, padded and distinct values of every column in one scan.

    Values are pre-aggregated, so the string checks run once per distinct value. Only string columns
    can be blank or padded, since no other type has leading or trailing spaces when cast to string.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    string_casts = ", ".join(
        f"string(`{name}` + 0)" if dtype in ("float", "double") else f"string(`{name}`)"
        for name, dtype in df.dtypes
    )
    grouped_values = df.selectExpr(
        f"posexplode(array({string_casts})) AS (at, value)"
    ).groupBy("at", "value")
    column_positions = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    return (
        union(grouped_values.count(), column_positions.selectExpr("int(id) AS at"))
        .groupBy("at")
        .agg(
            *(
                total_units(F.expr(f"if({predicate}, count, 0)")).alias(name)
                for name, predicate in COUNT_PREDICATES.items()
            ),
            F.count("value").alias("distinct_count"),
        )
        .select(F.get(F.lit(df.columns), "at").alias("column_name"), "*")
        .drop("at")
    )


def source_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile every column of the five large sources for null, blank, padded and distinct values."""
    tables = Warehouse(spark, source_dir, **options).frames(*PROFILED_SOURCES)
    return union(
        *(
            profile_columns(df).select(F.lit(source.name).alias("table_name"), "*")
            for source, df in zip(PROFILED_SOURCES, tables)
        )
    )


def orphan_code_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find foreign keys missing from their master table and count the rows each one affects."""
    sources = list(FOREIGN_KEY_CHECKS | MASTER_KEY_COLUMNS)
    tables = dict(
        zip(sources, Warehouse(spark, source_dir, **options).frames(*sources))
    )
    foreign_keys = []
    for source, checks in FOREIGN_KEY_CHECKS.items():
        lookups = [
            {"check_name": f"'{name}'", "code": key_expr, "master": f"'{master.name}'"}
            for name, key_expr, master in checks
        ]
        foreign_keys.append(
            explode_variants(tables[source], *lookups).select(
                "check_name", "code", "master"
            )
        )
    master_keys = [
        tables[master].selectExpr(f"{column} AS code", f"'{master.name}' AS master")
        for master, column in MASTER_KEY_COLUMNS.items()
    ]
    return (
        union(*foreign_keys)
        .groupBy("check_name", "code", "master")
        .agg(F.count("*").alias("row_count"))
        .filter("code IS NOT NULL")
        .join(union(*master_keys).distinct(), ["master", "code"], "left_anti")
        .select("check_name", "code", "row_count")
    )
