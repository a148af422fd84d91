"""SCD Type 2 product dimension, built from daily full snapshots of the product master."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import END
from routemart.functions.signatures import null_safe_signature, null_filled_signature
from routemart.models.lookups import select_code_list
from routemart.operators.versions import Versioning
from routemart.plans import Warehouse, model
from routemart.settings import MAX_EXPORT_STEP_DAYS, OPEN_END_DATE
from routemart.sources.catalog import CODE_LISTS, SKU_MASTER

PRODUCTS = Versioning(
    key="product_code",
    attributes=(
        "product_name",
        "sku_group_code",
        "product_brand_name",
        "product_brand_group_name",
        "packtype",
        "packsize",
        "bottle_convert",
    ),
    signature=null_filled_signature,
    whole_days=False,
)


@model("product_snapshots", SKU_MASTER, CODE_LISTS)
def product_snapshots(exports: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Map product exports to the dimension's column names and join all matching brand groups."""
    brand_groups = select_code_list(
        code_lists,
        "sku_category_group",
        product_brand_name="code",
        product_brand_group_name="code_name",
    )
    products = exports.selectExpr(
        "sku_code AS product_code",
        "sku_description AS product_name",
        "sku_group AS sku_group_code",
        "sku_category AS product_brand_name",
        "units_of_measure AS packtype",
        "pack_size AS packsize",
        "conversion AS bottle_convert",
        "__export_date AS export_date",
    )
    return products.join(brand_groups, "product_brand_name", "left")


def to_product_dimension(versions: DataFrame, run_date: date) -> DataFrame:
    """Convert versions to dimension rows; those in the latest export (yesterday's) stay open."""
    is_in_latest_export = F.col(END) == run_date - timedelta(days=1)
    end_date = F.when(is_in_latest_export, F.lit(OPEN_END_DATE)).otherwise(F.col(END))
    return PRODUCTS.dimension(versions.withColumn(END, end_date), run_date)


@model("dim_product", product_snapshots, stored=True)
def product_versions(snapshots: DataFrame, run_date: date) -> DataFrame:
    return to_product_dimension(PRODUCTS.collapse(snapshots, "export_date"), run_date)


@model("dim_product_null_safe", product_snapshots, stored=True)
def null_safe_product_versions(snapshots: DataFrame, run_date: date) -> DataFrame:
    versioning = replace(PRODUCTS, signature=null_safe_signature)
    return to_product_dimension(versioning.collapse(snapshots, "export_date"), run_date)


@model("product_listing_history", product_snapshots)
def product_listings(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Build listing history; the latest version stays open while the next export could extend it."""
    versioning = replace(
        PRODUCTS, signature=null_safe_signature, max_step_days=MAX_EXPORT_STEP_DAYS
    )
    days_since_end = F.datediff(F.lit(run_date), END)
    is_extendable = F.col("is_latest") & days_since_end.between(1, MAX_EXPORT_STEP_DAYS)
    end_date = F.when(is_extendable, F.lit(OPEN_END_DATE)).otherwise(F.col(END))
    versions = versioning.collapse(snapshots, "export_date").withColumn(END, end_date)
    return to_product_dimension(versions, run_date)


def dim_product(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD Type 2 product dimension."""
    return Warehouse(spark, source_dir, **options).publish(product_versions)


def dim_product_null_safe(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish product versions using null-safe, column-by-column change detection.

    ``dim_product`` compares concatenated attributes, so it misses a digit shifting into the next
    column. Such a product gets overlapping versions, which duplicate its sales rows in joins.
    """
    return Warehouse(spark, source_dir, **options).publish(null_safe_product_versions)


def product_listing_history(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish product versions that close on delisting, even if the product is relisted unchanged."""
    return Warehouse(spark, source_dir, **options).publish(product_listings)
