"""Outlet segmentation by the mix of product groups purchased."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.learning.estimators import build_sparse_vectors, with_cluster
from routemart.models.sales import get_latest_lines
from routemart.operators.frames import prepare_for_skew_join
from routemart.operators.latest import get_latest_per_key
from routemart.plans import Warehouse, model
from routemart.sources.catalog import SKU_MASTER
from routemart.sources.scratch import materialize

NUM_SEGMENTS = 6


@model("customer_group_units", get_latest_lines, SKU_MASTER, stored=True)
def sum_units_by_group(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units purchased per customer and SKU group, using each product's latest group."""
    sku_groups = products.filter("sku_group IS NOT NULL").withColumnRenamed(
        "sku_code", "product_code"
    )
    latest_groups = get_latest_per_key(
        sku_groups, ["product_code"], ["__export_date", "sku_group"]
    )
    return (
        lines.filter("customer_code IS NOT NULL AND quantity > 0")
        .join(prepare_for_skew_join(latest_groups), "product_code")
        .groupBy("customer_code", "sku_group")
        .agg(F.sum("quantity").alias("quantity"))
    )


@model("customer_mix_clusters", sum_units_by_group)
def cluster_by_product_mix(units: DataFrame) -> DataFrame:
    totals = units.groupBy("customer_code").agg(
        F.sum("quantity").alias("total_qty"),
        F.expr("min_by(sku_group, struct(-quantity, sku_group))").alias("top_group"),
    )
    vectors = build_sparse_vectors(
        units, "customer_code", "sku_group", F.col("quantity")
    )
    shares = F.expr("transform(point.values, units -> units / total_qty)")
    features = vectors.join(totals, "customer_code")
    features = materialize(
        features.withColumn("point", F.col("point").withField("values", shares))
    )
    clustered = with_cluster(features, "point", NUM_SEGMENTS, "cluster_id", tol=1e-4)
    return clustered.select("customer_code", "total_qty", "top_group", "cluster_id")


def customer_mix_clusters(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Segment outlets into six clusters by each product group's share of the units they buy."""
    return Warehouse(spark, source_dir, **options).frame(cluster_by_product_mix)
