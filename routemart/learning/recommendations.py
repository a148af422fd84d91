"""Product recommendations for outlets using cluster-based collaborative filtering.

Outlets are clustered by order frequency per product, and the full catalogue is ranked within each
cluster. For an outlet that has bought n products, the top five new ones are always within its
cluster's top n + 5, so the result is exact without scoring every outlet-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.learning.estimators import build_sparse_vectors, with_cluster
from routemart.models.sales import filter_paid_items
from routemart.operators.fiscal import previous_month_end
from routemart.operators.ranking import with_running_totals
from routemart.plans import Warehouse
from routemart.sources.catalog import SALES_DATA, split_exports
from routemart.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5
NUM_CLUSTERS = 8
# Weight, in purchases, of the global popularity prior that smooths each cluster's ranking.
PRIOR_PURCHASES = 500

_PURCHASE_KEY = ["customer_code", "product_code"]


def normalize_purchase_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize each customer's ``point`` vector and return it as ``profile``."""
    # A separate norm column would be inlined into the lambda and recomputed for every element.
    normalized = F.expr("""aggregate(point.values, 0D, (sum, v) -> sum + v * v,
                     sum -> transform(point.values, v -> round(v / sqrt(sum), 6)))""")
    return vectors.select(
        "customer_code", F.col("point").withField("values", normalized).alias("profile")
    )


def cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of products purchased (``known``)."""
    profiles = normalize_purchase_vectors(
        build_sparse_vectors(purchases, *_PURCHASE_KEY, F.log1p("orders"))
    )
    assignments = with_cluster(
        materialize(profiles), "profile", NUM_CLUSTERS, "taste", tol=1e-2
    )
    product_counts = purchases.groupBy("customer_code").agg(F.count("*").alias("known"))
    return _reassign_isolated_customers(
        materialize(assignments.drop("profile")), purchases
    ).join(product_counts, "customer_code")


def _reassign_isolated_customers(
    assignments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Move customers in singleton clusters to the cluster with the highest mean product overlap."""
    with_sizes = assignments.join(
        F.broadcast(assignments.groupBy("taste").count()), "taste"
    )
    cluster_purchases = purchases.join(with_sizes, "customer_code")
    by_product_cluster = cluster_purchases.filter("count > 1").groupBy(
        "product_code", "taste", "count"
    )
    nearest_clusters = (
        cluster_purchases.filter("count = 1")
        .select(*_PURCHASE_KEY)
        .join(by_product_cluster.agg(F.count("*").alias("buyers")), "product_code")
        .groupBy("customer_code", "taste", "count")
        .agg(F.sum("buyers").alias("shared"))
        .groupBy("customer_code")
        .agg(F.expr("max_by(taste, (shared / count, taste)) AS nearest"))
    )
    with_nearest = assignments.join(nearest_clusters, "customer_code", "left")
    return with_nearest.selectExpr("customer_code", "coalesce(nearest, taste) AS taste")


def rank_products_by_cluster(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's smoothed purchase ``share`` and rank (``position``) per cluster."""
    cluster_counts = (
        purchases.join(customers, "customer_code")
        .groupBy("taste", "product_code")
        .count()
    )
    total_purchases = products.agg(F.sum("buyers")).scalar()
    weighted = (
        products.withColumn("taste", F.explode(F.lit(list(range(NUM_CLUSTERS)))))
        .join(cluster_counts, ["taste", "product_code"], "left")
        .withColumn("own", F.zeroifnull("count"))
        .withColumn(
            "weight", F.col("own") + PRIOR_PURCHASES * F.col("buyers") / total_purchases
        )
    )
    order_by = [F.desc("weight"), F.asc("product_code")]
    ranked = with_running_totals(
        weighted, ["taste"], order_by, position=F.lit(1), held=F.col("own")
    )
    return ranked.selectExpr(
        "taste",
        "position",
        "product_code",
        f"weight / (held_overall + {PRIOR_PURCHASES}) AS share",
    )


def recommend(exports: DataFrame) -> DataFrame:
    """Return the top products that each customer has not purchased yet.

    ``score`` is the purchase probability given the customer's cluster and product count.
    """
    purchases = materialize(
        filter_paid_items(exports)
        .filter("customer_code IS NOT NULL")
        .groupBy(*_PURCHASE_KEY)
        .agg(F.count_distinct("order_no").alias("orders"))
    )
    products = materialize(
        purchases.groupBy("product_code").agg(F.count("*").alias("buyers"))
    )
    customers = materialize(cluster_customers(purchases))
    candidate_ranks = F.expr(f"explode(sequence(1, known + {NUM_RECOMMENDATIONS}))")
    return (
        customers.withColumn("position", candidate_ranks)
        .join(
            rank_products_by_cluster(purchases, customers, products),
            ["taste", "position"],
        )
        .join(purchases, _PURCHASE_KEY, "left_anti")
        .selectExpr(
            "customer_code",
            "row_number() OVER (PARTITION BY customer_code ORDER BY position) AS place",
            "product_code AS sku_code",
            "-expm1(-known * share) AS score",
        )
        .filter(f"place <= {NUM_RECOMMENDATIONS}")
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date | None = None, **options
) -> DataFrame:
    """Recommend five products per outlet that it had not purchased as of the cutoff."""
    warehouse = Warehouse(spark, source_dir, **options)
    cutoff = cutoff or previous_month_end(warehouse.run_date)
    as_of_exports, _ = split_exports(warehouse.frame(SALES_DATA), cutoff)
    return recommend(as_of_exports)
