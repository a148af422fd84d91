"""Deterministic wrappers for Spark ML logistic regression and k-means that handle small datasets."""

from collections.abc import Sequence
from itertools import compress

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routemart.operators.ranking import with_running_totals
from routemart.sources.scratch import materialize

# L2 regularization strength, expressed as a roughly equivalent number of training examples.
_PRIOR_WEIGHT = 5
_KMEANS_STARTS = 10
_POINTS_PER_TASK = 100_000

# Every task holds the centroids in memory, so vector size is capped. Extra codes share indices.
MAX_DIMENSIONS = 1 << 18


def with_probability(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the 0/1 ``label_col`` and add its probabilities to ``df``.

    ``features`` are SQL expressions; nulls are treated as 0. If the label or all features are
    constant in ``train_df``, every row gets the smoothed base rate. The Newton (IRLS) solver needs
    only a few passes and converges to the same model regardless of partitioning or row order.
    """
    exprs = [f"coalesce(double({feature}), 0)" for feature in features]
    n_rows, n_positive, *has_variance = train_df.selectExpr(
        "count(*)",
        f"count_if({label_col} = 1)",
        *(f"min({expr}) < max({expr})" for expr in exprs),
    ).first()
    if n_positive in (0, n_rows) or not any(has_variance):
        return df.withColumn(output_col, F.lit((n_positive + 1) / (n_rows + 2)))
    vector = array_to_vector(
        F.array(*map(F.expr, compress(exprs, has_variance)))
    ).alias("features")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        predictionCol=output_col,
        regParam=_PRIOR_WEIGHT / n_rows,
    )
    model = estimator.fit(train_df.select(vector, label_col))
    return model.transform(df.select("*", vector)).drop("features")


def build_sparse_vectors(
    df: DataFrame, id_col: str, code_col: str, value: Column
) -> DataFrame:
    """Build a sparse vector per ``id_col``, summing ``value`` into a dimension per ``code_col``.

    The ``point`` column is a struct of the vector's ``size``, ``indices`` and ``values``.
    """
    codes = materialize(df.select(code_col, F.lit(0).alias("all")).distinct())
    code_indices = with_running_totals(
        codes, ["all"], [F.col(code_col)], number=F.lit(1)
    ).selectExpr(
        code_col,
        f"int((number - 1) % {MAX_DIMENSIONS}) AS axis",
        f"least(number_overall, {MAX_DIMENSIONS}) AS size",
    )
    return (
        df.join(materialize(code_indices), code_col)
        .groupBy(id_col, "size", "axis")
        .agg(F.sum(value).alias("value"))
        .groupBy(id_col, "size")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "value"))).alias("cells"))
        .selectExpr(
            id_col,
            "struct(size, cells.axis AS indices, cells.value AS values) AS point",
        )
    )


def with_cluster(
    df: DataFrame, vector_col: str, k: int, output_col: str, tol: float
) -> DataFrame:
    """Cluster ``df`` by k-means on the sparse ``vector_col``, with convergence tolerance ``tol``.

    Training points are deduplicated and weighted by count, then partitioned and sorted by value
    because seeded initialization depends on row order. If a cluster is empty despite there being
    enough distinct points, the fit is retried with another seed.
    """
    points = materialize(df.groupBy(vector_col).agg(F.count("*").alias("weight")))
    n_distinct = points.count()
    if n_distinct < 2:
        return df.withColumn(output_col, F.lit(0))
    vector = _as_vector(vector_col).alias("features")
    n_partitions = 4 + n_distinct // _POINTS_PER_TASK
    train_df = points.repartition(n_partitions, vector_col).sortWithinPartitions(
        vector_col
    )
    n_clusters = min(k, n_distinct)
    kmeans = KMeans(
        k=n_clusters, weightCol="weight", predictionCol=output_col, maxIter=200, tol=tol
    )
    for seed in range(_KMEANS_STARTS):
        model = (
            kmeans.setSeed(seed)
            .setInitSteps(2 + seed)
            .fit(train_df.select(vector, "weight"))
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(df.select("*", vector)).drop("features")


def _as_vector(vector_col: str) -> Column:
    """Convert a struct to a sparse ML vector via JSON, as Spark has no built-in function for it."""
    vector_json = F.expr(
        f"to_json(struct(struct(0 AS type, {vector_col}.*) AS vector))"
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
