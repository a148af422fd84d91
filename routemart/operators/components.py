"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemart.operators.frames import explode_variants, prepare_for_skew_join
from routemart.sources.scratch import materialize


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until each component is a star rooted at its smallest node.
    Path lengths halve with every step, the edge count never grows, and a high-degree node's
    neighbours are only combined through aggregation.
    """
    endpoints = f"{src_col}, {dst_col}"
    edges = edge_list.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
    )
    edges = materialize(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparents = edges.join(grandparents, "parent", "left")
    return with_grandparents.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    return (
        edges.join(_get_min_parents(edges), "node")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = explode_variants(
        edges, {"is_child": "1"}, {"node": "parent", "is_child": "0"}
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("up"), F.count("*").alias("links")
    )
    return degrees.filter("up > 0 AND links > 1").isEmpty()
