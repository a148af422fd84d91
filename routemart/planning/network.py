"""Geospatial and graph analysis of outlets, vendors and routes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.text import normalize_name
from routemart.models.parties import get_current_sites, get_party_records
from routemart.operators.components import connected_components
from routemart.operators.frames import prepare_for_skew_join
from routemart.operators.proximity import nearest, find_proximity_edges
from routemart.plans import Warehouse, model
from routemart.sources.catalog import ORG_CHART, USER_CHANGELOG

DELIVERY_RADIUS_KM = 25.0
DUPLICATE_RADIUS_KM = 0.05


@model("nearest_vendor", USER_CHANGELOG)
def find_nearest_vendors(changelog: DataFrame, run_date: date) -> DataFrame:
    outlets, vendors = (
        get_current_sites(changelog, role, run_date).withColumnRenamed(
            f"{role}_code", "id"
        )
        for role in ("customer", "vendor")
    )
    is_assigned = F.expr(
        "max(if(nearest_id IS NULL, NULL, int(vendorid <=> nearest_id)))"
    )
    return (
        outlets.join(nearest(outlets, vendors, DELIVERY_RADIUS_KM), "id", "left")
        .groupBy("id", "nearest_id", "distance_km")
        .agg(is_assigned.alias("is_assigned"))
        .withColumnsRenamed({"id": "customer_code", "nearest_id": "vendor_code"})
    )


@model("named_outlet_sites", USER_CHANGELOG, stored=True)
def normalize_customer_sites(changelog: DataFrame, run_date: date) -> DataFrame:
    return get_current_sites(changelog, "customer", run_date).select(
        F.col("customer_code").alias("id"),
        normalize_name("customer_name").alias("name"),
        "latitude",
        "longitude",
    )


@model("duplicate_outlet_clusters", normalize_customer_sites)
def find_duplicate_outlets(sites: DataFrame) -> DataFrame:
    shared_names = (
        sites.filter("name != ''")
        .groupBy("name")
        .agg(F.expr("min(id) != max(id)").alias("shared"))
        .filter("shared")
    )
    candidates = sites.join(prepare_for_skew_join(shared_names), "name", "left_semi")
    edges = find_proximity_edges(candidates, DUPLICATE_RADIUS_KM, on=["name"])
    members = connected_components(edges, "id", "other_id").toDF(
        "customer_code", "cluster_code"
    )
    sizes = prepare_for_skew_join(
        members.groupBy("cluster_code").agg(F.count("*").alias("cluster_size"))
    )
    return members.join(sizes, "cluster_code").select(*members.columns, "cluster_size")


@model("supply_territories", USER_CHANGELOG, ORG_CHART)
def build_territories(changelog: DataFrame, org_chart: DataFrame) -> DataFrame:
    """Build territories from the connected components of the route-vendor graph.

    Routes sort before vendors, so each territory is labeled with its smallest route code.
    """
    routes = org_chart.selectExpr("route_id AS routeid").distinct()
    vendors = (
        get_party_records(changelog, "vendor")
        .selectExpr("vendor_code AS vendorid")
        .distinct()
    )
    edges = (
        get_party_records(changelog, "customer")
        .filter("isactive = '1'")
        .select("routeid", "vendorid")
        .distinct()
        .join(prepare_for_skew_join(routes), "routeid")
        .join(prepare_for_skew_join(vendors), "vendorid")
        .selectExpr(
            "struct('route' AS node_type, routeid AS code) AS route",
            "struct('vendor' AS node_type, vendorid AS code) AS vendor",
        )
    )
    members = connected_components(edges, "route", "vendor").selectExpr(
        "node.*", "component.code AS territory"
    )
    sizes = members.groupBy("territory").agg(
        F.expr("count_if(node_type = 'route')").alias("routes"),
        F.expr("count_if(node_type = 'vendor')").alias("vendors"),
    )
    members_with_sizes = members.join(prepare_for_skew_join(sizes), "territory")
    return members_with_sizes.select(*members.columns, "routes", "vendors")


def nearest_vendor(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find each active customer's nearest vendor within 25 km and flag if it is the assigned one."""
    return Warehouse(spark, source_dir, **options).frame(find_nearest_vendors)


def duplicate_outlet_clusters(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Cluster likely duplicate customers: those with the same normalized name within 50 metres."""
    return Warehouse(spark, source_dir, **options).frame(find_duplicate_outlets)


def supply_territories(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Group routes and vendors that share customers into territories for independent planning."""
    return Warehouse(spark, source_dir, **options).frame(build_territories)
