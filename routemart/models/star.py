"""Star schema with a single sales fact table that references dimension versions directly.

Each dimension is first resolved to disjoint intervals, keeping the highest surrogate key on overlap.
Each line then matches at most one row per dimension, so fact totals reconcile with the source.
"""

from pyspark.sql import DataFrame, SparkSession

from routemart.models.bridges import route_bridge
from routemart.models.parties import customer_versions, vendor_versions
from routemart.models.products import product_versions
from routemart.models.sales import LINE_KEY, get_latest_lines
from routemart.models.sales_force import build_rep_versions
from routemart.operators.intervals import (
    lookup_version,
    temporal_left_join,
    resolve_overlaps,
)
from routemart.plans import Model, Warehouse, model


def _make_unique_version_model(
    name: str, dimension: Model, join_key: str, surrogate_key: str
) -> Model:
    """Create a model mapping each ``join_key`` to one ``surrogate_key`` at any point in time."""

    def resolve_versions(versions: DataFrame) -> DataFrame:
        return resolve_overlaps(
            versions.dropna(subset=[join_key]), [join_key], [surrogate_key]
        )

    return model(name, dimension, stored=True)(resolve_versions)


unique_customer_versions = _make_unique_version_model(
    "star_customers", customer_versions, "customer_code", "customer_code_sid"
)
unique_vendor_versions = _make_unique_version_model(
    "star_vendors", vendor_versions, "vendor_code", "vendor_code_sid"
)
unique_product_versions = _make_unique_version_model(
    "star_products", product_versions, "product_code", "product_code_sid"
)
unique_route_versions = _make_unique_version_model(
    "star_routes", route_bridge, "customer_code_sid", "route_code_sid"
)
unique_rep_versions = _make_unique_version_model(
    "star_reps", build_rep_versions, "route_code_sid", "sr_code_sid"
)


@model(
    "star_customer_chain",
    unique_customer_versions,
    unique_route_versions,
    unique_rep_versions,
    stored=True,
)
def join_customer_route_rep(
    customers: DataFrame, routes: DataFrame, reps: DataFrame
) -> DataFrame:
    """Join each customer version to its route and that route's rep, as disjoint intervals."""
    customer_routes = temporal_left_join(customers, routes, ["customer_code_sid"])
    return temporal_left_join(customer_routes, reps, ["route_code_sid"])


@model(
    "fact_sales_line",
    get_latest_lines,
    join_customer_route_rep,
    unique_vendor_versions,
    unique_product_versions,
)
def build_star_fact(
    lines: DataFrame, customers: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    dimensions = {
        "customer_code": customers,
        "vendor_code": vendors,
        "product_code": products,
    }
    for join_key, dimension in dimensions.items():
        lines = lookup_version(lines, dimension, [join_key], "order_date")
    surrogate_keys = [f"{key}_sid" for key in (*dimensions, "route_code", "sr_code")]
    return lines.select(*LINE_KEY, "order_date", "nsr", *surrogate_keys)


def sales_star_publish(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish ``fact_sales_line`` with its customer, vendor, product, route and rep dimensions."""
    return Warehouse(spark, source_dir, **options).publish(build_star_fact)
