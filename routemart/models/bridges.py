"""Bridge tables linking customer, vendor and route versions over their shared validity intervals."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routemart.functions.keys import VALIDITY, is_current, surrogate_key
from routemart.models.parties import get_party_records, vendor_versions
from routemart.models.sales_force import build_route_versions
from routemart.operators.intervals import overlap_join
from routemart.operators.versions import select_version_keys
from routemart.plans import Warehouse, model
from routemart.sources.catalog import USER_CHANGELOG


def _build_bridge(
    changelog: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key_name: str,
    run_date: date,
    date_format: str = "yyyyMMdd",
) -> DataFrame:
    """Interval-join active customer versions to each of ``dimensions``, keyed by join column."""
    joined = (
        get_party_records(changelog, "customer")
        .filter("isactive = '1'")
        .selectExpr(
            "customer_code",
            "vendorid AS vendor_code",
            "routeid AS route_code",
            *VALIDITY,
        )
        .withColumn("customer_code_sid", surrogate_key("customer_code"))
    )
    for join_key, dimension in dimensions.items():
        joined = overlap_join(
            joined, select_version_keys(dimension, join_key), [join_key]
        )
    natural_keys = ["customer_code", *dimensions]
    bridge_key = surrogate_key(*natural_keys, date_format=date_format).alias(key_name)
    sid_columns = [f"{key}_sid" for key in natural_keys]
    return joined.select(
        bridge_key, *sid_columns, *VALIDITY, is_current(run_date)
    ).distinct()


@model("relationship_customer_route", USER_CHANGELOG, build_route_versions, stored=True)
def route_bridge(changelog: DataFrame, routes: DataFrame, run_date: date) -> DataFrame:
    return _build_bridge(
        changelog, {"route_code": routes}, "rel_customer_route_code", run_date
    )


@model("relationship_customer_vendor", USER_CHANGELOG, vendor_versions, stored=True)
def vendor_bridge(
    changelog: DataFrame, vendors: DataFrame, run_date: date
) -> DataFrame:
    return _build_bridge(
        changelog, {"vendor_code": vendors}, "rel_customer_vendor_code", run_date
    )


@model(
    "relationship", USER_CHANGELOG, vendor_versions, build_route_versions, stored=True
)
def three_way_bridge(
    changelog: DataFrame, vendors: DataFrame, routes: DataFrame, run_date: date
) -> DataFrame:
    dimensions = {"vendor_code": vendors, "route_code": routes}
    return _build_bridge(
        changelog, dimensions, "rel_code", run_date, date_format="yyyy-MM-dd"
    )


def relationship_customer_route(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the bridge table between customer versions and their assigned route versions."""
    return Warehouse(spark, source_dir, **options).publish(route_bridge)


def relationship_customer_vendor(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the bridge table between customer versions and their supplying vendor versions."""
    return Warehouse(spark, source_dir, **options).publish(vendor_bridge)


def relationship(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the bridge of customer, vendor and route versions with their shared validity."""
    return Warehouse(spark, source_dir, **options).publish(three_way_bridge)
