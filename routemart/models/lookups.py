"""Unversioned lookup dimensions and the calendar with service dates."""

from pyspark.sql import DataFrame, SparkSession

from routemart.plans import Warehouse, model
from routemart.sources.catalog import (
    CHANNEL_CODE_MAPPING,
    CODE_LISTS,
    DIM_DATE,
    MAPPING_AREA_REGION,
    SKU_GROUP,
)

# The last week of a month uses the service list from the preceding Saturday.
FROZEN_DAYS_BEFORE_MONTH_END = 8


def select_code_list(
    code_lists: DataFrame, list_name: str, **columns: str
) -> DataFrame:
    """Return the distinct entries of a code list; ``columns`` maps aliases to source columns."""
    entries = code_lists.filter(code_lists.list_name == list_name)
    return entries.selectExpr(
        *(f"{source} AS {alias}" for alias, source in columns.items())
    ).distinct()


@model("dim_area", MAPPING_AREA_REGION)
def areas(mapping: DataFrame) -> DataFrame:
    return mapping.select("area_code", "area_name").distinct()


@model("dim_region", MAPPING_AREA_REGION, CODE_LISTS)
def regions(mapping: DataFrame, code_lists: DataFrame) -> DataFrame:
    region_names = select_code_list(
        code_lists, "location_hierarchy", region_code="code", region_name="code_name"
    )
    return (
        mapping.join(region_names, "region_code", "left")
        .select(
            "region_code",
            "region_name",
            "region_short_name",
            "region_full_name",
            "area_code",
        )
        .distinct()
    )


@model("dim_channel", CODE_LISTS)
def channels(code_lists: DataFrame) -> DataFrame:
    return select_code_list(
        code_lists,
        "channel",
        channel_code="code",
        channel_name="code_name",
        channel_group_code="group_code",
    )


@model("dim_channel_group", CODE_LISTS)
def channel_groups(code_lists: DataFrame) -> DataFrame:
    return select_code_list(
        code_lists,
        "channel",
        channel_group_code="group_code",
        channel_group_name="group_name",
    )


@model("dim_subchannel", CHANNEL_CODE_MAPPING)
def subchannels(mapping: DataFrame) -> DataFrame:
    outlet_types = mapping.selectExpr(
        "sub_channel_code",
        "sub_channel_description AS sub_channel_name",
        "trade_channel_description AS trade_channel_name",
        "channel AS channel_code",
    )
    return outlet_types.distinct().orderBy(
        "sub_channel_code", "trade_channel_name", "channel_code"
    )


@model("dim_ranking", CODE_LISTS)
def rankings(code_lists: DataFrame) -> DataFrame:
    return select_code_list(
        code_lists, "customer_ranking", ranking_code="code", ranking_name="code_name"
    )


@model("dim_sku_group", SKU_GROUP)
def product_groups(groups: DataFrame) -> DataFrame:
    columns = ["sku_group_code", "sku_group_name", "flavor", "brand", "category"]
    return groups.select(*columns).distinct()


@model("dim_date_sol", DIM_DATE, stored=False)
def service_calendar(calendar: DataFrame) -> DataFrame:
    """Add ``sol_date``, the date of the applicable service outlet list."""
    freeze_date_expr = (
        f"if(week > 1, date_sub(eomonth, {FROZEN_DAYS_BEFORE_MONTH_END}), NULL)"
    )
    columns = ["year", "month", "eomonth", "week", "eoweek", "d_date", "is_last_week"]
    return calendar.selectExpr(
        *columns, f"if(is_last_week = 1, {freeze_date_expr}, d_date) AS sol_date"
    )


def dim_area(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the sales area dimension."""
    return Warehouse(spark, source_dir, **options).publish(areas)


def dim_region(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the sales region dimension, with names from the location hierarchy."""
    return Warehouse(spark, source_dir, **options).publish(regions)


def dim_channel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the sales channel dimension, including each channel's group."""
    return Warehouse(spark, source_dir, **options).publish(channels)


def dim_channel_group(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the channel group dimension."""
    return Warehouse(spark, source_dir, **options).publish(channel_groups)


def dim_subchannel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the dimension that maps outlet types to channels, and return it sorted."""
    published = Warehouse(spark, source_dir, **options).publish(subchannels)
    return published.orderBy("sub_channel_code", "trade_channel_name", "channel_code")


def dim_ranking(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the customer ranking dimension."""
    return Warehouse(spark, source_dir, **options).publish(rankings)


def dim_sku_group(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the product group dimension with flavor, brand and category."""
    return Warehouse(spark, source_dir, **options).publish(product_groups)


def dim_date_sol(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the fiscal calendar with the applicable service list date for each day."""
    return Warehouse(spark, source_dir, **options).publish(service_calendar)
