"""Monthly sales mart aggregated by the area, channel and brand hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.measures import total_money, total_units
from routemart.models.lookups import channels, regions, subchannels
from routemart.models.parties import customer_versions
from routemart.models.products import product_versions
from routemart.models.sales import get_latest_lines
from routemart.models.star import unique_customer_versions, unique_product_versions
from routemart.operators.fiscal import MONTH_KEY, with_calendar
from routemart.operators.frames import prepare_for_skew_join
from routemart.operators.intervals import lookup_version
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE

MARKET_COLUMNS = ("area_code", "region_code", "channel_group_code", "channel_code")
BRAND_COLUMNS = ("product_brand_group_name", "product_brand_name")


def _join_lookup_max(
    df: DataFrame, lookup: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Left-join ``lookup``, taking the maximum of each column per key to avoid join fan-out."""
    max_per_key = lookup.groupBy(join_key).agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return df.join(prepare_for_skew_join(max_per_key), join_key, "left")


@model(
    "mart_markets",
    unique_customer_versions,
    customer_versions,
    regions,
    subchannels,
    channels,
    stored=True,
)
def markets(
    spans: DataFrame,
    customers: DataFrame,
    known_regions: DataFrame,
    outlet_types: DataFrame,
    known_channels: DataFrame,
) -> DataFrame:
    """Add the area and channel hierarchies to each customer's non-overlapping intervals."""
    spans = _join_lookup_max(
        spans, customers, "customer_code_sid", "region_code", "sub_channel_code"
    )
    spans = _join_lookup_max(spans, known_regions, "region_code", "area_code")
    spans = _join_lookup_max(spans, outlet_types, "sub_channel_code", "channel_code")
    return _join_lookup_max(spans, known_channels, "channel_code", "channel_group_code")


@model("mart_packs", unique_product_versions, product_versions, stored=True)
def packs(spans: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's brand, size in ml and units per case; invalid or zero numbers become null."""
    factor_columns = ("packsize", "bottle_convert")
    spans = _join_lookup_max(
        spans, products, "product_code_sid", *BRAND_COLUMNS, *factor_columns
    )
    for name in factor_columns:
        digits = F.when(F.col(name).rlike(r"\A[0-9]{1,6}\z"), F.col(name))
        spans = spans.withColumn(name, F.nullifzero(digits.cast("int")))
    return spans


@model("sales_volume_mart", get_latest_lines, markets, packs, DIM_DATE)
def volume_mart(
    lines: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    lines = with_calendar(lines, calendar, "order_date", *MONTH_KEY)
    lines = lookup_version(lines, customers, ["customer_code"], "order_date")
    lines = lookup_version(lines, products, ["product_code"], "order_date")
    # Divide at scale 19 so that intermediate rounding cannot affect the four-decimal result.
    cases_expr = "round(CAST(quantity AS decimal(31, 12)) / CAST(bottle_convert AS decimal(6)), 4)"
    litres_expr = "CAST(quantity AS decimal(19)) * packsize * 0.001"
    return lines.groupBy(*MONTH_KEY, *MARKET_COLUMNS, *BRAND_COLUMNS).agg(
        total_units("quantity").alias("quantity"),
        F.expr(
            "zeroifnull(sum(quantity) FILTER (WHERE is_gift = '1')) AS gift_quantity"
        ),
        F.expr(f"CAST(zeroifnull(sum({cases_expr})) AS decimal(38, 4)) AS cases"),
        F.expr(f"CAST(zeroifnull(sum({litres_expr})) AS decimal(38, 3)) AS litres"),
        total_money("nsr").alias("nsr"),
    )


def sales_volume_mart(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish monthly units, cases, litres and revenue by area, channel and brand."""
    return Warehouse(spark, source_dir, **options).publish(volume_mart)
