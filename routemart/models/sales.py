"""Latest order lines, joined to the dimension versions and bridges valid on their order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.dates import parse_day_first_date
from routemart.functions.keys import VALIDITY
from routemart.models.bridges import route_bridge, vendor_bridge
from routemart.models.parties import customer_versions
from routemart.models.products import product_versions
from routemart.operators.fiscal import MONTH_KEY, with_calendar
from routemart.operators.frames import repartition_without_coalescing
from routemart.operators.intervals import (
    merge_intervals,
    lookup_version,
    overlap_join,
    temporal_left_join,
)
from routemart.operators.latest import get_latest_per_key
from routemart.operators.versions import select_version_keys
from routemart.plans import Warehouse, model
from routemart.sources.catalog import DIM_DATE, SALES_DATA

# Order codes are reused, so the order key also includes the customer and vendor.
ORDER_KEY = ("order_no", "customer_code", "vendor_code")
ITEM_KEY = (*ORDER_KEY, "product_code", "is_gift")
# The exports have no line number, so quantity distinguishes lines for the same product.
LINE_KEY = (*ITEM_KEY, "quantity")
LINE_ATTRIBUTES = (
    "order_date",
    "settle_date",
    "invoice_code",
    "invoice_date",
    "nsr",
    "export_date",
)
# Prefer the latest export, breaking ties by settlement and invoicing progress.
RECENCY_COLUMNS = (
    "export_date",
    "settle_date",
    "invoice_date",
    "invoice_code",
    "order_date",
    "nsr",
)

BRIDGE_CODES = ("rel_customer_vendor_code", "rel_customer_route_code")
_CODED_LINE_COLUMNS = (
    *("order_date", "settle_date", "order_no"),
    *("customer_code", "sku_group_code", "product_code", "quantity", "nsr"),
)


def normalize_sales_exports(exports: DataFrame) -> DataFrame:
    """Rename export columns to match the warehouse schema and parse the date columns."""
    column_mapping = {
        "order_code": "order_no",
        "sku_code": "product_code",
        "isgift": "is_gift",
        "quantity_sold": "quantity",
        "settlement_date": "settle_date",
        "net_revenue": "nsr",
        "__export_date": "export_date",
    }
    parsed_dates = {
        name: parse_day_first_date(name)
        for name in ("order_date", "settle_date", "invoice_date")
    }
    return exports.withColumnsRenamed(column_mapping).withColumns(parsed_dates)


def filter_purchases(exports: DataFrame) -> DataFrame:
    """Return normalized rows with a customer code, a positive quantity and a valid order date."""
    purchases = normalize_sales_exports(exports).filter(
        "customer_code IS NOT NULL AND quantity > 0"
    )
    return purchases.filter("order_date IS NOT NULL")


def filter_paid_items(exports: DataFrame) -> DataFrame:
    """Return normalized non-gift rows with a product code and a positive quantity."""
    items = normalize_sales_exports(exports)
    return items.filter("product_code IS NOT NULL AND quantity > 0 AND is_gift = '0'")


@model("sales_latest_lines", SALES_DATA)
def get_latest_lines(exports: DataFrame) -> DataFrame:
    latest_lines = get_latest_per_key(
        normalize_sales_exports(exports), LINE_KEY, RECENCY_COLUMNS
    )
    return latest_lines.select(*LINE_KEY, *LINE_ATTRIBUTES)


@model("sales_corrected_lines", get_latest_lines)
def apply_quantity_corrections(lines: DataFrame) -> DataFrame:
    """Keep the latest line per item, with the number of distinct quantities seen.

    The input is unique per item and quantity, so no distinct count is needed.
    """
    quantity_count = F.count("quantity").alias("quantities_seen")
    latest_lines = get_latest_per_key(
        lines, ITEM_KEY, [*RECENCY_COLUMNS, "quantity"], quantity_count
    )
    return latest_lines.select(*LINE_KEY, *LINE_ATTRIBUTES, "quantities_seen")


@model(
    "customer_bridge_spans", customer_versions, vendor_bridge, route_bridge, stored=True
)
def build_customer_bridge_intervals(
    customers: DataFrame, vendors: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build validity intervals for each customer's pairs of vendor and route bridge codes."""
    surrogate_key = "customer_code_sid"
    intervals = select_version_keys(customers, "customer_code")
    for bridge, code_col in zip((vendors, routes), BRIDGE_CODES):
        intervals = temporal_left_join(
            intervals,
            bridge.select(surrogate_key, code_col, *VALIDITY),
            [surrogate_key],
        )
    return intervals.drop(surrogate_key).distinct()


# Materialize the lines so they are deduplicated while the dimensions build and reports can reuse them.
@model(
    "attributed_sales_lines",
    get_latest_lines.as_stored(),
    build_customer_bridge_intervals,
    product_versions,
)
def join_line_dimensions(
    lines: DataFrame, bridges: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join lines to every bridge pair and product version valid on the order date."""
    products = select_version_keys(products, "product_code", "sku_group_code")
    # Join the long bridge codes last so that neither lookup shuffles them with the lines.
    with_products = lookup_version(lines, products, ["product_code"], "order_date")
    with_bridges = lookup_version(
        with_products, bridges, ["customer_code"], "order_date"
    )
    return with_bridges.drop("vendor_code", "export_date")


@model("int_sales_settled", join_line_dimensions)
def build_settled_sales(lines: DataFrame) -> DataFrame:
    header_cols = ["order_no", *BRIDGE_CODES, "order_date", "settle_date"]
    header_cols += ["invoice_code", "invoice_date"]
    settled = lines.select(
        *header_cols, "product_code_sid", "quantity", "nsr", "is_gift"
    )
    # Partition by order so that repeated header values compress well in the shuffle.
    return repartition_without_coalescing(
        settled, "order_no", "order_date", *BRIDGE_CODES
    ).distinct()


@model("fact_sales_settled", build_settled_sales)
def select_order_headers(sales: DataFrame) -> DataFrame:
    date_cols = ["order_date", "settle_date", "invoice_date"]
    return sales.select(
        *BRIDGE_CODES, "order_no", "invoice_code", *date_cols
    ).distinct()


@model("detailed_sales_product", build_settled_sales)
def select_order_details(sales: DataFrame) -> DataFrame:
    return sales.select("order_no", "product_code_sid", "quantity", "nsr", "is_gift")


@model("customer_supply_spans", customer_versions, vendor_bridge, stored=True)
def build_supply_intervals(customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Build customer validity intervals, with ``is_supplied`` flagging those with any vendor."""
    surrogate_key = "customer_code_sid"
    is_supplied = F.isnotnull("rel_customer_vendor_code").alias("is_supplied")
    versions = customers.select("customer_code", surrogate_key, *VALIDITY)
    intervals = temporal_left_join(
        versions, vendors.select(surrogate_key, is_supplied, *VALIDITY), [surrogate_key]
    )
    return merge_intervals(intervals, ["customer_code", "is_supplied"])


@model("product_group_spans", product_versions, stored=True)
def build_product_group_intervals(products: DataFrame) -> DataFrame:
    """Merge product versions into validity intervals per product and group."""
    return merge_intervals(products, ["product_code", "sku_group_code"])


@model("further_group_spans", build_product_group_intervals, stored=True)
def build_secondary_group_intervals(spans: DataFrame) -> DataFrame:
    """Find the intervals in which secondary group memberships fan out a product's lines.

    Every group except the one with the lowest code is secondary. Nulls sort first.
    """
    other_groups = spans.withColumnRenamed("sku_group_code", "_other")
    group_pairs = overlap_join(
        spans.dropna(subset=["sku_group_code"]), other_groups, ["product_code"]
    )
    return group_pairs.filter("_other IS NULL OR _other < sku_group_code").drop(
        "_other"
    )


@model(
    "coded_sales_lines",
    get_latest_lines,
    build_supply_intervals,
    build_product_group_intervals,
)
def resolve_line_codes(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add product groups and null out customer and product codes unmatched on the order date.

    A customer needs a vendor bridge and a product needs a version. Any match is sufficient, so the
    lookups use merged intervals without surrogate keys. The result is not deduplicated.
    """
    listings = products.withColumn("is_listed", F.lit(True))
    with_groups = lookup_version(lines, listings, ["product_code"], "order_date")
    with_customers = lookup_version(
        with_groups, customers, ["customer_code"], "order_date"
    )
    validated_codes = {
        "customer_code": F.expr("if(is_supplied, customer_code, NULL)"),
        "product_code": F.expr("if(is_listed, product_code, NULL)"),
    }
    return with_customers.withColumns(validated_codes).select(*_CODED_LINE_COLUMNS)


@model("sales_enriched", resolve_line_codes, DIM_DATE)
def enrich_sales(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate the resolved lines and add the fiscal month and week of the order date."""
    fiscal_cols = [*MONTH_KEY, "week", "eoweek"]
    resolved = lines.select(*_CODED_LINE_COLUMNS)
    resolved = repartition_without_coalescing(
        resolved, "order_no", "order_date", "customer_code"
    ).distinct()
    enriched = with_calendar(resolved, calendar, "order_date", *fiscal_cols, how="left")
    return enriched.select(*fiscal_cols, *resolved.columns)


def deduplicate_customer_product_sales(lines: DataFrame) -> DataFrame:
    """Deduplicate resolved or enriched lines across product groups, dropping null customers."""
    return lines.filter("customer_code IS NOT NULL").drop("sku_group_code").distinct()


def sales_latest_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the latest record for each order line in the append-only export log."""
    return Warehouse(spark, source_dir, **options).frame(get_latest_lines)


def sales_corrected_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the latest order lines with quantity corrections applied."""
    return Warehouse(spark, source_dir, **options).frame(apply_quantity_corrections)


def int_sales_settled(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the latest order lines with product and bridge versions as of the order date."""
    return Warehouse(spark, source_dir, **options).publish(build_settled_sales)


def fact_sales_settled(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the order header fact table with bridge codes, invoice and settlement details."""
    return Warehouse(spark, source_dir, **options).publish(select_order_headers)


def detailed_sales_product(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the order line fact table with product version, quantity and net revenue."""
    return Warehouse(spark, source_dir, **options).publish(select_order_details)


def sales_enriched(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return sales with customer, product and group natural keys and fiscal calendar columns."""
    return Warehouse(spark, source_dir, **options).frame(enrich_sales)
