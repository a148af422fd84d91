"""Customer and vendor dimensions, built from a shared change log that is already versioned."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.dates import parse_compact_date
from routemart.functions.keys import END, START, VALIDITY, surrogate_key
from routemart.operators.intervals import drop_empty_intervals, resolve_overlaps
from routemart.operators.latest import get_latest_per_key
from routemart.operators.versions import find_state_intervals
from routemart.plans import Warehouse, model
from routemart.settings import HOME_MARKET, OPEN_END_DATE
from routemart.sources.catalog import MASTER_EXPORTS, USER_CHANGELOG

# Master data attributes that reports track over time, in version tie-break order.
CUSTOMER_ATTRIBUTES = (
    "region",
    "subchannel",
    "ranking",
    "routeid",
    "vendorid",
    "isactive",
)

# Out-of-range coordinates are swapped or mistyped, and (0, 0) means that none were recorded.
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"

_COLUMN_RENAMES = {
    "subchannel": "sub_channel_code",
    "ranking": "ranking_code",
    "region": "region_code",
    "keyaccount": "key_account",
    "housenumber": "house_number",
    "__active": "__is_active",
}
_STATUS_COLUMNS = ("isactive", "create_date", "change_date", "__is_active", *VALIDITY)
_CUSTOMER_COLUMNS = (
    *(
        "customer_code",
        "customer_name",
        "sub_channel_code",
        "ranking_code",
        "region_code",
    ),
    *(
        "country",
        "street",
        "suburb",
        "city",
        "house_number",
        "longitude",
        "latitude",
        *_STATUS_COLUMNS,
    ),
)
_VENDOR_COLUMNS = (
    *(
        "vendor_code",
        "vendor_name",
        "street",
        "suburb",
        "city",
        "region_code",
        "country",
    ),
    *(
        "key_account",
        "house_number",
        "category",
        "longitude",
        "latitude",
        *_STATUS_COLUMNS,
    ),
)


def get_party_records(changelog: DataFrame, role: str) -> DataFrame:
    """Return the home market's primary change log rows for ``role`` ('customer' or 'vendor').

    ``userid`` and ``username`` are renamed to ``<role>_code`` and ``<role>_name``, and null end
    dates default to ``OPEN_END_DATE``.
    """
    return (
        changelog.filter(
            f"primaryindicator = '1' AND country = '{HOME_MARKET}' AND is_{role} = '1'"
        )
        .withColumnsRenamed({"userid": f"{role}_code", "username": f"{role}_name"})
        .withColumn(END, F.coalesce(END, F.lit(OPEN_END_DATE)))
    )


def get_current_records(changelog: DataFrame, role: str, run_date: date) -> DataFrame:
    """Return the active versions for ``role`` that are valid on ``run_date``."""
    is_valid_on_run_date = F.lit(run_date).between(F.col(START), F.col(END))
    return (
        get_party_records(changelog, role)
        .filter("isactive = '1'")
        .filter(is_valid_on_run_date)
    )


def get_current_sites(changelog: DataFrame, role: str, run_date: date) -> DataFrame:
    """Return the current records that have valid coordinates."""
    return get_current_records(changelog, role, run_date).filter(HAS_VALID_COORDINATES)


def _build_dimension(
    changelog: DataFrame,
    role: str,
    columns: tuple[str, ...],
    unpublished: tuple[str, ...],
) -> DataFrame:
    """Return one row per distinct log entry; ``unpublished`` columns are used only to deduplicate."""
    date_columns = {
        "create_date": parse_compact_date("createdate"),
        "change_date": parse_compact_date("changedate"),
    }
    records = (
        get_party_records(changelog, role)
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumns(date_columns)
    )
    sid = surrogate_key(f"{role}_code").alias(f"{role}_code_sid")
    return records.select(*columns, *unpublished).distinct().select(sid, *columns)


@model("dim_customer", USER_CHANGELOG, stored=True)
def customer_versions(changelog: DataFrame) -> DataFrame:
    return _build_dimension(
        changelog, "customer", _CUSTOMER_COLUMNS, unpublished=("routeid",)
    )


@model("dim_vendor", USER_CHANGELOG, stored=True)
def vendor_versions(changelog: DataFrame) -> DataFrame:
    return _build_dimension(
        changelog, "vendor", _VENDOR_COLUMNS, unpublished=("province", "routeid")
    )


@model("customer_revisions", USER_CHANGELOG)
def customer_revisions(changelog: DataFrame) -> DataFrame:
    """Deduplicate by customer and start date, preferring the latest end, then highest attributes."""
    versions = drop_empty_intervals(get_party_records(changelog, "customer"))
    return get_latest_per_key(
        versions, ["customer_code", START], [END, *CUSTOMER_ATTRIBUTES]
    )


@model("customer_timeline", customer_revisions, stored=True)
def customer_timeline(revisions: DataFrame) -> DataFrame:
    """Return customer master data as non-overlapping intervals; later versions take precedence.

    Unlike ``dim_customer``, the result can be joined to a fact table without fan-out.
    """
    versions = revisions.withColumn("version_start", F.col(START))
    return resolve_overlaps(
        versions, ["customer_code"], ["version_start", *CUSTOMER_ATTRIBUTES]
    )


@model("customer_history_as_known", MASTER_EXPORTS)
def known_customer_versions(log: DataFrame) -> DataFrame:
    """Build bitemporal history; an export replaces all of a user's versions, possibly with none."""
    exports = log.select("user_changelog.*", "export_date", "is_deleted")
    exports = exports.dropna(subset=["userid", START])
    columns = (*_CUSTOMER_COLUMNS, "export_date")
    versions = _build_dimension(
        exports.filter("NOT is_deleted <=> '1'"), "customer", columns, unpublished=()
    )
    export_events = exports.withColumnRenamed("userid", "customer_code")
    return find_state_intervals(
        versions, export_events, ["customer_code"], "export_date"
    ).select(
        "customer_code_sid",
        *_CUSTOMER_COLUMNS,
        F.col("first_day").alias("known_from"),
        F.coalesce(F.date_sub("next_day", 1), F.lit(OPEN_END_DATE)).alias("known_to"),
    )


def dim_customer(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD Type 2 customer dimension."""
    return Warehouse(spark, source_dir, **options).publish(customer_versions)


def dim_vendor(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the SCD Type 2 vendor dimension."""
    return Warehouse(spark, source_dir, **options).publish(vendor_versions)


def customer_history_as_known(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish bitemporal customer history: when each version was valid and when it was known.

    Filtering on a date between ``known_from`` and ``known_to`` gives ``dim_customer`` as of that date.
    """
    return Warehouse(spark, source_dir, **options).publish(known_customer_versions)
