"""Audit version histories for issues that duplicate or drop fact rows downstream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routemart.functions.keys import END, START
from routemart.models import bridges, parties, products, sales_force
from routemart.operators.frames import explode_variants, union
from routemart.operators.intervals import with_prior_max_end
from routemart.plans import Warehouse, model
from routemart.settings import OPEN_END_DATE
from routemart.sources.catalog import ORG_CHART, USER_CHANGELOG

KEYED_MODELS = (
    parties.customer_versions,
    parties.vendor_versions,
    products.product_versions,
    sales_force.build_area_manager_versions,
    sales_force.build_territory_manager_versions,
    sales_force.build_route_versions,
    sales_force.build_rep_versions,
    bridges.route_bridge,
    bridges.vendor_bridge,
    bridges.three_way_bridge,
)

# Issue type -> SQL expression for its size, positive only when the interval has that issue.
INTERVAL_CHECKS = {
    "inverted": "datediff(start_date, end_date)",
    "conflict": "if(states > 1, states, 0)",
    "overlap": "if(reach IS NULL, 0, datediff(least(reach, end_date), start_date) + 1)",
    "gap": "if(start_date > end_date, 0, datediff(start_date, reach) - 1)",
}

# Org chart role -> (key column, attribute columns).
ORG_ROLES = {
    "asm": ("asm_code", ["asm_name"]),
    "tsm": ("tsm_code", ["tsm_name", "asm_code"]),
    "rep": ("sales_rep_code", ["sales_rep_name", "email", "tsm_code", "route_id_pace"]),
    "route": ("route_id", ["is_using", "channel", "target_new_customer", "region"]),
}


def find_invalid_keys(df: DataFrame) -> DataFrame:
    """Return null or duplicate surrogate keys, taking the first column as the key."""
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(F.col(df.columns[0]).alias("surrogate_key"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("surrogate_key IS NULL OR row_count > 1")
    )


@model("changelog_intervals", USER_CHANGELOG, stored=True)
def get_changelog_intervals(changelog: DataFrame) -> DataFrame:
    """Return each user's validity intervals with their distinct primary row count (``states``)."""
    primary_rows = changelog.filter("primaryindicator = '1'").distinct()
    closed_end = F.coalesce(END, F.lit(OPEN_END_DATE)).alias(END)
    return primary_rows.groupBy("userid", START, closed_end).agg(
        F.count("*").alias("states")
    )


@model("version_interval_audit", get_changelog_intervals)
def find_interval_issues(intervals: DataFrame) -> DataFrame:
    """Return one row for each issue found in a validity interval.

    ``reach`` is the maximum end date of a user's preceding intervals, ordered by start and end.
    It is computed separately over intervals with an earlier start and those with the same start,
    so neither window partition holds more than one row per day.
    """
    same_start_window = Window.partitionBy("userid", START).orderBy(END)
    valid_end = F.expr(f"if({START} <= {END}, {END}, NULL)")
    prior_max_ends = with_prior_max_end(intervals, ["userid"]).drop(END)
    with_prior_end = (
        intervals.join(prior_max_ends, ["userid", START], "left")
        .withColumn(
            "reach", F.greatest("_reach", F.lag(valid_end).over(same_start_window))
        )
        .withColumnsRenamed({START: "start_date", END: "end_date"})
    )
    checks = [
        {"issue": f"'{name}'", "size": f"bigint({size})"}
        for name, size in INTERVAL_CHECKS.items()
    ]
    issues = explode_variants(with_prior_end, *checks).filter("size > 0")
    return issues.select("userid", "start_date", "end_date", "issue", "size")


@model("org_chart_conflicts", ORG_CHART)
def find_role_conflicts(org_chart: DataFrame) -> DataFrame:
    roles = [
        {
            "role": f"'{role}'",
            "code": key_col,
            "state": f"array({', '.join(attribute_cols)})",
        }
        for role, (key_col, attribute_cols) in ORG_ROLES.items()
    ]
    return (
        explode_variants(org_chart, *roles)
        .filter("code IS NOT NULL")
        .groupBy("year", "month", "week", "role", "code")
        .agg(F.count_distinct("state").alias("states"))
        .filter("states > 1")
    )


def surrogate_key_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find null and duplicate surrogate keys in the dimension and bridge tables."""
    tables = Warehouse(spark, source_dir, **options).frames(*KEYED_MODELS)
    return union(
        *(
            find_invalid_keys(df).select(F.lit(keyed_model.name).alias("model"), "*")
            for keyed_model, df in zip(KEYED_MODELS, tables)
        )
    )


def version_interval_audit(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Find gaps and overlapping, conflicting or inverted intervals in the changelog."""
    return Warehouse(spark, source_dir, **options).frame(find_interval_issues)


def org_chart_conflicts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find managers, reps and routes with conflicting attributes within one org chart snapshot."""
    return Warehouse(spark, source_dir, **options).frame(find_role_conflicts)
