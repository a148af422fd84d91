"""Progress towards the assortment targets, with every quantity counted exactly once.

Each customer profile is evaluated independently, so neither a second route nor a duplicate rule
can inflate a total or turn a pass into a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.keys import START
from routemart.functions.measures import flag
from routemart.models.attainment import (
    STRETCH,
    assessment_stretches,
    one_day_stretches,
    rule_matches,
)
from routemart.models.rules import GROUP, SEGMENT, groups_per_segment, required_groups
from routemart.models.service import PROFILE_COLUMNS, build_service_list
from routemart.models.to_date import compute_group_mtd
from routemart.operators.fiscal import explode_days
from routemart.operators.intervals import lookup_version
from routemart.plans import Warehouse, model
from routemart.sources.catalog import ASSESSMENT_CONDITION_MAPPING

_GROUP_GRAIN = (*STRETCH, *PROFILE_COLUMNS, SEGMENT, GROUP)
_IS_RULE_MET = "quantity >= item_minimum"
_IS_GROUP_PASSED = "counted_qty >= met_minimum"


def _aggregate_group_totals(met_rules: DataFrame) -> DataFrame:
    return (
        met_rules.groupBy(*_GROUP_GRAIN, "sku_group_code", "quantity")
        .agg(F.min("group_minimum").alias("met_minimum"))
        .groupBy(*_GROUP_GRAIN)
        .agg(
            F.sum("quantity").alias("counted_qty"),
            F.count("*").alias("met_items"),
            F.min("met_minimum").alias("met_minimum"),
        )
    )


def compute_group_progress(
    profiles: DataFrame, steps: DataFrame, mapping: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute each profile's progress in every required group, including groups with no sales.

    A rule is met when its product group reaches the rule's own minimum. ``counted_qty`` sums the
    quantities of product groups with a met rule, ``met_items`` counts them, and the group
    ``passes`` when the sum reaches ``met_minimum``, the lowest group minimum among the met rules.
    """
    group_totals = _aggregate_group_totals(
        rule_matches(profiles, steps, mapping).filter(_IS_RULE_MET)
    )
    valid_groups = groups.dropna(subset=[SEGMENT, GROUP])
    return (
        lookup_version(profiles, valid_groups, PROFILE_COLUMNS, START, "inner")
        .join(group_totals, [*_GROUP_GRAIN], "left")
        .withColumn("passes", flag(_IS_GROUP_PASSED))
        .fillna(0, ["counted_qty", "met_items"])
    )


@model("profile_stretches", assessment_stretches, stored=True)
def get_profile_intervals(stretches: DataFrame) -> DataFrame:
    return stretches.select(*STRETCH, *PROFILE_COLUMNS).distinct()


@model(
    "segment_progress",
    get_profile_intervals,
    compute_group_mtd,
    ASSESSMENT_CONDITION_MAPPING,
    required_groups,
)
def segment_progress(
    profiles: DataFrame, steps: DataFrame, mapping: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count required and passed groups per interval, profile and segment.

    A profile that meets no rule is kept as one row with null match columns. This avoids joining to
    a row per required group, so each customer-month is evaluated without an additional shuffle.
    """
    is_qualifying = F.expr(f"{_IS_RULE_MET} AND {GROUP} IS NOT NULL")
    match_columns = (SEGMENT, GROUP, "sku_group_code", "quantity")
    matches = rule_matches(profiles, steps, mapping, "left")
    group_totals = _aggregate_group_totals(
        matches.withColumns({c: F.when(is_qualifying, F.col(c)) for c in match_columns})
    )
    # A segment appears in the array once per passed group.
    passed_segments = F.expr(
        f"collect_list(if({_IS_GROUP_PASSED}, {SEGMENT}, NULL)) AS _passes"
    )
    profile_results = group_totals.groupBy(*STRETCH, *PROFILE_COLUMNS).agg(
        passed_segments
    )
    required_counts = groups_per_segment(groups.dropna(subset=[SEGMENT, GROUP]))
    passed_count = F.expr(
        f"bigint(size(_passes) - size(array_remove(_passes, {SEGMENT})))"
    )
    return (
        lookup_version(
            profile_results, required_counts, PROFILE_COLUMNS, START, "inner"
        )
        .withColumnRenamed("required", "groups_required")
        .withColumn("groups_passed", passed_count)
        .drop("_passes")
        .withColumn("is_pass_segment", flag("groups_passed = groups_required"))
    )


@model("achieve_segment_count_once", segment_progress)
def daily_segment_progress(progress: DataFrame) -> DataFrame:
    score_columns = ["groups_required", "groups_passed", "is_pass_segment"]
    return explode_days(progress).select(
        "d_date", "customer_code", *PROFILE_COLUMNS, SEGMENT, *score_columns
    )


def to_daily_profile_intervals(service: DataFrame) -> DataFrame:
    """Return the distinct profiles in the service rows as single-day intervals."""
    return get_profile_intervals(one_day_stretches(service))


@model("week_end_profiles", build_service_list, stored=True)
def get_week_end_profiles(service: DataFrame) -> DataFrame:
    return to_daily_profile_intervals(service.filter("d_date = eoweek"))


@model(
    "attainment_shortfall",
    get_week_end_profiles,
    compute_group_mtd,
    ASSESSMENT_CONDITION_MAPPING,
    required_groups,
)
def compute_shortfalls(
    profiles: DataFrame, steps: DataFrame, mapping: DataFrame, groups: DataFrame
) -> DataFrame:
    failing_groups = compute_group_progress(profiles, steps, mapping, groups).filter(
        "passes = 0"
    )
    return failing_groups.selectExpr(
        f"{START} AS d_date",
        "customer_code",
        *PROFILE_COLUMNS,
        SEGMENT,
        GROUP,
        "counted_qty",
        "coalesce(met_minimum, lowest_minimum) AS required_qty",
        "required_qty - least(counted_qty, required_qty) AS missing_qty",
        "listed_items - met_items AS unmet_sku_groups",
    )


def achieve_segment_count_once(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Score every required segment per served customer and day, without double counting."""
    return Warehouse(spark, source_dir, **options).frame(daily_segment_progress)


def attainment_shortfall(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each served customer's failing groups and their shortfalls at the end of each week."""
    return Warehouse(spark, source_dir, **options).frame(compute_shortfalls)
