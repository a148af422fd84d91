"""Balance visit workloads across each territory manager's routes.

A local search moves or swaps outlets for routes that are out of tolerance, lowest cost first, until
the balance stops improving. Outlets much closer to another route are then reassigned where workloads
allow. The search runs on lots rather than individual outlets: each route's outlets are bucketed by
visit count and by ring and sector around the route centre, so the task size for a territory is
bounded by its number of routes.
"""

import math
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemart.functions.geo import great_circle_km
from routemart.functions.keys import END, START
from routemart.models.parties import HAS_VALID_COORDINATES, get_current_records
from routemart.models.visits import WEEKDAY_FLAGS, normalize_plan_exports
from routemart.operators.fiscal import fiscal_week
from routemart.operators.frames import prepare_for_skew_join, union
from routemart.operators.latest import get_latest_per_key
from routemart.operators.ranking import with_running_totals
from routemart.planning.exchanges import RebalancingPolicy, Territory
from routemart.plans import Warehouse, model
from routemart.sources.catalog import ORG_CHART, USER_CHANGELOG, VISIT_PLAN_APPEND
from routemart.sources.scratch import materialize
from routemart.workers import ship_package

SECTORS = 16
# Radius of the innermost ring; each subsequent ring has 1.5 times the previous radius.
INNER_RING_KM = 0.1

_LOT_KEY = ["route", "lot", "visits"]
_COORDINATE_COLUMNS = ("latitude", "longitude")


@model("staffed_routes", ORG_CHART, stored=True)
def get_staffed_routes(org_chart: DataFrame, run_date: date) -> DataFrame:
    """Return active routes and their territories for the latest month published by the run date."""
    published = org_chart.where(f"(year, month, week) <= {fiscal_week(run_date)}")
    month_index = F.expr("year * 12 + month")
    latest_month = published.where(
        month_index == published.agg(F.max(month_index)).scalar()
    )
    routes = get_latest_per_key(
        latest_month, ["route_id"], ["week", "is_using", "tsm_code"]
    )
    active_routes = routes.where("is_using = 'Yes'").dropna()
    return active_routes.selectExpr("tsm_code AS territory", "route_id AS route")


def count_planned_visits(
    exports: DataFrame, run_date: date, shelf_life_days: int | None
) -> DataFrame:
    """Count each customer's visit days per four weeks from the active plans in its latest export."""
    plans = normalize_plan_exports(exports).where(F.col("d_date") <= run_date)
    if shelf_life_days is not None:
        plans = plans.where(
            F.col("d_date") >= run_date - timedelta(days=shelf_life_days)
        )
    day_mask = " + ".join(
        f"if({name} = '1', {1 << n}, 0)" for n, name in enumerate(WEEKDAY_FLAGS)
    )
    frequency = "if(frequency IN ('2', '4'), int(frequency), 1)"
    start_week = (
        "if(starting_week_visit IN ('2', '3', '4'), int(starting_week_visit), 1)"
    )
    week_mask = " + ".join(
        f"if(({n + 1} - {start_week}) % {frequency} = 0, {1 << 7 * n}, 0)"
        for n in range(4)
    )
    visits = F.expr(
        f"bit_count(bit_or(if(active = '1', ({day_mask}) * ({week_mask}), 0))) AS visits"
    )
    visits_per_export = plans.groupBy("customer_code", "d_date").agg(visits)
    return visits_per_export.groupBy("customer_code").agg(
        F.max_by("visits", "d_date").alias("visits")
    )


def get_visited_outlets(
    visits: DataFrame, changelog: DataFrame, routes: DataFrame, run_date: date
) -> DataFrame:
    """Return active outlets on staffed routes that have at least one planned visit."""
    sites = get_current_records(changelog, "customer", run_date).selectExpr(
        *("customer_code", START, END, "routeid AS route"),
        *(
            f"if({HAS_VALID_COORDINATES}, {name}, NULL) AS {name}"
            for name in _COORDINATE_COLUMNS
        ),
    )
    return (
        get_latest_per_key(
            sites, ["customer_code"], [START, END, "route", *_COORDINATE_COLUMNS]
        )
        .join(visits.where("visits > 0"), "customer_code")
        .join(routes, "route")
        .select("territory", "customer_code", "visits", "route", *_COORDINATE_COLUMNS)
    )


def rebalance(
    outlets: DataFrame,
    routes: DataFrame,
    policy: RebalancingPolicy = RebalancingPolicy(),
) -> DataFrame:
    """Assign each outlet a ``to_route`` and flag territories that end up balanced (``is_even``).

    ``from_km`` is the distance to the original route's centre before rebalancing, and ``to_km`` is
    the distance to the new route's centre afterwards. Outlets without coordinates are not moved.
    A territory remains unbalanced only if no single move or swap within range improves it, such as
    when one outlet's visits exceed the mean route workload.
    """
    outlets = materialize(
        _assign_lots(_with_distance(materialize(outlets), "route", "from_km"))
    )
    lots = outlets.groupBy("territory", *_LOT_KEY).agg(
        F.count("*").alias("outlets"),
        *(F.round(F.avg(name), 7).alias(name) for name in _COORDINATE_COLUMNS),
    )
    centres = routes.join(
        _compute_route_centres(outlets, "route").toDF("route", *_COORDINATE_COLUMNS),
        "route",
        "left",
    )

    def optimize_territory(pdf: pd.DataFrame) -> pd.DataFrame:
        territory = Territory(pdf, policy)
        territory.improve()
        return territory.transfers()

    ship_package(outlets.sparkSession)
    schema = (
        "route string, lot int, visits int, to_route string, outlets long, skipped long"
    )
    transfers = (
        union(lots, centres)
        .fillna(0, ["lot", "visits", "outlets"])
        .groupBy("territory")
        .applyInPandas(optimize_territory, schema)
        .selectExpr(
            *_LOT_KEY,
            "to_route",
            "explode(sequence(skipped + 1, skipped + outlets)) AS seat",
        )
    )
    numbered_outlets = with_running_totals(
        outlets, _LOT_KEY, [F.col("customer_code")], seat=F.lit(1)
    )
    plan = numbered_outlets.join(transfers, [*_LOT_KEY, "seat"], "left")
    plan = materialize(plan.withColumn("to_route", F.coalesce("to_route", "route")))
    return (
        _with_distance(plan.drop("north", "east"), "to_route", "to_km")
        .join(_check_workload_balance(plan, routes, policy.tolerance), "territory")
        .selectExpr(
            *(
                "territory",
                "customer_code",
                "visits",
                "route AS from_route",
                "to_route",
            ),
            *("int(route != to_route) AS is_moved", "from_km", "to_km", "is_even"),
        )
    )


def _compute_route_centres(outlets: DataFrame, route_col: str) -> DataFrame:
    """Compute route centres as median coordinates, which are robust to a few mislocated outlets."""
    median_lat, median_lon = (
        F.percentile_approx(name, 0.5) for name in _COORDINATE_COLUMNS
    )
    return prepare_for_skew_join(
        outlets.groupBy(route_col).agg(
            median_lat.alias("north"), median_lon.alias("east")
        )
    )


def _with_distance(outlets: DataFrame, route_col: str, output_col: str) -> DataFrame:
    with_centres = outlets.join(_compute_route_centres(outlets, route_col), route_col)
    return with_centres.withColumn(
        output_col, great_circle_km(*_COORDINATE_COLUMNS, "north", "east")
    )


def _assign_lots(outlets: DataFrame) -> DataFrame:
    ring = F.ceil(F.log(1.5, F.greatest(F.col("from_km") / INNER_RING_KM, F.lit(1))))
    bearing = F.expr("atan2(latitude - north, longitude - east)")
    sector = F.pmod(F.floor(bearing * SECTORS / math.tau), F.lit(SECTORS))
    return outlets.withColumn(
        "lot", F.coalesce(ring * SECTORS + sector, F.lit(-1)).cast("int")
    )


def _check_workload_balance(
    plan: DataFrame, routes: DataFrame, tolerance: float
) -> DataFrame:
    workloads = (
        union(plan.selectExpr("territory", "to_route AS route", "visits"), routes)
        .groupBy("territory", "route")
        .agg(F.zeroifnull(F.sum("visits")).alias("load"))
    )
    max_deviation = F.expr("greatest(max(load) - avg(load), avg(load) - min(load))")
    is_balanced = F.round(max_deviation - tolerance * F.avg("load"), 9) <= 0
    return prepare_for_skew_join(
        workloads.groupBy("territory").agg(is_balanced.cast("int").alias("is_even"))
    )


def route_rebalancing(
    spark: SparkSession,
    source_dir: str,
    policy: RebalancingPolicy = RebalancingPolicy(),
    plan_shelf_life_days: int | None = None,
    **options,
) -> DataFrame:
    """Propose a route for every visited outlet to balance workloads within each territory.

    An outlet's workload comes from its latest plans as of the run date, regardless of their age.
    If ``plan_shelf_life_days`` is set, plans expire after that many days without an export.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    plans, changelog, routes = warehouse.frames(
        VISIT_PLAN_APPEND, USER_CHANGELOG, get_staffed_routes
    )
    visits = count_planned_visits(plans, warehouse.run_date, plan_shelf_life_days)
    return rebalance(
        get_visited_outlets(visits, changelog, routes, warehouse.run_date),
        routes,
        policy,
    )
