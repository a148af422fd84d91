from collections import Counter

from routemart.planning.exchanges import RebalancingPolicy
from routemart.planning.rebalancing import (
    count_planned_visits,
    rebalance,
    route_rebalancing,
    get_staffed_routes,
)
from routemart.sources.catalog import ORG_CHART, VISIT_PLAN_APPEND
from tests.support import DuckDBReference, to_multiset, data_dir, day, frame

OUTLETS_SCHEMA = (
    "territory string, customer_code string, visits int, route string, "
    "latitude double, longitude double"
)


def get_route_reassignments(spark, outlets, routes) -> dict:
    routes = frame(spark, "territory string, route string", routes)
    rows = rebalance(frame(spark, OUTLETS_SCHEMA, outlets), routes).collect()
    assert sorted(row.customer_code for row in rows) == sorted(
        outlet[1] for outlet in outlets
    )
    return {row.customer_code: row.to_route for row in rows if row.is_moved}


def test_reassigns_only_outlets_closest_to_underloaded_route(spark):
    outlets = [("T", f"west{n}", 4, "W", 10.0, 106 + n / 1000) for n in range(4)]
    outlets += [("T", f"stray{n}", 4, "W", 10.0, 106.09) for n in range(2)]
    outlets += [("T", "unlocated", 4, "W", None, None)]
    outlets += [("T", f"east{n}", 4, "E", 10.0, 106.1) for n in range(3)]
    outlets += [("next door", "alone", 1, "N", 10.0, 106.09)]
    outlets += [
        ("even", f"shop{n}", 1, "A" if n < 21 else "B", 11.0, 106.0) for n in range(40)
    ]
    routes = {(territory, route) for territory, _, _, route, _, _ in outlets}
    assert get_route_reassignments(spark, outlets, routes) == {
        "stray0": "E",
        "stray1": "E",
    }


def test_redistributes_outlets_from_single_route_to_empty_routes(spark):
    outlets = [("T", str(n), 1 + n % 2, "A", 10 + n / 1e5, 106.0) for n in range(4000)]
    loads = {"B": 0, "C": 0}
    for code, route in get_route_reassignments(
        spark, outlets, [("T", route) for route in "ABC"]
    ).items():
        loads[route] += 1 + int(code) % 2
    assert all(1800 <= load <= 2200 for load in loads.values())


def test_fills_empty_routes_swaps_outlets_and_flags_infeasible_territory(spark):
    outlets = [
        ("new", str(n), 4, "N0", 10 + n % 20 / 500, 106 + n // 20 / 500)
        for n in range(400)
    ]
    # Loads of 16 (8 + 8) and 12 (6 + 6) need a swap; no single move improves the balance.
    outlets += [
        ("swap", f"s{n}", 8 - n // 2 * 2, "AABB"[n], 10.0, 106.0) for n in range(4)
    ]
    outlets += [
        ("hopeless", "giant", 28, "G", 10.0, 106.0),
        ("hopeless", "h", 1, "H", 10.0, 106.0),
    ]
    # Two balanced routes, 20 km apart, each with one outlet located in the other's area.
    outlets += [
        ("tidy", f"t{n}", 4, "WE"[n % 2], 10.0, 106 + n % 2 / 5) for n in range(6)
    ]
    outlets += [
        ("tidy", "to east", 4, "W", 10.0, 106.2),
        ("tidy", "to west", 4, "E", 10.0, 106.0),
    ]
    routes = {(row[0], row[3]) for row in outlets} | {
        ("new", f"N{n}") for n in range(20)
    }
    routes = frame(spark, "territory string, route string", routes)
    rows = rebalance(frame(spark, OUTLETS_SCHEMA, outlets), routes).collect()

    loads = Counter()
    for row in rows:
        loads[row.to_route] += row.visits
    assert (
        all(72 <= loads[f"N{n}"] <= 88 for n in range(20))
        and loads["A"] == loads["B"] == 14
    )
    assert {row.territory for row in rows if not row.is_even} == {"hopeless"}
    territory_rows = [row for row in rows if row.territory == "tidy"]
    assert {row.customer_code for row in territory_rows if row.is_moved} == {
        "to east",
        "to west",
    }
    assert max(row.to_km for row in territory_rows) == 0


def test_ignores_records_published_or_exported_after_run_date(spark):
    route = {"year": 2021, "month": 1, "route_id": "R", "is_using": "Yes"}
    org_chart = [
        route | {"week": 1, "tsm_code": "then"},
        route | {"week": 3, "tsm_code": "later"},
    ]
    assert to_multiset(
        get_staffed_routes(frame(spark, ORG_CHART.schema, org_chart), day(13))
    ) == {("then", "R"): 1}

    plan = {
        "customerid": "1",
        "active": "1",
        "visitmonday": "1",
        "__export_date": day(0),
    }
    fortnightly_plan = plan | {"visitfriday": "1", "frequency": "2"}
    future_plan = plan | {"active": "0", "__export_date": day(14)}
    exports_df = frame(
        spark, VISIT_PLAN_APPEND.schema, [plan, plan, fortnightly_plan, future_plan]
    )
    assert to_multiset(count_planned_visits(exports_df, day(13), None)) == {
        ("001", 6): 1
    }
    assert count_planned_visits(exports_df, day(13), shelf_life_days=7).isEmpty()


def test_reduces_workload_imbalance_within_each_territory(spark):
    source_dir = data_dir("sf0.1")
    reference = DuckDBReference(source_dir)
    reference.register(route_rebalancing(spark, source_dir))
    assert (
        reference.rows(
            "SELECT customer_code FROM actual GROUP BY ALL HAVING count(*) > 1"
        )
        == []
    )
    assert not reference.rows(
        "FROM actual ANTI JOIN org_chart ON route_id = to_route AND tsm_code = territory"
    )
    [(moved_ratio, max_distance_km)] = reference.rows(
        "SELECT avg(is_moved), max(to_km * is_moved) FROM actual"
    )
    assert 0 < moved_ratio < 0.2 and max_distance_km <= RebalancingPolicy().max_reach_km

    deviations = reference.rows("""
        SELECT abs(before - avg(before) OVER territory), abs(after - avg(after) OVER territory)
        FROM (
            SELECT territory, route, sum(before) AS before, sum(after) AS after FROM (
                SELECT territory, from_route AS route, visits AS before, 0 AS after FROM actual
                UNION ALL SELECT territory, to_route, 0, visits FROM actual) GROUP BY ALL)
        WINDOW territory AS (PARTITION BY territory)""")
    imbalance_before, imbalance_after = map(sum, zip(*deviations))
    assert imbalance_after < 0.3 * imbalance_before

    territory_stats = reference.rows("""
        SELECT is_even, greatest(max(load) - avg(load), avg(load) - min(load)) / avg(load)
        FROM (SELECT territory, is_even, to_route, sum(visits) AS load FROM actual GROUP BY ALL)
        GROUP BY territory, is_even""")
    assert all(
        max_deviation < 0.100001
        for is_balanced, max_deviation in territory_stats
        if is_balanced
    )
    # About a sixth of these territories have a route too far from the others to exchange outlets.
    assert sum(is_balanced for is_balanced, _ in territory_stats) >= 0.8 * len(
        territory_stats
    )
    assert reference.rows("SELECT sum(to_km) < 1.05 * sum(from_km) FROM actual") == [
        (True,)
    ]
