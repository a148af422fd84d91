"""Test the ranking, graph, proximity and itemset operators against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from routemart.operators.components import connected_components
from routemart.operators.itemsets import find_frequent_itemsets
from routemart.operators.proximity import nearest, find_proximity_edges
from routemart.operators.ranking import with_running_totals
from tests.support import to_multiset, frame

POINTS_SCHEMA = "id string, latitude double, longitude double"


def haversine_km(point_a: tuple, point_b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point[1:]) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def components(edges) -> dict:
    component_by_node = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def make_random_points(
    rng, prefix: str, count: int, latitude: float, longitude: float, stddev: float
) -> list:
    return [
        (
            f"{prefix}{rng.randrange(10 * count)}",
            min(rng.gauss(latitude, stddev), 90.0),
            (rng.gauss(longitude, stddev) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, sql_conf):
    sql_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randint(1, 3))
        for n in range(400)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda r: (-r[2], r[1])
        )
        values = [value for _, _, value in group_rows]
        expected += [
            (row[1], rank, sum(values[:rank]), sum(values))
            for rank, row in enumerate(group_rows, 1)
        ]
    ranked_df = with_running_totals(
        frame(spark, "g string, n int, v int", rows),
        ["g"],
        [F.desc("v"), F.asc("n")],
        place=F.lit(1),
        held=F.col("v"),
    )
    assert to_multiset(
        ranked_df.select("n", "place", "held", "held_overall")
    ) == to_multiset(expected)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(900, 990)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    edges += [(700, 700), (701, None), *edges[:5]]
    components_df = connected_components(frame(spark, "a int, b int", edges), "a", "b")
    assert to_multiset(components_df) == to_multiset(components(edges).items())


@pytest.mark.parametrize("capacity", [6, 1000])
def test_nearest_neighbor_handles_dense_clusters_pole_and_antimeridian(spark, capacity):
    rng = random.Random(3)
    clusters = [(10, 106, 0.3), (10.1, 106.1, 0.002), (0, 180, 0.2), (89.8, 0, 0.05)]
    queries = [
        p
        for i, cluster in enumerate(clusters)
        for p in make_random_points(rng, f"s{i}-", 40, *cluster)
    ]
    targets = [
        p
        for i, cluster in enumerate(clusters)
        for p in make_random_points(rng, f"t{i}-", 30, *cluster)
    ]
    targets += (
        [(f"twin{n}", 10.05, 106.05) for n in range(20)] + queries[:10] + targets[:3]
    )
    queries += [
        ("twin0", 10.05, 106.05),
        ("twin7", 10.05, 106.05),
        ("far", -40.0, 20.0),
    ]
    expected = {}
    for query in queries:
        for target in targets:
            if (
                query[0] != target[0]
                and (candidate := (haversine_km(query, target), target[0]))[0] <= 25
            ):
                expected[query[0]] = min(expected.get(query[0], candidate), candidate)

    result = nearest(
        frame(spark, POINTS_SCHEMA, queries),
        frame(spark, POINTS_SCHEMA, targets),
        25,
        (),
        capacity,
    )
    result = result.collect()
    assert {row.id: row.nearest_id for row in result} == {
        k: target_id for k, (_, target_id) in expected.items()
    }
    assert all(
        row.distance_km == pytest.approx(expected[row.id][0], abs=1e-9)
        for row in result
    )


def test_proximity_edges_are_sparse_and_preserve_connected_components(spark):
    rng = random.Random(4)
    points = make_random_points(rng, "mall", 300, 21, 105, 0.0001) + make_random_points(
        rng, "st", 150, 21, 105, 0.002
    )
    points += make_random_points(rng, "edge", 30, -16, 180, 0.0007) + points[:5]
    nearby_pairs = [
        (a[0], b[0]) for a, b in combinations(points, 2) if haversine_km(a, b) <= 0.05
    ]
    edges = find_proximity_edges(frame(spark, POINTS_SCHEMA, points), 0.05).collect()
    assert components(edges) == components(nearby_pairs)
    assert len(edges) < len(nearby_pairs) / 10


def test_frequent_itemsets_respect_max_size_with_large_repeated_basket(spark):
    rng = random.Random(5)
    baskets = [set(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(60)]
    baskets += [set("abcdefghijklmn")] * 4 + [{"a", *map(str, range(500))}]
    expected_support = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3, 4)
        for items in combinations(sorted(filter(str.isalpha, basket)), size)
    )
    rows = [
        (basket_id or None, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        frame(spark, "n int, item string", rows), ["n"], "item", 4, 4
    )
    assert to_multiset(
        (tuple(items), n) for items, n in itemsets_df.collect()
    ) == to_multiset((items, n) for items, n in expected_support.items() if n >= 4)
