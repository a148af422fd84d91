"""Exact proximity searches that avoid all-pairs comparisons in dense areas.

Points are rows with an ``id``, a ``latitude`` and a ``longitude``; an id may have several points.
They are indexed in a 3D grid, so every candidate pair comes from an equi-join on a grid cell.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.functions.geo import great_circle_km, to_cartesian_km
from routemart.operators.frames import prepare_for_skew_join, union
from routemart.sources.scratch import materialize

# Maximum number of targets in a cell for a query point to be compared with all of them.
CELL_CAPACITY = 64

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("id", "latitude", "longitude")
_SUBDIVISION = 4
# A micrometre: more than the rounding error of a position, less than any meaningful distance.
_TOLERANCE_KM = 1e-9


def nearest(
    query_points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the ``nearest_id`` within the radius and its ``distance_km`` for each query id.

    Only targets with the same ``on`` values and a different id are considered, and ties go to the
    smallest id. Query points with no target in range are omitted.

    Cells with too many targets are subdivided recursively. For each query point, only subcells
    that could still contain its nearest neighbour are searched.
    """
    cell_size = 2 * (radius_km + _TOLERANCE_KM)
    cell_keys = [*on, "_cell"]
    targets = materialize(
        _deduplicate_targets(targets, on).withColumn("_cell", _grid_cell(cell_size))
    )
    pending = _with_cartesian_coordinates(query_points, on).withColumn(
        "_cell", _explode_neighbour_cells(cell_size)
    )
    pending = pending.withColumn("_within", F.lit(float(radius_km)))
    candidate_pairs = []
    while cell_size > _TOLERANCE_KM:
        dense_cells = (
            targets.groupBy(*cell_keys).count().filter(f"count > {cell_capacity}")
        )
        if dense_cells.isEmpty():
            break
        cell_size /= _SUBDIVISION
        flagged = materialize(
            targets.join(prepare_for_skew_join(dense_cells), cell_keys, "left")
        )
        candidate_pairs.append(
            pending.join(flagged.filter("count IS NULL").drop(*_AXES), cell_keys)
        )
        subcell_targets = (
            flagged.filter("count IS NOT NULL")
            .drop("count")
            .withColumn("_part", _grid_cell(cell_size))
        )
        pending = materialize(_refine_candidate_cells(pending, subcell_targets, on))
        targets = subcell_targets.drop("_cell").withColumnRenamed("_part", "_cell")
    candidate_pairs.append(pending.join(targets.drop(*_AXES), cell_keys))

    distance = great_circle_km("latitude", "longitude", "_latitude", "_longitude")
    return (
        union(*candidate_pairs)
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
        .filter("id != nearest_id")
        .groupBy(*on, "id")
        .agg(F.min(F.struct("distance_km", "nearest_id")).alias("_best"))
        .select(*on, "id", "_best.nearest_id", "_best.distance_km")
    )


def find_proximity_edges(
    points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, ``other_id`` edges with the same connectivity as all pairs within the radius.

    The points in a cell whose diagonal is the radius form a clique, so each is linked to a single
    representative. Between two such cells, an edge to the nearest neighbour is sufficient.
    """
    clique_keys = [*on, "_clique"]
    clique_cell = _grid_cell((radius_km - _TOLERANCE_KM) / math.sqrt(3) * 0.999)
    points = materialize(
        _with_cartesian_coordinates(points, on)
        .distinct()
        .withColumn("_clique", clique_cell)
    )
    representatives = prepare_for_skew_join(
        points.groupBy(*clique_keys).agg(F.min("id").alias("other_id"))
    )

    cell_size = 2 * (radius_km + _TOLERANCE_KM)
    occupied_cells = points.select(
        *clique_keys, _grid_cell(cell_size).alias("_cell")
    ).distinct()
    query_points = (
        points.withColumnRenamed("_clique", "_own")
        .withColumn("_cell", _explode_neighbour_cells(cell_size))
        .join(occupied_cells, [*on, "_cell"])
        .filter("_clique > _own")
    )
    cross_edges = nearest(
        query_points, points, radius_km, clique_keys
    ).withColumnRenamed("nearest_id", "other_id")
    return union(points.join(representatives, clique_keys), cross_edges).select(
        "id", "other_id"
    )


def _with_cartesian_coordinates(points: DataFrame, on: Sequence[str]) -> DataFrame:
    return points.select(*on, *_POINT_COLUMNS).withColumns(
        to_cartesian_km("latitude", "longitude")
    )


def _deduplicate_targets(targets: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the two smallest ids per location; the second is needed if the first is a self-match."""
    location_window = Window.partitionBy(*on, "latitude", "longitude").orderBy("id")
    aliases = {"id": "nearest_id", "latitude": "_latitude", "longitude": "_longitude"}
    ranked = (
        targets.select(*on, *_POINT_COLUMNS)
        .distinct()
        .withColumn("_n", F.row_number().over(location_window))
    )
    return _with_cartesian_coordinates(ranked.filter("_n <= 2"), on).withColumnsRenamed(
        aliases
    )


def _grid_cell(cell_size: float) -> Column:
    return F.struct(
        *(F.expr(f"floor({axis} / {cell_size}D) AS {axis}") for axis in _AXES)
    )


def _explode_neighbour_cells(cell_size: float) -> Column:
    """Explode a point into the eight cells a sphere of radius ``cell_size / 2`` can intersect."""
    cell_indices = ", ".join(
        f"floor({axis} / {cell_size}D - 0.5) + getbit(corner, {bit}) AS {axis}"
        for bit, axis in enumerate(_AXES)
    )
    return F.expr(
        f"explode(transform(sequence(0, 7), corner -> struct({cell_indices})))"
    )


def _refine_candidate_cells(
    pending: DataFrame, subcell_targets: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Narrow each query point's cells to the subcells within its distance bound, ``_within``.

    Sample targets from each subcell tighten the bound. Two are sampled in case one of them is a
    self-match.
    """
    target = F.struct("nearest_id", *_AXES)
    bounding_boxes = subcell_targets.groupBy(*on, "_cell", "_part").agg(
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("_low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("_high"),
        F.min(target).alias("_one"),
        F.max(target).alias("_other"),
    )
    box_distance = _euclidean_norm_sql(
        f"greatest(_low.{axis} - {axis}, {axis} - _high.{axis}, 0)" for axis in _AXES
    )
    sample_distances = ", ".join(
        f"if({t}.nearest_id = id, NULL, {_euclidean_norm_sql(f'{t}.{axis} - {axis}' for axis in _AXES)})"
        for t in ("_one", "_other")
    )
    query_cols = [*on, *_POINT_COLUMNS, *_AXES]
    within_bound = f"_to_box <= _within + {_TOLERANCE_KM}D"
    return (
        pending.join(bounding_boxes, [*on, "_cell"])
        .withColumn("_to_box", F.expr(box_distance))
        .filter(within_bound)
        .selectExpr(
            *query_cols,
            "_part",
            "_to_box",
            f"least(_within, {sample_distances}) AS _within",
        )
        .withColumn(
            "_within", F.min("_within").over(Window.partitionBy(*on, *_POINT_COLUMNS))
        )
        .filter(within_bound)
        .selectExpr(*query_cols, "_within", "_part AS _cell")
    )


def _euclidean_norm_sql(components: Iterable[str]) -> str:
    squares = " + ".join(f"pow({component}, 2)" for component in components)
    return f"sqrt({squares})"
