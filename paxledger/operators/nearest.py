"""Exact geospatial nearest-neighbour search using equi-joins on grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km

# Cell edge lengths at each level of the 3D grid. The largest cell contains the whole Earth.
_CELL_SIZES_KM = [2**power for power in range(5, 15)]
# Prevents floating-point error from excluding a target exactly at the search radius.
_TOLERANCE_KM = 1e-6


def find_nearest_targets(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each place's ``nearest`` target and ``distance_km``, breaking ties by smallest code.

    Both inputs need a unique ``code`` and a ``position``. Returns no rows if ``targets`` is empty.

    One representative target from each cell containing a place gives an upper bound on the nearest
    distance. Only cells within that radius are then searched, at a grid level that needs at most 27.
    """
    query_points = places.select("code", "position", _grid_coordinates().alias("point"))
    grid_index = _build_grid_index(targets)

    representatives = grid_index.groupBy("size", "cell").agg(
        F.min("target").alias("target")
    )
    deltas = [F.col("point")[axis] - F.col("target.point")[axis] for axis in range(3)]
    chord_distance = F.hypot(F.hypot(deltas[0], deltas[1]), deltas[2])
    search_bounds = (
        _assign_grid_cells(query_points)
        .join(representatives, ["size", "cell"])
        .groupBy("code", "position", "point")
        .agg((F.min(chord_distance) + _TOLERANCE_KM).alias("radius"))
    )

    distance = great_circle_km(F.col("position"), F.col("target.position"))
    candidate = F.struct(
        distance.alias("distance_km"), F.col("target.code").alias("nearest")
    )
    return (
        _cells_within_radius(search_bounds)
        .join(grid_index, ["size", "cell"])
        .groupBy("code")
        .agg(F.min(candidate).alias("best"))
        .select("code", "best.nearest", "best.distance_km")
    )


def find_targets_within_radius(
    places: DataFrame, targets: DataFrame, radius_col: str
) -> DataFrame:
    """Join each place to every ``target`` code whose ``target_km`` is below its ``radius_col``."""
    # Chord distance never exceeds the great-circle distance or the Earth's diameter.
    radius = F.least(radius_col, F.lit(2 * EARTH_RADIUS_KM)) + _TOLERANCE_KM
    search_bounds = places.withColumns({"point": _grid_coordinates(), "radius": radius})
    distance = great_circle_km(F.col("position"), F.col("target.position"))
    return (
        _cells_within_radius(search_bounds)
        .join(_build_grid_index(targets), ["size", "cell"])
        .select(
            *places.columns,
            F.col("target.code").alias("target"),
            distance.alias("target_km"),
        )
        .filter(F.col("target_km") < F.col(radius_col))
    )


def _build_grid_index(targets: DataFrame) -> DataFrame:
    return _assign_grid_cells(targets.withColumn("point", _grid_coordinates())).select(
        "size", "cell", F.struct("code", "position", "point").alias("target")
    )


def _grid_coordinates() -> Column:
    """Return Cartesian coordinates offset by the Earth's radius so that all are non-negative."""
    return F.transform(
        cartesian_km(F.col("position")), lambda coord: coord + EARTH_RADIUS_KM
    )


def _assign_grid_cells(points: DataFrame) -> DataFrame:
    cell = F.array(
        *(F.floor(F.col("point")[axis] / F.col("size")) for axis in range(3))
    )
    return points.withColumn("size", F.explode(F.lit(_CELL_SIZES_KM))).withColumn(
        "cell", cell
    )


def _cells_within_radius(search_bounds: DataFrame) -> DataFrame:
    radius = F.col("radius")
    eligible_sizes = F.filter(F.lit(_CELL_SIZES_KM), lambda size: size >= radius)
    cells = search_bounds.withColumn("size", F.array_min(eligible_sizes))
    for axis, name in enumerate("xyz"):
        centre = F.col("point")[axis]
        bounds = (
            F.floor(coord / F.col("size"))
            for coord in (centre - radius, centre + radius)
        )
        cells = cells.withColumn(name, F.explode(F.sequence(*bounds)))
    return cells.withColumn("cell", F.array("x", "y", "z"))
