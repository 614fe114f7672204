"""Single-linkage clustering of geographic points with a distance threshold."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
)

from gantryflow.functions import clock, geo
from gantryflow.operators.graphs.components import connected_components
from gantryflow.storage.workspace import materialize

_AXES = ("x", "y", "z")
# Points within the radius are at most this many grid cells apart on each axis.
_MAX_CELL_OFFSET = 2
# Allows for rounding error wherever Euclidean distances replace great-circle distances.
_TOLERANCE_FACTOR = 1.000001


def proximity_clusters(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``cluster`` label shared by rows whose ``position`` is connected by hops of at most ``radius_km``.

    Points are indexed on a grid of cubes whose diagonal is the radius. All points in a cube share a cluster without
    pairwise comparison, and each cube has a bounded number of neighbours. Two cubes are linked if any pair of their
    points is within the radius. Their extreme points or bounding boxes resolve nearly every cube pair. Only the
    unresolved pairs are compared point by point, using a semi join that stops at the first match.
    """
    chord_km = 2 * geo.EARTH_RADIUS_KM * math.sin(radius_km / (2 * geo.EARTH_RADIUS_KM))
    cube_size_km = chord_km / math.sqrt(3) / _TOLERANCE_FACTOR
    grid_index = {f"{axis}_no": floor(col(axis) / cube_size_km) for axis in _AXES}
    indexed_points = points.withColumns(
        geo.to_cartesian_km(col("position"))
    ).withColumns(grid_index)
    indexed_points = materialize(
        indexed_points.withColumn("cube", concat_ws(" ", *grid_index))
    )

    def is_within_radius(a: Column, b: Column) -> Column:
        return geo.distance_km(a, b) <= radius_km

    cube_pairs = _join_neighbour_cubes(_aggregate_cubes(indexed_points)).filter(
        _min_box_distance(col("a.box"), col("b.box")) <= chord_km * _TOLERANCE_FACTOR
    )
    is_linked = exists(
        "a.outermost", lambda a: exists("b.outermost", lambda b: is_within_radius(a, b))
    )
    cube_pairs = materialize(
        cube_pairs.select(
            col("a.cube").alias("source"),
            col("b.cube").alias("target"),
            col("a.box").alias("source_box"),
            col("b.box").alias("target_box"),
            is_linked.alias("linked"),
        )
    )

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        candidates = cube_pairs.filter(~col("linked")).join(
            indexed_points.withColumnRenamed("cube", side), side
        )
        point_box = struct(
            *(
                col(axis).alias(f"{axis}_{bound}")
                for axis in _AXES
                for bound in ("low", "high")
            )
        )
        candidates = candidates.filter(
            _min_box_distance(point_box, col(f"{other_side}_box"))
            <= chord_km * _TOLERANCE_FACTOR
        )
        return (
            candidates.select("source", "target", "position")
            .distinct()
            .alias(f"{side}s")
        )

    same_pair = [
        col(f"sources.{side}") == col(f"targets.{side}")
        for side in ("source", "target")
    ]
    distance_condition = is_within_radius(
        col("sources.position"), col("targets.position")
    )
    matches = get_candidate_points("source", "target").join(
        get_candidate_points("target", "source"),
        [*same_pair, distance_condition],
        "left_semi",
    )
    edges = (
        cube_pairs.filter("linked")
        .select("source", "target")
        .union(matches.select("source", "target").distinct())
    )
    labels = connected_components(edges).withColumnRenamed("node", "cube")
    return indexed_points.join(labels, "cube", "left").select(
        *points.columns, coalesce("component", "cube").alias("cluster")
    )


def _aggregate_cubes(indexed_points: DataFrame) -> DataFrame:
    bounding_box = (
        agg_fn(axis).alias(f"{axis}_{bound}")
        for axis in _AXES
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    )
    extreme_points = (
        agg_fn("position", axis) for axis in _AXES for agg_fn in (min_by, max_by)
    )
    return indexed_points.groupBy("cube", *(f"{axis}_no" for axis in _AXES)).agg(
        struct(*bounding_box).alias("box"),
        array_distinct(array(*extreme_points)).alias("outermost"),
    )


def _join_neighbour_cubes(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs of nearby cubes as structs ``a`` and ``b``, using an equi-join on blocks of 64 cubes."""
    block_size = 2 * _MAX_CELL_OFFSET
    left = cubes.select(struct("*").alias("a"))
    right = cubes.select(struct("*").alias("b"))
    for axis in _AXES:
        first_block = clock.slot(col(f"a.{axis}_no") - _MAX_CELL_OFFSET, block_size)
        left = left.withColumn(axis, explode(array(first_block, first_block + 1)))
        right = right.withColumn(axis, clock.slot(f"b.{axis}_no", block_size))
    return left.join(right, list(_AXES)).filter(col("a.cube") < col("b.cube"))


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    dx, dy, dz = (
        greatest(
            a[f"{axis}_low"] - b[f"{axis}_high"],
            b[f"{axis}_low"] - a[f"{axis}_high"],
            lit(0.0),
        )
        for axis in _AXES
    )
    return sqrt(dx * dx + dy * dy + dz * dz)
