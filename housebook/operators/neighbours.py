"""Exact fixed-radius neighbour counts that avoid an all-pairs comparison in dense areas.

Points are bucketed into a 3D grid of cubes and compared with the points in adjacent cubes.
Dense cubes are instead processed by bounding box, one pair of cubes at a time:

* a pair entirely outside the radius is pruned;
* a pair entirely within the radius is counted from its aggregate weights;
* a pair with few points is compared point by point;
* any other pair is subdivided into smaller cubes and classified again.

In a dense area, only the cubes on the boundary of each point's search radius need further work.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.geo import EARTH_RADIUS_M, to_cartesian_m
from housebook.operators.joins import join_lookup, join_materialized
from housebook.session import get_shuffle_partitions
from housebook.sources.scratch import materialize

# A cube with more distinct points than this is considered dense.
CROWD = 256

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ("latitude", "longitude")
_INITIAL_SIDE_IN_RADII = 4
_SUBDIVISION_FACTOR = 4
# Precision limit of the Cartesian coordinates; smaller cubes would not separate any more points.
_MIN_SIDE_M = 1e-9


def _cube_key(cube_size: float) -> Column:
    return F.concat_ws(",", *(F.floor(F.col(axis) / cube_size) for axis in _AXES))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _point_as_box() -> Column:
    return F.struct(
        *(F.col(x).alias(f"{bound}_{x}") for bound in ("low", "high") for x in _AXES)
    )


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _euclidean_norm(
        F.greatest(
            a[f"low_{x}"] - b[f"high_{x}"], b[f"low_{x}"] - a[f"high_{x}"], F.lit(0.0)
        )
        for x in _AXES
    )


def _max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between two bounding boxes."""
    return _euclidean_norm(
        F.greatest(a[f"high_{x}"] - b[f"low_{x}"], b[f"high_{x}"] - a[f"low_{x}"])
        for x in _AXES
    )


def _explode_neighbour_cubes(
    df: DataFrame, box: Column, cube_size: float, max_chord: float
) -> DataFrame:
    """Explode each row into one per ``cube_b`` that intersects its box padded by ``max_chord``."""
    index_cols = [f"index_{axis}" for axis in _AXES]
    for axis, index_col in zip(_AXES, index_cols):
        min_index = F.floor((box[f"low_{axis}"] - max_chord) / cube_size)
        max_index = F.floor((box[f"high_{axis}"] + max_chord) / cube_size)
        df = df.withColumn(index_col, F.explode(F.sequence(min_index, max_index)))
    return df.withColumn("cube_b", F.concat_ws(",", *index_cols)).drop(*index_cols)


def _select_neighbour_stats(df: DataFrame, weight: Column, chord: Column) -> DataFrame:
    """Select partial results: the ``weight`` within the radius and a ``chord`` to another point."""
    return df.select(
        *_POSITION_COLUMNS, weight.alias("found"), chord.cast("double").alias("chord")
    )


def _compare_points(
    query_points: DataFrame, points: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return neighbour stats for each query point against the points in its ``cube_b``."""
    prefixed_cols = (F.col(name).alias(f"other_{name}") for name in points.columns)
    candidates = points.select(_cube_key(cube_size).alias("cube_b"), *prefixed_cols)
    chord = _euclidean_norm(F.col(axis) - F.col(f"other_{axis}") for axis in _AXES)
    is_other_point = reduce(
        or_, (F.col(name) != F.col(f"other_{name}") for name in _POSITION_COLUMNS)
    )
    matches = query_points.join(candidates.hint("merge"), "cube_b").filter(
        chord <= max_chord
    )
    return _select_neighbour_stats(
        matches, F.col("other_weight"), F.when(is_other_point, chord)
    )


def _filter_points_in_pairs(
    points: DataFrame, pairs: DataFrame, cube_size: float
) -> DataFrame:
    """Keep the points whose cube appears on either side of a pair."""
    cubes = pairs.select(
        F.explode(F.array("cube_a", "cube_b")).alias("cube")
    ).distinct()
    matched = join_lookup(
        points.withColumn("cube", _cube_key(cube_size)), cubes, ["cube"], "left_semi"
    )
    return materialize(matched.drop("cube"))


def _repartition_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Repartition explicitly: pairs are small but compute-heavy, so must not be coalesced by size."""
    return pairs.repartition(get_shuffle_partitions(pairs.sparkSession), key)


def _compare_cube_pairs(
    points: DataFrame, pairs: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return neighbour stats for the points in each ``cube_a`` against those in its ``cube_b``."""
    pair_points = _filter_points_in_pairs(points, pairs, cube_size)
    query_points = _repartition_pairs(pairs, "cube_a").join(
        pair_points.withColumn("cube_a", _cube_key(cube_size)), "cube_a"
    )
    within_radius = query_points.filter(
        _min_box_distance(_point_as_box(), F.col("b")) <= max_chord
    )
    return _compare_points(
        _repartition_pairs(within_radius, "cube_b"), pair_points, cube_size, max_chord
    )


def _count_contained_pairs(
    points: DataFrame, pairs: DataFrame, cube_size: float
) -> DataFrame:
    """Count the total weight of each ``cube_b`` towards every point in its ``cube_a``."""
    totals = pairs.groupBy("cube_a").agg(F.sum("b.weight").alias("total"))
    with_totals = join_lookup(
        points.withColumn("cube_a", _cube_key(cube_size)), totals, ["cube_a"]
    )
    return _select_neighbour_stats(with_totals, F.col("total"), F.lit(None))


def _compute_bounding_boxes(points: DataFrame, cube_size: float) -> DataFrame:
    """Return each non-empty cube with its parent cube and the bounding box of its points."""
    box = F.struct(
        F.count("*").alias("points"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    cubes = points.groupBy(
        _cube_key(cube_size).alias("cube"),
        _cube_key(cube_size * _SUBDIVISION_FACTOR).alias("parent"),
    )
    return materialize(cubes.agg(box.alias("box")))


def _alias_boxes(boxes: DataFrame, alias: str) -> DataFrame:
    return boxes.toDF(f"cube_{alias}", f"parent_{alias}", alias)


def _classify_cube_pairs(
    pairs: DataFrame, max_chord: float, max_comparisons: float
) -> DataFrame:
    """Prune pairs outside the radius and assign the rest a ``verdict``: whole, compare or split.

    ``near`` is an upper bound on the nearest-neighbour distance of any point in ``cube_a``. A pair
    can be counted in aggregate ("whole") only if its boxes are farther apart than this bound.
    """
    a, b, gap, nearest_bound = map(F.col, ("a", "b", "gap", "near"))
    diagonal = F.when(a["points"] > 1, _max_box_distance(a, a))
    with_distances = pairs.withColumns(
        {"gap": _min_box_distance(a, b), "near": F.least(nearest_bound, diagonal)}
    )
    verdict = (
        F.when((_max_box_distance(a, b) <= max_chord) & (gap > nearest_bound), "whole")
        .when(a["points"].cast("double") * b["points"] <= max_comparisons, "compare")
        .otherwise("split")
    )
    within_radius = with_distances.filter(gap <= max_chord)
    return materialize(
        within_radius.select(
            "cube_a", "cube_b", b, nearest_bound, verdict.alias("verdict")
        )
    )


def _search_dense_cubes(
    points: DataFrame, cube_size: float, max_chord: float, dense_threshold: int
) -> Iterator[DataFrame]:
    """Yield neighbour stats for all points against the dense cubes, from coarsest to finest grid."""
    boxes = _compute_bounding_boxes(points, cube_size)
    probes = _explode_neighbour_cubes(
        _alias_boxes(boxes, "a"), F.col("a"), cube_size, max_chord
    )
    dense_boxes = _alias_boxes(boxes.filter(F.col("box.points") > dense_threshold), "b")
    candidates = probes.join(dense_boxes, "cube_b").withColumn("near", F.lit(max_chord))
    while True:
        classified = _classify_cube_pairs(
            candidates,
            max_chord,
            dense_threshold**2 if cube_size > _MIN_SIDE_M else math.inf,
        )
        pairs_by_verdict = {
            verdict: classified.filter(F.col("verdict") == verdict)
            for (verdict,) in classified.select("verdict").distinct().collect()
        }
        if "whole" in pairs_by_verdict:
            yield _count_contained_pairs(points, pairs_by_verdict["whole"], cube_size)
        if "compare" in pairs_by_verdict:
            yield _compare_cube_pairs(
                points, pairs_by_verdict["compare"], cube_size, max_chord
            )
        if "split" not in pairs_by_verdict:
            return
        points = _filter_points_in_pairs(points, pairs_by_verdict["split"], cube_size)
        cube_size /= _SUBDIVISION_FACTOR
        boxes = _compute_bounding_boxes(points, cube_size)
        parent_pairs = pairs_by_verdict["split"].withColumnsRenamed(
            {"cube_a": "parent_a", "cube_b": "parent_b"}
        )
        candidates = (
            _repartition_pairs(parent_pairs.drop("b"), "parent_a")
            .join(_alias_boxes(boxes, "a"), "parent_a")
            .join(_alias_boxes(boxes, "b"), "parent_b")
        )


def count_neighbours(
    geocoded_df: DataFrame, radius_m: float, dense_threshold: int = CROWD
) -> DataFrame:
    """Compute ``neighbour_count`` and ``nearest_m`` for a row at each distinct position.

    Rows that share a position are collapsed into one weighted point and are neighbours at 0 m.
    """
    max_chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cube_size = _INITIAL_SIDE_IN_RADII * max_chord
    positions = geocoded_df.groupBy(*_POSITION_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    points = materialize(
        positions.withColumns(to_cartesian_m(*map(F.col, _POSITION_COLUMNS)))
    )
    partial_stats = [
        _select_neighbour_stats(points.filter(F.col("weight") > 1), F.lit(0), F.lit(0))
    ]

    query_points = _explode_neighbour_cubes(
        points, _point_as_box(), cube_size, max_chord
    )
    sparse_points = points
    keyed_points = points.withColumn("cube_b", _cube_key(cube_size))
    dense_cubes = materialize(
        keyed_points.groupBy("cube_b").count().filter(F.col("count") > dense_threshold)
    )
    if not dense_cubes.isEmpty():
        query_points = join_materialized(
            query_points, dense_cubes, ["cube_b"], "left_anti"
        )
        sparse_points = join_materialized(
            keyed_points, dense_cubes, ["cube_b"], "left_anti"
        ).drop("cube_b")
        partial_stats += _search_dense_cubes(
            points, cube_size, max_chord, dense_threshold
        )
    partial_stats.append(
        _compare_points(query_points, sparse_points, cube_size, max_chord)
    )

    # Every point also matches itself, so subtract one from the count.
    by_position = reduce(DataFrame.unionByName, partial_stats).groupBy(
        *_POSITION_COLUMNS
    )
    return by_position.agg(
        (F.sum("found") - 1).alias("neighbour_count"),
        (2 * EARTH_RADIUS_M * F.asin(F.min("chord") / (2 * EARTH_RADIUS_M))).alias(
            "nearest_m"
        ),
    )
