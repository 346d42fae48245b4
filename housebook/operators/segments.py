"""Building segmentation by k-means clustering on year, area and population."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from housebook.operators.cleaning import known_year, filter_usable_area
from housebook.sources.scratch import materialize

FEATURE_COLUMNS = ("year", "log_area", "log_population")

# The grid cell size, grid extent and convergence tolerance are in standard deviations.
_CELL_SIDE = 0.25
_GRID_LIMIT = 6.0
_MAX_ITERATIONS = 200
_TOLERANCE = 0.05

_NUM_RESTARTS = 5
_GRID_ITERATIONS = 30

_SEGMENT_SCHEMA = pa.schema(
    [
        ("segment", pa.int32()),
        ("building_count", pa.int64()),
        *((f"centre_{feature}", pa.float64()) for feature in FEATURE_COLUMNS),
    ]
)


def _build_features(houses: DataFrame) -> DataFrame:
    inhabited = filter_usable_area(houses).filter(F.col("population") > 0)
    year = known_year().cast("double")
    return (
        inhabited.select(year, F.log("square"), F.log("population"))
        .toDF(*FEATURE_COLUMNS)
        .dropna()
    )


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and row count of each non-empty grid cell (at most 49**3 cells).

    Points outside the grid are assigned to its outermost cells.
    """
    clipped_cols = [
        F.least(F.greatest(feature, F.lit(-_GRID_LIMIT)), F.lit(_GRID_LIMIT))
        for feature in FEATURE_COLUMNS
    ]
    by_cell = points.groupBy(*(F.floor(column / _CELL_SIDE) for column in clipped_cols))
    summary = np.array(
        sorted(by_cell.agg(F.count("*"), *map(F.avg, FEATURE_COLUMNS)).collect())
    )
    return summary[:, -len(FEATURE_COLUMNS) :], summary[:, len(FEATURE_COLUMNS)]


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(seed)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights[:, None] * ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = rng.choice(cells, 1, p=weights / weights.sum())
        while (
            len(centroids) < k
            and (min_costs := compute_costs(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=min_costs / min_costs.sum())]
            )
        for _ in range(_GRID_ITERATIONS):
            cluster_weights = (
                np.eye(len(centroids))[compute_costs(centroids).argmin(axis=1)].T
                * weights
            )
            cluster_weights = cluster_weights[cluster_weights.any(axis=1)]
            centroids = (
                cluster_weights @ cells / cluster_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: compute_costs(centroids).min(axis=1).sum(),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    return F.array(
        *(
            sum(
                F.pow(F.col(feature) - coordinate, 2)
                for feature, coordinate in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids.tolist()
        )
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Return each non-empty cluster's centroid index (``centre``), size (``rows``) and ``mean``."""
    with_distances = points.withColumn("distances", _squared_distances(centroids))
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    by_cluster = with_distances.groupBy(nearest_index.alias("centre"))
    return sorted(
        by_cluster.agg(
            F.count("*").alias("rows"),
            F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
        ).collect()
    )


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, list[int]]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the farthest point."""
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters(points, centroids)
        centroids = centroids[[cluster.centre for cluster in clusters]]
        means = np.array([cluster.mean for cluster in clusters])
        if len(clusters) < k:
            nearest_distance = F.array_min(_squared_distances(centroids))
            max_distance, *farthest_point = points.agg(
                F.max(F.struct(nearest_distance, *FEATURE_COLUMNS))
            ).first()[0]
            if max_distance > 0:
                centroids = np.vstack([centroids, farthest_point])
                continue
        if np.linalg.norm(means - centroids, axis=1).max() <= _TOLERANCE:
            return centroids, [cluster.rows for cluster in clusters]
        centroids = means
    raise RuntimeError(
        f"the segments did not settle in {_MAX_ITERATIONS} passes over the rows"
    )


def building_segments(houses: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Return the centroids and sizes of ``k`` segments, numbered by ascending area.

    Distances are computed on standardized features. Centroids are initialized from a grid summary
    of bounded size and then refined on all rows, which takes a few scans rather than dozens.
    Fewer than ``k`` segments are returned only if there are fewer than ``k`` distinct points.
    """
    points = materialize(_build_features(houses))
    moments = points.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    segments = []
    if moments[0][0] is not None:
        means, stddevs = np.array(moments)
        standardized = points.select(
            *(
                ((F.col(feature) - mean) / stddev if stddev else F.lit(0.0)).alias(
                    feature
                )
                for feature, mean, stddev in zip(
                    FEATURE_COLUMNS, means.tolist(), stddevs.tolist()
                )
            )
        )
        centroids, counts = _run_kmeans(
            standardized, _init_centroids(*_aggregate_to_grid(standardized), k, seed), k
        )
        segments = sorted(
            zip((means + centroids * stddevs).tolist(), counts), key=lambda s: s[0][1]
        )
    rows = [
        dict(zip(_SEGMENT_SCHEMA.names, [segment_id, count, *centroid]))
        for segment_id, (centroid, count) in enumerate(segments, start=1)
    ]
    return houses.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _SEGMENT_SCHEMA)
    )
