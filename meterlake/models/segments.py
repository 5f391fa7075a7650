"""Trip segmentation by k-means clustering on amount, distance and duration.

Standard k-means needs dozens of passes over the data. Here one pass aggregates the trips into a
fine grid, where multiple initialisations are cheap to run; only the best is then refined on the
full dataset. The trips are scanned once, and four numeric columns are cached for the iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
)

from meterlake.functions.numeric import clamp
from meterlake.functions.trips import duration_minutes, is_plausible_ride
from meterlake.sources.scratch import cached

# In standard deviations. The grid has at most 65**3 cells; its edge cells are unbounded.
CELL_WIDTH = 0.125
GRID_RADIUS = 4.0

NUM_INITIALISATIONS = 4

# K-means has converged when no centroid moves by more than this many standard deviations.
GRID_TOLERANCE = 1e-4
REFINEMENT_TOLERANCE = 5e-3


def trip_segments(trips: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return the plausible rides with their ``segment``, numbered from 1 by ascending mean amount."""
    rides = trips.where(is_plausible_ride())
    log_features = [log("total_amount"), log("trip_distance"), log(duration_minutes())]
    names = [f"feature_{i}" for i in range(len(log_features))]
    features_df = rides.withColumns(dict(zip(names, log_features)))
    with cached(features_df.select("total_amount", *names)) as cached_df:
        scaled_features = dict(
            zip(names, _standardise(cached_df, list(map(col, names))))
        )
        centroids = _fit_centroids(
            cached_df.withColumns(scaled_features), names, segments, seed
        )
    if not len(centroids):
        return rides.withColumn("segment", lit(1))
    segment = _nearest_centroid(centroids, names) + 1
    return (
        features_df.withColumns(scaled_features)
        .withColumn("segment", segment)
        .drop(*names)
    )


def _fit_centroids(
    df: DataFrame, names: Sequence[str], segments: int, seed: int
) -> np.ndarray:
    """Run k-means on the grid and refine the best run on all rows. Empty input has no centroids."""
    cell_keys = (
        floor(clamp(name, -GRID_RADIUS, GRID_RADIUS) / CELL_WIDTH) for name in names
    )
    grid = df.groupBy(*cell_keys).agg(count("*"), *map(avg, names)).toArrow()
    if not grid.num_rows:
        return np.empty((0, len(names)))
    cells = np.column_stack(grid.columns)
    cells = cells[np.lexsort(cells[:, : len(names)].T), len(names) :]
    rng = np.random.default_rng(seed)
    runs = [
        _k_means(cells[:, 1:], cells[:, 0], segments, rng)
        for _ in range(NUM_INITIALISATIONS)
    ]
    _, centroids = min(runs, key=lambda run: run[0])
    return _refine_centroids(df, names, centroids)


def _standardise(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    moments = (struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in columns)
    return [
        (column - mean) / stddev if varies and stddev else lit(0.0)
        for column, (mean, stddev, varies) in zip(columns, df.agg(*moments).first())
    ]


def _k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation and return the cost and centroids."""

    def sq_dists(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, i] - centroids[:, i, None]) ** 2 for i in range(points.shape[1])
        )

    centroids, scores = points[:0], weights
    while len(centroids) < num_clusters and scores.any():
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=scores / scores.sum())]]
        )
        scores = weights * sq_dists(centroids).min(axis=0)
    while True:
        members = (
            sq_dists(centroids).argmin(axis=0) == np.arange(len(centroids))[:, None]
        ) * weights
        members = members[members.any(axis=1)]
        previous, centroids = centroids, members @ points / members.sum(
            axis=1, keepdims=True
        )
        if (
            len(previous) == len(centroids)
            and np.abs(centroids - previous).max() <= GRID_TOLERANCE
        ):
            return weights @ sq_dists(centroids).min(axis=0), centroids


def _refine_centroids(
    df: DataFrame, names: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Run k-means on all trips until convergence; return centroids by ascending mean amount."""
    while True:
        clusters = df.groupBy(_nearest_centroid(centroids, names).alias("centre")).agg(
            avg("total_amount").alias("amount"), array(*map(avg, names)).alias("mean")
        )
        by_amount = sorted(
            clusters.collect(), key=lambda cluster: (cluster.amount, cluster.mean)
        )
        previous = centroids[[cluster.centre for cluster in by_amount]]
        centroids = np.array([cluster.mean for cluster in by_amount])
        if np.abs(centroids - previous).max() <= REFINEMENT_TOLERANCE:
            return previous


def _nearest_centroid(centroids: np.ndarray, names: Sequence[str]) -> Column:
    """Return the 0-based index of the centroid nearest to each row."""
    # Squared distance, omitting the row's squared norm because it is the same for all centroids.
    distances = array(
        *(
            sum(
                (col(name) * (-2 * x) for name, x in zip(names, centroid)), lit(sq_norm)
            )
            for centroid, sq_norm in zip(
                centroids.tolist(), (centroids**2).sum(axis=1).tolist()
            )
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
