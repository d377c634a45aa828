"""Segment buyers by order frequency and revenue using k-means.

A single k-means run can converge to a poor local optimum, and restarts on the full data are
expensive. Spark therefore first aggregates buyers onto a fixed-size grid. The best of several
restarts on that summary provides the initial centroids, after which Lloyd's algorithm needs only
one or two passes over all buyers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tierwise.functions.money import from_cents
from tierwise.retail import aggregate_by_customer
from tierwise.session import cut_lineage

GRID_STEPS = 128
RESTARTS = 12
MAX_ITERATIONS = 100
# Stop once an iteration reassigns at most this fraction of the buyers.
CONVERGENCE_TOLERANCE = 0.01

_FEATURE_COLUMNS = ("frequency", "value")
_SEED = 5
# Floating-point sums vary in their last digits between runs; rounding keeps the result deterministic.
_ROUNDING_DIGITS = 9


def segment_buyers(clean_orders: DataFrame, num_segments: int) -> DataFrame:
    """Return each buyer's ``order_count``, ``revenue`` and ``segment``, numbered by increasing purchase activity."""
    buyers = aggregate_by_customer(clean_orders).select(
        "customer_id",
        "order_count",
        zeroifnull(from_cents(col("cents"))).alias("revenue"),
    )
    log_features = {
        "frequency": ln("order_count"),
        "value": log1p(greatest("revenue", lit(0.0))),
    }
    features, cell_widths = _standardise_features(
        cut_lineage(buyers).withColumns(log_features)
    )

    cells = [
        floor(col(column) / width)
        for column, width in zip(_FEATURE_COLUMNS, cell_widths)
    ]
    grid = _weighted_means(features, *cells)
    if len(grid) == 0:
        return features.select(*buyers.columns, lit(0).alias("segment"))
    centroids = _refine_centroids(
        features, _initialise_centroids(grid[:, :-1], grid[:, -1], num_segments)
    )
    return features.select(
        *buyers.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardise_features(features: DataFrame) -> tuple[DataFrame, list[float]]:
    """Scale non-constant features to unit variance, and also return each feature's grid cell width."""
    stats = [
        struct(stddev_pop(column), F.max(column) - F.min(column))
        for column in _FEATURE_COLUMNS
    ]
    scaled, widths = {}, []
    for column, (stddev, value_range) in zip(
        _FEATURE_COLUMNS, features.agg(*stats).first()
    ):
        scale = float(f"{stddev:.{_ROUNDING_DIGITS}g}") if value_range else 1.0
        scaled[column] = col(column) / scale
        widths.append(value_range / scale / GRID_STEPS if value_range else 1.0)
    return features.withColumns(scaled), widths


def _weighted_means(features: DataFrame, *group_columns: Column) -> np.ndarray:
    """Return a sorted array with one row per group: its feature means followed by its buyer count."""
    means = features.groupBy(*group_columns).agg(
        array(*[avg(column) for column in _FEATURE_COLUMNS], count("*")).alias("mean")
    )
    return np.array(
        sorted(np.round(row.mean, _ROUNDING_DIGITS).tolist() for row in means.collect())
    )


def _initialise_centroids(
    cells: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels, previous = squared_distances(centroids).argmin(axis=1), centroids
            cluster_masks = [labels == segment for segment in np.unique(labels)]
            centroids = np.array(
                [
                    np.average(cells[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _refine_centroids(features: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Refine the centroids by running Lloyd's algorithm over all buyers."""
    for _ in range(MAX_ITERATIONS):
        means = _weighted_means(features, _nearest_centroid(centroids))[:, :-1]
        reassigned_fraction = features.agg(
            avg((_nearest_centroid(means) != _nearest_centroid(centroids)).cast("int"))
        ).first()[0]
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        centroids = means
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of a row's nearest centroid, with centroids ordered by the sum of their coordinates."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({column} - {coordinate!r}D, 2)"
            for column, coordinate in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in sorted(centroids.tolist(), key=sum)
    )
    return expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1)"
    )
