"""K-means initialized from a caller-provided grouping.

Spark's built-in k-means picks its initial centroids at random, so its result depends on partitioning,
and it fails with fewer distinct points than clusters. Initializing from groups of points known to be
similar gives deterministic clusters and converges in a few iterations.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    transform,
    zip_with,
)

from routetally.validation import validate_integer

# Stop once an iteration improves the between-cluster sum of squares by no more than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3

Cluster = tuple[int, np.ndarray]


def fit_kmeans(
    points: DataFrame,
    features_col: str,
    dimensions: int,
    initial_groups: Column,
    k: int,
) -> Column:
    """Cluster the arrays in ``features_col`` and return an expression for each point's zero-based cluster index.

    ``initial_groups`` assigns the points to a small, fixed number of groups. The closest groups are
    merged until at most ``k`` remain. Each iteration is then one aggregation that reassigns every point
    to its nearest centroid; only cluster sizes and centroids are collected to the driver.
    """
    clusters = _compute_clusters(points, features_col, dimensions, initial_groups)
    while len(clusters) > validate_integer("k", k):
        clusters = _merge_closest_clusters(clusters)
    while len(clusters) > 1:
        previous_sum_of_squares = _between_cluster_sum_of_squares(clusters)
        clusters = _compute_clusters(
            points, features_col, dimensions, _nearest_cluster(features_col, clusters)
        )
        if _between_cluster_sum_of_squares(clusters) <= previous_sum_of_squares * (
            1 + _CONVERGENCE_TOLERANCE
        ):
            return _nearest_cluster(features_col, clusters)
    return lit(0)


def _compute_clusters(
    points: DataFrame, features_col: str, dimensions: int, assignment: Column
) -> list[Cluster]:
    means = (avg(col(features_col)[axis]) for axis in range(dimensions))
    rows = (
        points.withColumn("_group", assignment)
        .groupBy("_group")
        .agg(count("*"), *means)
        .collect()
    )
    return [(size, np.array(centroid)) for _, size, *centroid in sorted(rows)]


def _nearest_cluster(features_col: str, clusters: list[Cluster]) -> Column:
    def squared_distance(centroid):
        squared_diffs = zip_with(features_col, centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(
        array(*(lit(centroid) for _, centroid in clusters)), squared_distance
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _merge_clusters(clusters: list[Cluster]) -> Cluster:
    sizes, centroids = zip(*clusters, strict=True)
    return sum(sizes), np.average(centroids, axis=0, weights=sizes)


def _between_cluster_sum_of_squares(clusters: list[Cluster]) -> float:
    """Return how much the sum of squared distances would increase if these clusters were merged."""
    _, merged_centroid = _merge_clusters(clusters)
    return sum(
        size * ((centroid - merged_centroid) ** 2).sum() for size, centroid in clusters
    )


def _merge_closest_clusters(clusters: list[Cluster]) -> list[Cluster]:
    pair = min(
        combinations(range(len(clusters)), 2),
        key=lambda pair: _between_cluster_sum_of_squares([clusters[i] for i in pair]),
    )
    remaining = [cluster for index, cluster in enumerate(clusters) if index not in pair]
    return [*remaining, _merge_clusters([clusters[index] for index in pair])]
