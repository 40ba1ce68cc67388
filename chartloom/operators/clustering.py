"""Deterministic k-means clustering.

Spark ML's k-means uses a random initialization that depends on partitioning. This implementation
initializes from equal-sized slices of the sorted rows, so the same input always produces the same
clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.numbering import with_position

Centroid = list[float]

# Round scaling parameters and centroids so that summation order cannot decide a near tie.
_SIGNIFICANT_DIGITS = 10


def _round_significant(number: float) -> float:
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")


def _standardize_features(
    points: DataFrame, features: Sequence[str]
) -> tuple[int, list[Column]]:
    """Return the number of points and a z-score column for each non-constant feature."""
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    ]
    n_points, *feature_stats = points.agg(F.count("*"), *stat_exprs).first()
    return n_points, [
        (F.col(name) - _round_significant(mean)) / _round_significant(stddev)
        for name, (mean, stddev, has_variance) in zip(features, feature_stats)
        if has_variance
    ]


def _squared_distances(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        diffs = [
            feature - coordinate for feature, coordinate in zip(features, centroid)
        ]
        return sum((diff * diff for diff in diffs), F.lit(0.0))

    return F.array(*map(squared_distance, centroids))


def _nearest_cluster(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_cluster_means(
    points: DataFrame,
    features: Sequence[Column],
    cluster: Column,
    previous_cluster: Column,
) -> tuple[dict[int, Centroid], int]:
    """Return the mean of each non-empty cluster and the number of reassigned points."""
    rows = (
        points.withColumn("_cluster", cluster)
        .groupBy("_cluster")
        .agg(
            F.count_if(F.col("_cluster") != previous_cluster),
            F.array(*map(F.avg, features)),
        )
        .collect()
    )
    means = {
        cluster_id: [round(x, _SIGNIFICANT_DIGITS) for x in mean]
        for cluster_id, _, mean in rows
    }
    return means, sum(n_reassigned for _, n_reassigned, _ in rows)


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[Column], means: dict[int, Centroid], k: int
) -> list[Centroid]:
    """Return ``k`` centroids, reseeding empty clusters at the point farthest from any centroid."""
    centroids = dict(means)
    for cluster_id in sorted(set(range(k)) - set(means)):
        min_distance = F.array_min(
            _squared_distances(features, list(centroids.values()))
        )
        centroids[cluster_id] = points.agg(
            F.max(F.struct(min_distance, F.array(*features)))
        ).first()[0][1]
    return [centroids[cluster_id] for cluster_id in range(k)]


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start_order: Sequence[str],
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Add ``cluster_no``, from 0 to ``k - 1``, using k-means on standardized non-null features.

    Args:
        start_order: Columns defining a total order of the rows. The sorted rows are split into
            ``k`` equal slices to form the initial clusters.
        tolerance: Stop iterating once at most this fraction of the rows would be reassigned.
        max_passes: Maximum number of iterations. ``RuntimeError`` is raised if the clusters have
            not converged by then.
    """
    points = with_position(df, start_order, "_position")
    n_points, z_scores = _standardize_features(points, features)
    if not z_scores:
        return points.drop("_position").withColumn("cluster_no", F.lit(0))

    cluster = F.floor(F.col("_position") * k / n_points).cast("int")
    means, _ = _compute_cluster_means(points, z_scores, cluster, cluster)
    for iteration in range(max_passes):
        nearest = _nearest_cluster(
            _squared_distances(
                z_scores, _reseed_empty_clusters(points, z_scores, means, k)
            )
        )
        next_means, n_reassigned = _compute_cluster_means(
            points, z_scores, nearest, cluster
        )
        has_converged = (
            iteration > 0 and len(means) == k and n_reassigned <= tolerance * n_points
        )
        if has_converged or n_reassigned == 0:
            return points.withColumn("cluster_no", cluster).drop("_position")
        cluster, means = nearest, next_means
    raise RuntimeError(f"The clusters have not settled within {max_passes} passes.")
