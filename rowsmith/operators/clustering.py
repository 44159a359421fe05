"""K-means with deterministic initialisation, so the same points always give the same clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowsmith.operators.numbering import ROW_NUMBER_COLUMN, add_ordered_row_numbers
from rowsmith.sources.definitions import quote_identifier
from rowsmith.sources.scratch import snapshot_with_count

CLUSTER_COLUMN = "cluster_no"

Centroids = dict[int, Sequence[float]]


def k_means(
    points: DataFrame,
    features: Sequence[str],
    key: str,
    num_clusters: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `cluster_no` to `points`, which must have a unique `key` and non-null `features`.

    Clusters are initialised as equal-size buckets along the first feature. No iteration increases
    the squared error, so the result is never worse than that initial split. Iteration stops when
    at most a `tolerance` fraction of the points would be reassigned and no empty cluster can be
    filled. Each iteration is one aggregation that returns a row per cluster.
    """
    points, row_count = snapshot_with_count(points)
    if row_count == 0:
        return points.withColumn(CLUSTER_COLUMN, F.lit(0))
    numbered = add_ordered_row_numbers(points, [features[0], key], count=row_count)
    initial_assignment = _equal_size_bucket(
        F.col(ROW_NUMBER_COLUMN) - 1, row_count, num_clusters
    )
    centroids = _extract_centroids(
        _summarise_clusters(numbered, features, initial_assignment, initial_assignment)
    )
    prev_centroids: Centroids | None = None
    while True:
        assignment = _nearest_centroid(features, centroids)
        prev_assignment = (
            _nearest_centroid(features, prev_centroids)
            if prev_centroids
            else assignment
        )
        summary = _summarise_clusters(points, features, assignment, prev_assignment)
        if (
            prev_centroids
            and sum(cluster.moved for cluster in summary) <= tolerance * row_count
        ):
            return points.withColumn(CLUSTER_COLUMN, prev_assignment)
        prev_centroids = centroids
        centroids = _extract_centroids(summary)
        splittable = [cluster for cluster in summary if cluster.is_divisible]
        if len(centroids) < num_clusters and splittable:
            largest = max(splittable, key=lambda cluster: cluster.size)
            empty_cluster_id = min(set(range(num_clusters)) - set(centroids))
            members = points.where(assignment == largest.cluster)
            centroids[empty_cluster_id] = _find_farthest_point(
                members, features, largest.mean
            )
            prev_centroids = None


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroid: Sequence[float]
) -> list[float]:
    distance_and_point = F.struct(
        F.expr(_squared_distance_sql(features, centroid)),
        F.array(*features).alias("point"),
    )
    return points.agg(F.max(distance_and_point)["point"]).first()[0]


def _equal_size_bucket(position: Column, row_count: int, num_buckets: int) -> Column:
    """Return the bucket for a zero-based position. Earlier buckets take any remainder."""
    size, remainder = divmod(row_count, num_buckets)
    starts = (
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets)
    )
    return sum(((position >= start).cast("int") for start in starts), F.lit(0))


def _squared_distance_sql(features: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({quote_identifier(name)} - {coord!r}D, 2)"
        for name, coord in zip(features, centroid)
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    candidates_sql = ", ".join(
        f"named_struct('distance', {_squared_distance_sql(features, centroid)}, 'cluster', {cluster_id})"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates_sql})).cluster")


def _summarise_clusters(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> list[Row]:
    mins, maxes, means = (
        F.array(*map(agg_fn, features)) for agg_fn in (F.min, F.max, F.avg)
    )
    labelled = points.select(
        *features, assignment.alias("cluster"), prev_assignment.alias("earlier")
    )
    summary = labelled.groupBy("cluster").agg(
        F.count("*").alias("size"),
        means.alias("mean"),
        (mins != maxes).alias("is_divisible"),
        F.count_if(F.col("cluster") != F.col("earlier")).alias("moved"),
    )
    return sorted(summary.collect())


def _extract_centroids(summary: Sequence[Row]) -> Centroids:
    return {cluster.cluster: cluster.mean for cluster in summary}
