"""Cluster senders by heartbeat cadence so that a few threshold profiles can cover a fleet."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log10, size

from lullwatch.analysis.rhythm import build_gap_histogram_with_median
from lullwatch.functions.clock import MINUTE_MS
from lullwatch.operators.measures import max_measure
from lullwatch.operators.scans import with_fixed_slices, aggregate_preceding
from lullwatch.session import checkpointed

_CONVERGENCE_TOLERANCE = 1e-3


class _Centroid(NamedTuple):
    pace: float = 0.0
    regularity: float = 0.0


def compute_cadence_features(records: DataFrame, min_gaps: int = 20) -> DataFrame:
    """Compute each sender's ``pace`` (the logarithm of its median gap) and ``regularity``.

    Regularity is the fraction of its gaps within 20% of that median.
    """
    return (
        build_gap_histogram_with_median(records)
        .filter(col("size") >= min_gaps)
        .groupBy("sender", "median_ms")
        .agg(
            expr(
                "sum(IF(5 * abs(gap_ms - median_ms) <= median_ms, weight, 0)) / sum(weight) AS regularity"
            )
        )
        .withColumn("pace", log10(col("median_ms") + 1))
    )


def cluster_cadences(
    records: DataFrame, num_clusters: int = 6, max_iterations: int = 8
) -> DataFrame:
    """Run k-means on pace and regularity, and return each sender with its cluster and centroid.

    Pace values concentrate around the configured intervals, so the initial clusters are split at the largest gaps
    between them. This avoids random initialization, and no iteration can increase the within-cluster variance.
    """
    features = checkpointed(compute_cadence_features(records))
    boundaries = _find_initial_boundaries(features, num_clusters - 1)
    cluster = size(
        F.filter(
            lit(boundaries).cast("array<long>"),
            lambda boundary: boundary <= col("median_ms"),
        )
    )
    centroids = _compute_centroids(features, cluster)
    for _ in range(max_iterations if centroids else 0):
        cluster = _nearest_cluster(centroids)
        previous, centroids = centroids, _compute_centroids(features, cluster)
        if all(
            math.dist(centroid, previous[cluster_id]) < _CONVERGENCE_TOLERANCE
            for cluster_id, centroid in centroids.items()
        ):
            break
    assignments = features.select(
        "sender", "pace", "regularity", cluster.alias("cluster")
    )
    ordered_centroids = [
        centroids.get(cluster_id, _Centroid()) for cluster_id in range(num_clusters)
    ]
    return assignments.withColumns(
        {
            "centre_pace": lit([centroid.pace for centroid in ordered_centroids])[
                col("cluster")
            ],
            "centre_regularity": lit(
                [centroid.regularity for centroid in ordered_centroids]
            )[col("cluster")],
        }
    )


def _find_initial_boundaries(features: DataFrame, num_boundaries: int) -> list[int]:
    paces = with_fixed_slices(
        features.select("median_ms", "pace").distinct(), "median_ms", MINUTE_MS
    )
    adjacent_paces = aggregate_preceding(
        paces, [], ["median_ms"], lower=max_measure("pace")
    ).filter("lower IS NOT NULL")
    return [
        row.median_ms
        for row in adjacent_paces.orderBy(expr("lower - pace"), "median_ms").take(
            num_boundaries
        )
    ]


def _compute_centroids(features: DataFrame, cluster: Column) -> dict[int, _Centroid]:
    means = features.groupBy(cluster.alias("cluster")).agg(
        avg("pace"), avg("regularity")
    )
    return {
        cluster_id: _Centroid(pace, regularity)
        for cluster_id, pace, regularity in means.collect()
    }


def _nearest_cluster(centroids: Mapping[int, _Centroid]) -> Column:
    distances = ", ".join(
        f"struct(hypot(pace - {centroid.pace}D, regularity - {centroid.regularity}D) AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in centroids.items()
    )
    return expr(f"array_min(array({distances})).cluster")
