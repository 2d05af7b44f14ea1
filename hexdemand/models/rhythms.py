"""Cluster cells by their daily demand profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    transform,
    zip_with,
)

from hexdemand.functions import clock
from hexdemand.operators.trips import start_slot
from hexdemand.session import run_concurrently
from hexdemand.sources.scratch import stage

# A profile holds the share of trips in each of eight weekday and eight weekend periods.
_PROFILE_LENGTH = 16
_MAX_ITERATIONS = 300

Centroids = list[list[float]]


def build_cell_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Compute ``n_trips`` and a ``profile`` of trip shares per cell with at least `min_trips`."""
    slot, n_trips = start_slot(), count("*")
    period = clock.is_weekend(slot).cast("int") * 8 + clock.part_of_day(slot) - 1
    shares = [
        count_if(col("period") == index) / n_trips for index in range(_PROFILE_LENGTH)
    ]
    return (
        trips.select("h3_cell", period.alias("period"))
        .groupBy("h3_cell")
        .agg(n_trips.alias("n_trips"), array(*shares).alias("profile"))
        .filter(col("n_trips") >= min_trips)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster profiles with k-means, keeping the best of several restarts.

    Assigns each cell a ``cluster_no`` and its ``squared_distance`` to that cluster's mean.
    With at most `n_clusters` distinct profiles, each forms its own cluster.
    """
    profiles = stage(profiles, "profiles")
    distinct_sample = profiles.select("profile").distinct().take(n_clusters + 1)
    if len(distinct_sample) <= n_clusters:
        centroids = sorted(row.profile for row in distinct_sample)
    else:
        fit_jobs = [
            partial(_run_k_means, profiles, n_clusters, seed + n)
            for n in range(restarts)
        ]
        centroids = min(run_concurrently(profiles.sparkSession, fit_jobs))[-1]

    distances = transform(_centroids_literal(centroids), _squared_distance_to)
    nearest_cluster = array_position(distances, array_min(distances)).cast("int") - 1
    assignments = profiles.withColumn("cluster_no", nearest_cluster)
    mean_profile = array(
        *[avg(col("profile")[index]) for index in range(_PROFILE_LENGTH)]
    )
    cluster_means = dict(assignments.groupBy("cluster_no").agg(mean_profile).collect())
    assigned_centroid = get(
        _centroids_literal(
            [
                cluster_means.get(cluster_no, centroid)
                for cluster_no, centroid in enumerate(centroids)
            ]
        ),
        "cluster_no",
    )
    return assignments.withColumn(
        "squared_distance", _squared_distance_to(assigned_centroid)
    ).drop("profile")


def _run_k_means(
    profiles: DataFrame, n_clusters: int, seed: int
) -> tuple[int, float, Centroids]:
    """Run k-means to convergence and return the empty cluster count, cost and centroids."""
    points = profiles.select(array_to_vector(col("profile")).alias("features"))
    # Each initialization step finds at least one more distinct profile, however similar they are.
    init_params = {"seed": seed, "initSteps": max(n_clusters - 1, 2)}
    model = KMeans(k=n_clusters, maxIter=_MAX_ITERATIONS, tol=1e-12, **init_params).fit(
        points
    )
    n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return n_empty, model.summary.trainingCost, centroids


def _centroids_literal(centroids: Centroids) -> Column:
    return lit(centroids).cast("array<array<double>>")


def _squared_distance_to(centroid: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
