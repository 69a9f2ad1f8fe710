"""Cluster beats by daily activity pattern, using k-means on the fraction of their records in each hour."""

from __future__ import annotations

from itertools import groupby
from math import dist, inf

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from blotter.frames import create_literal_df
from blotter.schemas import FACTS, struct_of
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

HOURS = 24

# Number of k-means runs fitted in parallel, each on all beats. A single run is sensitive to beats with few records.
NUM_STARTS = 100

_CONVERGENCE_TOLERANCE = 1e-10
_FITS_SCHEMA = struct_of(fit=IntegerType(), centres=ArrayType(ArrayType(DoubleType())))

Centroids = list[list[float]]


def cluster_beats(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, n_starts: int = NUM_STARTS
) -> DataFrame:
    """Return each beat's cluster and distance to its centroid. Clusters are numbered in order of their lowest beat."""
    profiles = save(_build_hourly_profiles(open_tables(spark, data_dir)[FACTS]))
    centroids = (
        _fit_kmeans(
            profiles.rows,
            _init_centroids(profiles.rows, n_clusters, n_starts),
            n_clusters,
        )
        if profiles.count
        else []
    )
    return _assign_clusters(profiles.rows, [centroids]).select(
        "beat", "records", "cluster", "distance"
    )


def _build_hourly_profiles(facts: DataFrame) -> DataFrame:
    """Return each beat's ``records`` count and ``profile`` of 24 hourly fractions, built from at most 24 counts."""
    profile_expr = f"transform(sequence(0L, {HOURS - 1}L), hour -> coalesce(by_hour[hour], 0) / records) AS profile"
    return (
        facts.filter(isnotnull("beat") & col("hour_of_day").between(0, HOURS - 1))
        .groupBy("beat", "hour_of_day")
        .count()
        .groupBy("beat")
        .agg(
            F.sum("count").alias("records"),
            map_from_entries(collect_list(struct("hour_of_day", "count"))).alias(
                "by_hour"
            ),
        )
        .selectExpr("beat", "records", profile_expr)
    )


def _assign_clusters(profiles: DataFrame, fits: list[Centroids]) -> DataFrame:
    """Return one row per beat and ``fit``, with the nearest ``cluster`` (one-based) and its ``distance``."""
    squared_distance = "aggregate(zip_with(profile, centre, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x)"
    distances_expr = f"transform(centres, (centre, i) -> struct(sqrt({squared_distance}) AS distance, i + 1L AS cluster))"
    centroids_df = broadcast(
        create_literal_df(profiles.sparkSession, enumerate(fits), _FITS_SCHEMA)
    )
    joined_df = profiles.withColumn(
        "fit", explode(sequence(lit(0), lit(len(fits) - 1)))
    ).join(centroids_df, "fit")
    return joined_df.withColumn("nearest", array_min(expr(distances_expr))).select(
        *profiles.columns, "fit", "nearest.*"
    )


def _init_centroids(
    profiles: DataFrame, n_clusters: int, n_starts: int
) -> list[Centroids]:
    """Initialise centroids with k-means++, sampling in proportion to squared distance from the nearest centroid.

    Weighted sampling uses a hash-derived exponential variate per beat, so it needs only a plain aggregation.
    """
    fits: list[Centroids] = [[] for _ in range(n_starts)]
    for centroid_index in range(n_clusters):
        exp_variate = f"-ln((pmod(xxhash64(beat, fit, {centroid_index}), {2**52}) + 0.5D) / {2**52})"
        sampling_key = expr(f"coalesce(distance * distance, 1) / {exp_variate}")
        candidates = _assign_clusters(profiles, fits).filter(
            f"distance IS NULL OR distance > {_CONVERGENCE_TOLERANCE}"
        )
        for fit_id, profile in (
            candidates.groupBy("fit").agg(max_by("profile", sampling_key)).collect()
        ):
            fits[fit_id].append(profile)
    return fits


def _fit_kmeans(
    profiles: DataFrame, fits: list[Centroids], n_clusters: int
) -> Centroids:
    """Run Lloyd's algorithm until every fit converges and return the lowest-cost centroids.

    Convergence is guaranteed because the cost decreases monotonically.
    """
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))}) AS centre"
    )
    farthest = F.max(struct("distance", "profile")).alias("farthest")
    cluster_aggs = [
        F.min("beat").alias("least"),
        centroid,
        farthest,
        expr("sum(distance * distance) AS cost"),
    ]
    best: tuple[float, Centroids] = (inf, [])
    while fits:
        cluster_stats = (
            _assign_clusters(profiles, fits)
            .groupBy("fit", "cluster")
            .agg(*cluster_aggs)
            .collect()
        )
        unconverged: list[Centroids] = []
        for fit_id, rows in groupby(
            sorted(cluster_stats, key=lambda row: (row.fit, row.least)),
            lambda row: row.fit,
        ):
            new_centroids = _update_centroids(fit_stats := list(rows), n_clusters)
            if _has_converged(new_centroids, fits[fit_id]):
                best = min(
                    best,
                    (
                        round(sum(cluster.cost for cluster in fit_stats), 9),
                        new_centroids,
                    ),
                )
            elif new_centroids not in unconverged:
                unconverged.append(new_centroids)
        fits = unconverged
    return best[1]


def _update_centroids(cluster_stats: list[Row], n_clusters: int) -> Centroids:
    """Return the updated centroids, reseeding an empty cluster at the beat farthest from its centroid."""
    farthest = max(cluster.farthest for cluster in cluster_stats)
    reseeded = (
        [farthest.profile]
        if len(cluster_stats) < n_clusters
        and farthest.distance > _CONVERGENCE_TOLERANCE
        else []
    )
    return [cluster.centre for cluster in cluster_stats] + reseeded


def _has_converged(current: Centroids, previous: Centroids) -> bool:
    return len(current) == len(previous) and all(
        dist(*pair) < _CONVERGENCE_TOLERANCE for pair in zip(current, previous)
    )
