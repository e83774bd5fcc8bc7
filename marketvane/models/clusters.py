"""K-means clustering of minutes into market states by direction, intensity and breadth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.operators.series import Series, row_count
from marketvane.scratch import checkpointed

MEASURES = ("mean_z", "mean_abs_z", "rising_share")

# K-means has converged once at most this fraction of minutes would be reassigned.
_CONVERGENCE_FRACTION = 0.005


def compute_minute_measures(features: DataFrame) -> DataFrame:
    """Compute the ``MEASURES`` columns for every minute that has a z-score."""
    return (
        features.where(F.col("zret_60m").isNotNull())
        .groupBy("minute_ts")
        .agg(
            F.avg("zret_60m").alias("mean_z"),
            F.avg(F.abs("zret_60m")).alias("mean_abs_z"),
            F.avg((F.col("ret_1m") > 0).cast("int")).alias("rising_share"),
        )
    )


def cluster_minutes(measures: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no``, numbering the clusters by ascending centroid ``mean_z``.

    Lloyd's algorithm is initialised from equal-sized ``mean_z`` buckets, which MLlib's k-means does
    not support. This needs no random seed, and the result is never worse than the initial split.
    """
    measures = checkpointed(measures)
    count, *stddevs = measures.agg(F.count("*"), *map(F.stddev_pop, MEASURES)).first()
    scaled = [
        F.col(name) / (stddev or 1.0)
        for name, stddev in zip(MEASURES, stddevs, strict=True)
    ]
    series = Series.balanced(measures, [], ["mean_z", "minute_ts"])
    ranked = series.with_running(position=row_count()).frame()
    points = checkpointed(ranked.withColumn("point", F.array(*scaled)))

    cluster = F.floor((F.col("position") - 1) * num_clusters / max(count, 1)).cast(
        "int"
    )
    centroids, _ = _update_centroids(points, cluster, cluster)
    # Each iteration lowers the within-cluster sum of squares, so assignments cannot cycle.
    while count:
        nearest_cluster = _find_nearest_cluster(centroids)
        next_centroids, num_reassigned = _update_centroids(
            points, cluster, nearest_cluster
        )
        if num_reassigned <= _CONVERGENCE_FRACTION * count:
            break
        cluster = nearest_cluster
        centroids = next_centroids

    sorted_clusters = F.lit(sorted(centroids, key=centroids.get)).cast("array<int>")
    cluster_no = F.array_position(sorted_clusters, cluster) - 1
    return points.select(*measures.columns, cluster_no.cast("int").alias("cluster_no"))


def _update_centroids(
    points: DataFrame, old_cluster: Column, new_cluster: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroids for ``new_cluster`` and the number of reassigned points."""
    centroid = F.array(
        *(F.avg(F.col("point")[index]) for index in range(len(MEASURES)))
    )
    cluster_stats = (
        points.select("point", old_cluster.alias("old"), new_cluster.alias("new"))
        .groupBy("new")
        .agg(
            centroid.alias("centre"),
            F.count_if(F.col("old") != F.col("new")).alias("moved"),
        )
        .collect()
    )
    return {row.new: row.centre for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _find_nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    """Return an expression for the cluster whose centroid is nearest to the ``point`` column."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )
        candidates.append(
            F.expr(f"struct({distance} AS distance, {cluster} AS cluster)")
        )
    return F.array_min(F.array(*candidates))["cluster"]
