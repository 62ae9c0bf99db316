"""k-means clustering of L2-normalized embeddings.

A single random initialization often splits a large research area and merges two small ones, and
restarts over the full table are expensive. The table is therefore first summarized, group by group,
into a bounded set of weighted points (Guha et al., 2003). The best of several initializations on
that summary is then refined on all rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import lengths, to_matrix, to_vectors
from paperloom.functions.vectors import l2_normalize
from paperloom.operators.partitioning import repartition_if_small
from paperloom.operators.vector_means import mean_vectors
from paperloom.sources.scratch import materialize_with_metrics

# Groups of about GROUP_POINTS are reduced to POINTS_PER_GROUP until at most MAX_SUMMARY_POINTS remain.
GROUP_POINTS = 1_024
POINTS_PER_GROUP = 64
MAX_SUMMARY_POINTS = 1_024
_NUM_INITIALIZATIONS = 20
_MAX_LOCAL_ITERATIONS = 20
# Refinement stops once at most this fraction of rows would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.01


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_dists = (
        lengths(points)[:, None] ** 2
        - 2 * (points @ centroids.T)
        + lengths(centroids) ** 2
    )
    return np.maximum(sq_dists.round(12), 0)


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, starts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids and their weights from the best of ``starts`` greedy k-means++ runs."""
    rng = np.random.default_rng(0)
    pairwise_sq_dists = _squared_distances(points, points)
    results = []
    for _ in range(starts):
        seeds = [rng.choice(len(points), p=weights / weights.sum())]
        while (
            len(seeds) < k
            and (min_sq_dists := pairwise_sq_dists[seeds].min(axis=0)).any()
        ):
            candidates = rng.choice(
                len(points), 8, p=min_sq_dists * weights / (min_sq_dists @ weights)
            )
            seeds.append(
                candidates[
                    (
                        np.minimum(pairwise_sq_dists[candidates], min_sq_dists)
                        @ weights
                    ).argmin()
                ]
            )
        centroids = points[seeds]
        sq_dists = pairwise_sq_dists[:, seeds]
        for _ in range(_MAX_LOCAL_ITERATIONS):
            labels = sq_dists.argmin(axis=1)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            sq_dists = _squared_distances(points, centroids)
            if np.array_equal(sq_dists.argmin(axis=1), labels):
                break
        results.append(
            (sq_dists.min(axis=1) @ weights, centroids, member_weights.sum(axis=1))
        )
    return min(results, key=lambda result: result[0])[1:]


def _initialize_centroids(
    unit_vectors: DataFrame, num_points: int, k: int
) -> np.ndarray:
    def summarize_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        points = to_matrix(group["vector"])
        weights = group["weight"].to_numpy()
        centroids, cluster_weights = _fit_kmeans(
            points, weights, POINTS_PER_GROUP, starts=1
        )
        ids = group["id"][: len(cluster_weights)]
        return pa.table(
            {"id": ids, "vector": to_vectors(centroids), "weight": cluster_weights}
        )

    summary = unit_vectors
    while summary is unit_vectors or num_points > MAX_SUMMARY_POINTS:
        num_groups = math.ceil(num_points / GROUP_POINTS)
        grouped = summary.groupBy(
            F.pmod(F.xxhash64("id", F.lit(num_groups)), F.lit(num_groups))
        )
        summary = grouped.applyInArrow(
            summarize_group, "id string, vector array<double>, weight double"
        )
        num_points = num_groups * POINTS_PER_GROUP
    points = summary.toArrow().sort_by("id")
    return _fit_kmeans(
        to_matrix(points["vector"]),
        points["weight"].to_numpy(),
        k,
        _NUM_INITIALIZATIONS,
    )[0]


def _assign_clusters(
    unit_vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign each row the ``cluster_id`` of its nearest centroid.

    Also adds the ``distance`` to that cluster's mean, and ``unsettled``, which flags rows whose
    nearest mean belongs to another cluster.
    """

    @F.arrow_udf("cluster_id int, distance double, unsettled boolean")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        labels = _squared_distances(points, centroids).argmin(axis=1)
        needs_reassignment = _squared_distances(points, means).argmin(axis=1) != labels
        columns = [
            labels.astype(np.int32),
            lengths(points - means[labels]),
            needs_reassignment,
        ]
        return pa.StructArray.from_arrays(
            columns, ["cluster_id", "distance", "unsettled"]
        )

    return unit_vectors.withColumn("place", assign_batch("vector")).select(
        *unit_vectors.columns, "place.*"
    )


def cluster_points(points: DataFrame, k: int) -> DataFrame:
    """Deterministically group one model's embeddings into at most ``k`` clusters.

    Returns ``(article_id, cluster_id, cluster_size, distance)``, where ``distance`` is the Euclidean
    distance from the L2-normalized point to its cluster mean.
    """
    normalized = repartition_if_small(points).select(
        "id", l2_normalize(F.col("vector")).alias("vector"), F.lit(1.0).alias("weight")
    )
    unit_vectors, metrics = materialize_with_metrics(normalized, count=F.count("*"))
    if not metrics["count"]:
        schema = (
            "article_id string, cluster_id int, cluster_size bigint, distance double"
        )
        return points.sparkSession.createDataFrame([], schema)

    means = _initialize_centroids(unit_vectors, metrics["count"], k)
    # Every iteration that reassigns a row lowers the total squared distance, so the loop terminates.
    while True:
        centroids, means, sizes = means, means.copy(), np.zeros(len(means), np.int64)
        cluster_stats = mean_vectors(
            _assign_clusters(unit_vectors, centroids, centroids), ["cluster_id"]
        ).toArrow()
        cluster_ids = cluster_stats["cluster_id"].to_numpy()
        means[cluster_ids], sizes[cluster_ids] = (
            to_matrix(cluster_stats["vector"]),
            cluster_stats["count"].to_numpy(),
        )
        assignments = _assign_clusters(unit_vectors, centroids, means)
        if (
            assignments.filter("unsettled").count()
            <= _CONVERGENCE_THRESHOLD * metrics["count"]
        ):
            break
    cluster_size = F.get(F.lit(sizes), F.col("cluster_id")).cast("bigint")
    return assignments.select(
        F.col("id").alias("article_id"),
        "cluster_id",
        cluster_size.alias("cluster_size"),
        "distance",
    )
