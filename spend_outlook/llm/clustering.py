"""Exact k-means on integer vectors, with a pruned nearest-centroid search.

The means and deviations (norms after centering) of two n-dimensional vectors give a lower bound on their distance::

    distance^2 >= n * (mean - other mean)^2 + (deviation - other deviation)^2

Centroids are sorted by mean and scanned outward from each vector's mean. A centroid is pruned if its lower bound
exceeds the best distance so far, and the scan stops once the mean term alone does. This is equal-average equal-variance
search (Lee and Chen, "Fast Closest Codeword Search Algorithm for Vector Quantization", 1994). The bounds are only used
for pruning; assignments use exact integer distances, so the result is the same on any Spark cluster.

Each iteration is one pass over the materialized vectors, and only per-task partial sums are shuffled.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spend_outlook.errors import SettingsError
from spend_outlook.storage import scratch_folder, temporary_folder

# Bounds are computed in floating point, so prune only when a bound exceeds the best distance by more than this.
_ROUNDING_MARGIN = 0.01


@dataclass(frozen=True)
class Clustering:
    """K-means result: ``centroids`` (one per row) and ``members`` (vec_id, cluster and squared distance)."""

    centroids: np.ndarray
    members: DataFrame


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, squared distance, cluster inertia, total inertia and centroid digest."""
    clustering = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia_by_cluster = dict(
        clustering.members.groupBy("cluster").sum("distance").collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster, 0)
        for cluster in range(len(clustering.centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.members.withColumns(
        {
            "cluster_inertia": F.get(F.lit(inertias).cast("array<long>"), "cluster"),
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )


def cluster_vectors(
    embeddings: DataFrame,
    k: int = 8,
    max_iterations: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Run k-means on (vec_id, embedding) rows, quantizing each component x to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each iteration assigns every
    vector to its nearest centroid (lowest index on ties), then updates each centroid to the floor of its cluster's
    mean. Empty clusters keep their centroid. A final assignment pass follows the last iteration.

    Vectors are dropped if they are null, have the wrong length, or contain a null or non-finite component. Duplicate
    rows count separately. Rows with a null id are clustered but rank last for initialization, where ties are broken
    by vector. With fewer than ``k`` vectors there are fewer centroids, and empty input gives none. Other columns are
    ignored. Raises ``SettingsError`` if the squared distances could overflow 64 bits.
    """
    if min(k, dimensions) < 1:
        raise SettingsError("Clustering needs at least one cluster and one dimension")
    spark = embeddings.sparkSession
    out_dir = scratch_folder(embeddings.sparkSession, "clusters")
    stats = Observation()
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == dimensions) & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(components, lambda x: F.floor(x * scale)).alias("vector")

    with temporary_folder(spark, "vectors") as tmp_dir:
        min_max = F.min(F.array_min("vector")).alias("least"), F.max(
            F.array_max("vector")
        ).alias("greatest")
        embeddings.filter(is_valid).select("vec_id", vector).observe(
            stats, *min_max
        ).write.parquet(f"{tmp_dir}/all")
        if (
            dimensions * (2 * max(abs(value or 0) for value in stats.get.values())) ** 2
            >= 2**63
        ):
            raise SettingsError(
                f"At scale {scale}, the distances of these vectors would not fit into 64 bits"
            )
        vectors_df = spark.read.parquet(f"{tmp_dir}/all")

        id_hash = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        initial_rows = (
            vectors_df.orderBy(id_hash.asc_nulls_last(), "vector").limit(k).collect()
        )
        centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
            -1, dimensions
        )
        for _ in range(max_iterations):
            previous_centroids, centroids = centroids, _update_centroids(
                centroids, vectors_df
            )
            if np.array_equal(previous_centroids, centroids):
                break
        _assign_clusters(centroids, vectors_df).write.parquet(out_dir)
    return Clustering(centroids, spark.read.parquet(out_dir))


def _update_centroids(centroids: np.ndarray, vectors_df: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    k, dimensions = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds each cluster's vector count.
        sums = np.zeros((k, dimensions + 1), np.int64)
        for batch in filter(len, batches):
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            np.add.at(
                sums,
                nearest_centroids(matrix, centroids)[0],
                np.insert(matrix, dimensions, 1, axis=1),
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partial_sums = vectors_df.select("vector").mapInArrow(
        sum_partition, "cell BIGINT, amount BIGINT"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    sums = np.zeros((k, dimensions + 1), np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    cluster_sizes = sums[:, -1:]
    return np.where(cluster_sizes > 0, sums[:, :-1] // cluster_sizes.clip(1), centroids)


def _assign_clusters(centroids: np.ndarray, vectors_df: DataFrame) -> DataFrame:
    @F.arrow_udf("struct<cluster: int, distance: bigint>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy().reshape(-1, centroids.shape[1])
        labels, distances, _ = nearest_centroids(matrix, centroids)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster", "distance"]
        )

    return vectors_df.select("vec_id", find_nearest("vector").alias("nearest")).select(
        "vec_id", "nearest.*"
    )


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each vector's nearest centroid index and squared distance, plus the number of distances computed.

    Ties go to the lowest index. The scan is vectorized: each step advances all active vectors to their next candidate.
    """
    means, deviations = _mean_and_deviation(vectors)
    centroid_means, centroid_deviations = _mean_and_deviation(centroids)
    mean_order = np.argsort(centroid_means)
    # An infinite sentinel at each end stops the scan in that direction.
    sorted_means = np.concatenate([[-np.inf], centroid_means[mean_order], [np.inf]])
    upper = np.searchsorted(sorted_means, means)
    lower = upper - 1

    labels = np.zeros(len(vectors), np.int64)
    distances = np.full(len(vectors), np.iinfo(np.int64).max)
    active, num_computed = np.arange(len(vectors)), 0
    while len(active):
        gap_up = sorted_means[upper[active]] - means[active]
        gap_down = means[active] - sorted_means[lower[active]]
        radius = np.sqrt(distances[active]) + _ROUNDING_MARGIN
        is_active = np.minimum(gap_up, gap_down) <= radius
        active = active[is_active]
        gap_up = gap_up[is_active]
        gap_down = gap_down[is_active]
        radius = radius[is_active]
        candidates = mean_order[
            np.where(gap_up < gap_down, upper[active], lower[active]) - 1
        ]
        upper[active] += gap_up < gap_down
        lower[active] -= gap_up >= gap_down

        in_range = (
            np.hypot(
                np.minimum(gap_up, gap_down),
                deviations[active] - centroid_deviations[candidates],
            )
            <= radius
        )
        rows = active[in_range]
        candidates = candidates[in_range]
        differences = vectors[rows] - centroids[candidates]
        sq_distances = np.einsum("ij,ij->i", differences, differences)
        is_better = (sq_distances < distances[rows]) | (
            (sq_distances == distances[rows]) & (candidates < labels[rows])
        )
        labels[rows[is_better]], distances[rows[is_better]] = (
            candidates[is_better],
            sq_distances[is_better],
        )
        num_computed += len(rows)
    return labels, distances, num_computed


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's projection onto the all-ones axis (mean * sqrt(n)) and its distance from that axis."""
    means = vectors.mean(axis=1, keepdims=True)
    return means[:, 0] * math.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means, axis=1
    )
