import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.errors import SettingsError
from spend_outlook.llm.clustering import (
    cluster_vectors,
    embedding_clusters,
    nearest_centroids,
)
from tests.llm.corpus import (
    write_input_tables,
    collect_sorted,
    table,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector, centroids):
    distances = [
        sum((x - y) ** 2 for x, y in zip(vector, centroid)) for centroid in centroids
    ]
    return min(distances), distances.index(min(distances))


def test_sample_embedding_clusters_match_reference_k_means(spark, small_tables):
    rows = (
        pq.read_table(f"{small_tables}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"3:{vec_id}"))[:8]
    ]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for vector in vectors.values():
            clusters[nearest(vector, centroids)[1]].append(vector)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]

    assignments = {
        vec_id: nearest(vector, centroids) for vec_id, vector in vectors.items()
    }
    inertias = [
        sum(
            distance
            for distance, assigned_id in assignments.values()
            if assigned_id == cluster_id
        )
        for cluster_id in range(8)
    ]
    assert collect_sorted(embedding_clusters(spark, small_tables)) == [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, (distance, cluster_id) in assignments.items()
    ]


MATRICES = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=12
)


@given(MATRICES, MATRICES, st.sampled_from([1, 2**27 + 1]), st.sampled_from([0, 2**28]))
def test_search_returns_first_nearest_centroid_even_with_tight_bounds(
    vectors, centroids, scale, shift
):
    vectors, centroids = (
        np.array(rows) * scale + shift for rows in (vectors, centroids)
    )
    cluster_ids, distances, _ = nearest_centroids(vectors, centroids)
    assert list(zip(distances, cluster_ids)) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


@pytest.mark.parametrize(
    "direction", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["means", "deviations"]
)
def test_either_bound_alone_prunes_distance_computations(direction):
    rng = np.random.default_rng(0)
    centroids = rng.permutation(100)[:, None] * 100 * np.array(direction)
    cluster_ids, _, n_distances = nearest_centroids(
        centroids + rng.integers(-9, 9, centroids.shape), centroids
    )
    assert cluster_ids.tolist() == list(range(100))
    assert n_distances < 10 * 100


def test_handles_edge_case_rows_ties_and_empty_cluster(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.0] * 100_000,
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [-0.5, 0.0]),
        (1, [-0.5, 0.0]),
        (2, [9.0, 9.0]),
        (None, [9.0, 12.0]),
    ]
    clustering = cluster_vectors(
        with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA)),
        3,
        dimensions=2,
        scale=1,
    )
    centroids = clustering.centroids.tolist()
    assert sorted(centroids) == [[-1, 0], [-1, 0], [9, 10]]
    near_id = centroids.index([-1, 0])
    far_id = centroids.index([9, 10])
    assert collect_sorted(clustering.members) == [
        (1, near_id, 0),
        (1, near_id, 0),
        (2, far_id, 1),
        (None, far_id, 4),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_vectors_than_clusters(spark, tmp_path, count):
    input_dir = write_input_tables(
        tmp_path, embeddings=table(spark, [(5, [0.0] * 64)] * count, EMBEDDINGS_SCHEMA)
    )
    assert (
        collect_sorted(embedding_clusters(spark, input_dir))
        == [(5, 0, 0, 0, 0, sha256(",".join("0" * 64)))] * count
    )


def test_rejects_vectors_whose_distances_would_overflow(spark):
    with pytest.raises(SettingsError, match="64 bits"):
        cluster_vectors(table(spark, [(1, [-1e30] * 64)], EMBEDDINGS_SCHEMA))
