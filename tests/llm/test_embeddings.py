import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hexdemand.llm.embeddings import (
    cluster_by_embedding,
    compute_principal_axes,
    iter_similar_pairs,
)
from tests.llm.support import reference_connected_components
from tests.support import create_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(n_rows: int, length: int) -> np.ndarray:
    """Generate clustered vectors with many cosine similarities on either side of 0.93."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_rows // 8, length))
    noisy_vectors = rng.normal(rng.choice(centroids, n_rows), 0.3)
    return noisy_vectors * np.geomspace(1, 0.2, length)


def pairwise_cosine_similarity(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 0.999])
@pytest.mark.parametrize("length", [1, 3, 33])
def test_early_pruning_keeps_all_similar_pairs(threshold, length):
    matrix = make_clustered_vectors(400, length)
    indices = np.arange(400)
    axes = np.linalg.svd(matrix, full_matrices=False).Vh.T
    pair_batches = iter_similar_pairs(matrix, axes, indices, indices, threshold)
    actual_pairs = sorted(pair for i, j in pair_batches for pair in zip(i, j))
    assert actual_pairs == list(
        zip(*np.nonzero(np.triu(pairwise_cosine_similarity(matrix) >= threshold, 1)))
    )


@pytest.mark.parametrize("tile_rows", [40, 4096])
def test_clusters_match_brute_force(spark, tile_rows):
    matrix = make_clustered_vectors(600, 16)
    matrix[::3] = matrix[0]
    labels = np.arange(600) % 4 // 3
    rows = list(zip(range(600), matrix.tolist(), labels.tolist()))
    adjacency = (pairwise_cosine_similarity(matrix) >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    clusters = cluster_by_embedding(
        create_dataframe(spark, rows, VECTORS_SCHEMA), 0.93, tile_rows=tile_rows
    )
    assert collect_sorted_rows(clusters) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


def test_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
        (3, [3e-300, 4e-300], 0),
        (4, [3.0, 4.0], 1),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0, 0.0], 0),
        (8, [3.0, 4.0, -0.0], 0),
        *[(9, [-3.0, -4.0], 0)] * 2,
        (None, [3.0, 4.0], 0),
        *[(20 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)],
    ]
    conflicting_columns = {
        name: lit("x") for name in ("id", "block", "vector", "n_links", "kept")
    }
    assert collect_sorted_rows(
        cluster_by_embedding(
            create_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
                conflicting_columns
            ),
            0.93,
        )
    ) == [
        (None, 0, None, True),
        *[(n, 2, 1, n == 1) for n in (1, 2, 3)],
        *[(n, 0, n, True) for n in (4, 5, 6)],
        *[(n, 1, 7, n == 7) for n in (7, 8)],
        *[(9, 1, 9, True)] * 2,
        *[(n, 0, n, True) for n in range(20, 32)],
    ]


def test_similarity_threshold_is_inclusive():
    matrix = np.array([[1.0, 0.0], [4.0, 3.0]])
    indices = np.arange(2)
    axes = np.linalg.svd(matrix).Vh.T
    for threshold, n_pairs in ((0.8, 1), (math.nextafter(0.8, 1), 0)):
        pair_batches = iter_similar_pairs(matrix, axes, indices, indices, threshold)
        assert sum(len(i) for i, _ in pair_batches) == n_pairs


@pytest.mark.parametrize("length", [8, 64, 1536])
def test_rounded_bounds_keep_pairs_just_above_threshold(length):
    """All vectors lie in the plane of the first two axes, so the bound equals the similarity."""
    angles = np.random.default_rng(1).uniform(0, 2 * math.pi, 200)
    angles = np.concatenate(
        [angles + math.acos(c) for c in (1, 0.93 + 1e-12, 0.93 - 1e-12)]
    )
    matrix = np.zeros((600, length))
    indices = np.arange(600)
    matrix[:, 0], matrix[:, 1] = np.cos(angles), np.sin(angles)
    pair_batches = iter_similar_pairs(matrix, np.eye(length), indices, indices, 0.93)
    actual_pairs = {pair for i, j in pair_batches for pair in zip(i, j)}
    assert all(
        (n, n + 200) in actual_pairs and (n, n + 400) not in actual_pairs
        for n in range(200)
    )


def test_principal_axes_are_sorted_by_descending_eigenvalue(spark):
    vectors = [([0.1, 5.0, 1.0], 3), ([-0.1, -5.0, 1.0], 3), ([1.0, 1.0], 2)]
    axes = compute_principal_axes(
        create_dataframe(spark, vectors, "vector array<double>, length int")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]
