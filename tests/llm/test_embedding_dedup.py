import math

import numpy as np
import pytest

from paxledger.llm.embedding_dedup import Block, embedding_groups, principal_axes
from tests.compare import assert_same_rows
from tests.llm.samples import (
    embeddings,
    label_connected_components,
    with_conflicting_columns,
)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(matrix, threshold):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= threshold
    groups = label_connected_components(len(matrix), np.argwhere(adjacency).tolist())
    return [
        (row, int(adjacency[row].sum()) - 1, group, row == group)
        for row, group in enumerate(groups)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.995), (70, 0.95), (40, 0.5)])
def test_neighbor_counts_and_groups_match_brute_force(spark, width, threshold):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width)) * np.geomspace(3, 0.5, width)
    cluster_points = (
        centroids[rng.integers(40, size=700)] + rng.normal(size=(700, width)) * 0.4
    )
    scaled_duplicates = cluster_points[0] * rng.choice([1, 1, 2, 3.5, 7], size=(300, 1))
    matrix = rng.permutation(np.vstack([cluster_points, scaled_duplicates]))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    assert_same_rows(
        embedding_groups(vectors, threshold=threshold, band_bytes=500 * width),
        brute_force_dedup(matrix, threshold),
    )


def test_multi_block_bands_match_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4000, 8)) * np.geomspace(2, 1, 8)
    assert_same_rows(
        embedding_groups(embeddings(spark, enumerate(matrix.tolist()))),
        brute_force_dedup(matrix, 0.95),
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(0, [1.0, 0.0, 0.0, 0.0, 0.0]), (1, [19.0, 6.0, 1.0, 1.0, 1.0])]
    rows.append((2, [19 - 1e-11, -6.0, -1.0, -1.0, -1.0]))
    assert_same_rows(
        embedding_groups(embeddings(spark, rows)),
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)],
    )


def test_handles_invalid_vectors_null_ids_duplicate_rows_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [(20, [1e300, 0.0]), (21, [5e-324]), (21, [5e-324]), (None, [2.0, 0.0, 0.0])]
    vectors = embeddings(spark, [*enumerate(invalid_vectors), *rows])
    assert_same_rows(
        embedding_groups(with_conflicting_columns(vectors, "kept", "band")),
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in rows),
        ],
    )


def test_handles_empty_input(spark):
    assert embedding_groups(embeddings(spark, [])).isEmpty()


def test_principal_axes_are_sorted_by_descending_variance(spark):
    matrix = np.random.default_rng(0).normal(size=(500, 3)) * [1, 9, 3]
    axes = principal_axes(
        embeddings(spark, enumerate(matrix.tolist())).select("embedding"), 3
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_dissimilar_vectors_are_pruned_after_leading_dimensions():
    rotated = normalize_rows(np.random.default_rng(0).normal(size=(40, 64)))
    left = Block(np.arange(20), rotated[:20])
    right = Block(np.arange(20), rotated[20:])
    left.as_left[1:] = [None, None]
    assert not left.reaching(right, 0.95)[0].size
