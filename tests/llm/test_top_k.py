import math

import numpy as np
import pytest

from paxledger.llm.ball_tree import BallTreeNode, TopKSearch
from paxledger.llm.records import LONG_MAX, LONG_MIN
from paxledger.llm.top_k import quantise, top_inner_products
from tests.compare import assert_same_rows
from tests.llm.samples import embeddings, with_conflicting_columns


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("spread", "shard_bytes"), [(2, 2**24), (60, 2**24), (5, 9000)]
)
def test_top_k_matches_brute_force_with_ties_and_many_duplicates(
    spark, spread, shard_bytes
):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread, (4000, 6))
    matrix[rng.random(4000) < 0.33], matrix[0] = matrix[50], 0
    rows = list(enumerate(matrix.tolist()))
    vectors = embeddings(spark, rows, "bigint")
    assert_same_rows(
        top_inner_products(
            vectors.filter("vec_id % 50 = 0"), vectors, shard_bytes=shard_bytes
        ),
        brute_force_top_k(rows, rows[::50], 20),
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [-(2**30), 3]),
        (4, [1]),
    ]
    vectors = embeddings(spark, rows, "bigint")
    assert_same_rows(
        top_inner_products(vectors, vectors), brute_force_top_k(rows, rows, 20)
    )
    overflow_df = embeddings(
        spark, [(0, [2**40]), (1, [2**40]), (2, [-(2**40)])], "bigint"
    )
    assert_same_rows(
        top_inner_products(overflow_df.filter("vec_id = 0"), overflow_df),
        [(0, 1, 1, LONG_MAX), (0, 2, 2, LONG_MIN)],
    )


def test_handles_invalid_vectors_null_ids_duplicate_rows_and_extra_columns(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (None, [1.0]),
    ]
    rows = [
        (0, [0.5, -0.01]),
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, []),
        *invalid_rows,
    ]
    vectors = with_conflicting_columns(embeddings(spark, rows), "score", "rank")
    vectors = vectors.withColumn("embedding", quantise("embedding", 64))
    valid_rows = [(0, [32, -1]), (1, [64, 64]), (2, [])]
    assert_same_rows(
        top_inner_products(vectors, vectors),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_handles_separate_query_table_and_empty_input(spark):
    single_row_df = embeddings(spark, [(0, [2])], "bigint")
    empty_df = embeddings(spark, [], "bigint")
    assert_same_rows(
        top_inner_products(single_row_df, single_row_df, skip_own_id=False),
        [(0, 1, 0, 4)],
    )
    assert (
        top_inner_products(single_row_df, empty_df).isEmpty()
        and top_inner_products(empty_df, single_row_df).isEmpty()
    )


def test_bounds_and_shared_kth_score_prune_search():
    rng = np.random.default_rng(0)
    points = rng.integers(-900, 900, (50, 8)).repeat(200, 0) + rng.integers(
        -9, 9, (10_000, 8)
    )
    tree = BallTreeNode(np.arange(10_000), points, 32)
    queries = points[::500]
    baseline_search = TopKSearch(
        queries, 5, np.full(20, LONG_MIN), np.full(20, LONG_MAX)
    )
    scores = baseline_search.run(tree, None)[2].reshape(20, 5)
    assert (scores == -np.sort(-(queries @ points.T))[:, :5]).all()
    assert baseline_search.scored_pairs < 0.2 * 20 * 10_000
    thresholded_search = TopKSearch(
        queries, 5, 2 * scores[:, 0], np.zeros(20, np.int64)
    )
    assert not thresholded_search.run(tree, None)[0].size
    assert thresholded_search.scored_pairs < baseline_search.scored_pairs / 2
