import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from paxledger.llm.simhash_dedup import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprints,
    assign_simhash_groups,
)
from paxledger.llm.vantage_tree import VantageTree
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    label_connected_components,
    with_conflicting_columns,
    make_documents_df,
)


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(points, max_distance=3):
    points = np.array(points, np.uint64)
    return [
        tuple(pair)
        for pair in np.argwhere(
            np.bitwise_count(points[:, None] ^ points) <= max_distance
        )
    ]


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, most a small Hamming distance from the first or previous one."""
    rng, points = random.Random(count), [0]
    for _ in range(count):
        base = rng.choice([points[0], points[-1], points[-1], rng.getrandbits(64)])
        points.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "Four words tie Bits",
        "la " * 70_000,
        random_text(random.Random(0), 500),
    ]
    expected = [reference_fingerprint(text, size) for text in texts]
    assert compute_fingerprints(pa.array(texts), size).tolist() == expected


@pytest.mark.parametrize("reach", [0, 3, 7])
def test_vp_tree_finds_all_pairs_within_hamming_distance(reach):
    points = generate_clustered_fingerprints(1500)
    actual = {
        pair
        for queries, neighbors in VantageTree(points, 8).matches(points, reach)
        for pair in zip(queries, neighbors, strict=True)
    }
    assert actual == set(find_pairs_within_distance(points, reach))


def test_confined_vp_tree_matches_nearby_queries_and_prunes_distant_ones():
    points = generate_clustered_fingerprints(3000)
    indexed_points = points[points & 0xFFFF == 0]
    tree = VantageTree(indexed_points, 8, confined=True)
    actual = {
        pair
        for matches in tree.matches(points, 3)
        for pair in zip(*matches, strict=True)
    }
    assert actual == set(
        map(tuple, np.argwhere(np.bitwise_count(points[:, None] ^ indexed_points) <= 3))
    )
    assert not list(tree.visits(indexed_points ^ 0x0303, 3))


def test_vp_tree_visits_scale_sublinearly_with_leaf_count():
    points = np.random.default_rng(0).integers(0, 2**64, 2**16, np.uint64)
    large_leaf_visits, small_leaf_visits = (
        sum(
            len(queries)
            for _, queries in VantageTree(points, leaf_size).visits(points[:1000], 3)
        )
        for leaf_size in (256, 16)
    )
    assert small_leaf_visits < 4 * large_leaf_visits


def test_vp_tree_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(points, 32)
    visits = sum(
        len(queries) for _, queries in tree.visits(points, 3, tree.homes(points))
    )
    assert visits < 0.06 * len(points) * len(tree.leaves)


def test_connected_components_across_shards_match_brute_force(spark):
    points = generate_clustered_fingerprints(3000)
    rows = [((node, 0), int(point)) for node, point in enumerate(points.view(np.int64))]
    fingerprints_df = spark.createDataFrame(
        rows, "node struct<id: long, variant: long>, fingerprint long"
    )
    edges = [
        (row.node.id, row.other.id)
        for row in find_near_duplicate_edges(fingerprints_df, 3, 100).collect()
    ]
    expected = label_connected_components(
        len(points), find_pairs_within_distance(points)
    )
    assert label_connected_components(len(points), edges) == expected


def test_groups_exact_and_near_duplicates(spark):
    rng = random.Random(1)
    originals = [random_text(rng, 300) for _ in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{rng.choice(originals)} {random_text(rng, n % 6)}" for n in range(200)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = label_connected_components(
        len(texts), find_pairs_within_distance(fingerprints)
    )
    assert len(set(groups)) < len(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    assert_same_rows(
        assign_simhash_groups(documents(spark, texts)),
        zip(range(len(texts)), signed_fingerprints, groups, strict=True),
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a b c"),
        (4, "A b c"),
        (4, "A b c"),
        (4, "other"),
        (None, "alone"),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id", "leader"
    )
    assert_same_rows(
        assign_simhash_groups(docs).drop("fingerprint"),
        [(None, 4), *[(4, 4)] * 3, (None, None), (9, 9)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[2:])


def test_handles_empty_input(spark):
    assert assign_simhash_groups(documents(spark, [])).isEmpty()
