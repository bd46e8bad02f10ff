"""Tests comparing the generic operators with brute-force implementations on random data."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxledger.operators.communities import detect_communities
from paxledger.operators.components import connected_components
from paxledger.operators.joins import join_group_aggregates, join_many_to_many
from paxledger.operators.medians import median_summary
from paxledger.operators.nearest import find_nearest_targets
from paxledger.operators.pagerank import pagerank
from paxledger.operators.paths import propagate_min_labels
from paxledger.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    Timeline,
    transform_timelines,
)
from paxledger.plans.network import airport_communities, airport_importance
from tests.compare import assert_same_rows, connect_duckdb, to_tuples

EDGES_SCHEMA = "source string, target string, weight bigint"
PLACES_SCHEMA = "code string, position struct<latitude: double, longitude: double>"


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, data_root, awkward_data):
    return f"{data_root}/sf0.01" if request.param == "given" else awkward_data


def load_routes(data_dir):
    sql = """SELECT origin_airport, destination_airport, count(*) FROM bookings
        WHERE booking_status = 'CONFIRMED' AND origin_airport <> destination_airport GROUP BY ALL"""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("hot_key_rows", [200, 10**6])
def test_timeline(spark, set_conf, hot_key_rows):
    set_conf(HOT_KEY_ROWS_SETTING, hot_key_rows)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            rng.choice([None, rng.randrange(10**6), *[rng.randrange(500)] * 20]),
            tiebreaker,
            rng.choice([None, None, rng.randrange(-50, 10**4)]),
        )
        for tiebreaker in range(3000)
    ]
    source_df = spark.createDataFrame(rows, "key string, time int, tie int, value int")

    def add_window_columns(df, timeline):
        value = F.col("value")
        df = timeline.with_previous(df, "previous", value)
        df = timeline.with_next(df, "next", value)
        df = timeline.with_running_sum(df, "sum", F.coalesce(value, F.lit(0)))
        df = timeline.with_running_max(df, "max", value, include_current=False)
        window_sizes_df = df.groupBy(*{"key", "_slice"} & set(df.columns)).count()
        max_window_sizes.append(window_sizes_df.agg(F.max("count")).first()[0])
        return df

    max_window_sizes = []
    actual_df = transform_timelines(
        source_df, Timeline(["key"], ["time"], ["tie"]), add_window_columns
    )
    assert (max(max_window_sizes) < 400) == (hot_key_rows == 200)

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        key_rows.sort(key=lambda row: (-1 if row[1] is None else row[1], row[2]))
        values = [None, *(row[3] for row in key_rows), None]
        for i, row in enumerate(key_rows, start=1):
            preceding = [value for value in values[:i] if value is not None]
            running_sum = sum(preceding) + (row[3] or 0)
            running_max = max(preceding, default=None)
            expected.append(
                (*row, values[i - 1], values[i + 1], running_sum, running_max)
            )
    assert_same_rows(actual_df, expected)


def test_timeline_handles_more_hot_keys_than_partitions_and_splits_largest(
    spark, set_conf
):
    set_conf(HOT_KEY_ROWS_SETTING, 10)
    set_conf("spark.sql.shuffle.partitions", 2)
    key_sizes = {0: 300, **dict.fromkeys(range(1, 30), 20)}
    rows = [(key, time) for key, size in key_sizes.items() for time in range(size)]

    def add_window_columns(df, timeline):
        summed_df = timeline.with_running_sum(df, "sum", F.lit(1))
        return summed_df.withColumn("is_cut", F.lit("_slice" in summed_df.columns))

    source_df = spark.createDataFrame(rows, "key int, time int")
    actual = transform_timelines(
        source_df, Timeline(["key"], ["time"]), add_window_columns
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (key, time, time + 1) for key, time in rows
    ]
    split_keys = {row.key for row in actual if row.is_cut}
    assert 0 in split_keys and len(split_keys) == 4


def test_medians(spark):
    rng = random.Random(1)
    groups = {
        f"g{size}": [rng.randrange(-40, 200) for _ in range(size)]
        for size in range(1, 40)
    }
    groups |= {None: [5, 5, 5, 90], "apart": [0, 1000], "unknown": []}
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    source_df = spark.createDataFrame(rows, "key string, value bigint")
    assert_same_rows(
        median_summary(source_df, ["key"], "value", 16, total=F.col("value")),
        [
            (
                (key, float(statistics.median(values)), len(values), sum(values))
                if values
                else (key, None, 0, None)
            )
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("target_count", [0, 1, 150])
def test_nearest_targets(spark, target_count):
    rng = random.Random(1)

    def sample_position():
        spread = rng.choice([0.001, 0.05, 1])
        return (
            rng.uniform(-90, 90) * spread,
            (rng.uniform(-180, 180) * spread) % 360 - 180,
        )

    def haversine_km(start, end):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, pos) for pos in (start, end))
        hav = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))

    targets = [("tie-b", (10.0, 20.0)), ("tie-a", (10.0, 20.0))]
    targets = (targets + [(f"t{i}", sample_position()) for i in range(148)])[
        :target_count
    ]
    edge_cases = [
        (90.0, 0.0),
        (-90.0, 0.0),
        (0.0, 180.0),
        (10.0, 20.0),
        (-10.0, -160.0),
    ]
    points = [
        (str(pos), pos) for pos in edge_cases + [sample_position() for _ in range(300)]
    ]
    actual_df = find_nearest_targets(
        *(spark.createDataFrame(rows, PLACES_SCHEMA) for rows in (points, targets))
    )
    expected = [
        (
            code,
            *min((haversine_km(pos, target_pos), name) for name, target_pos in targets),
        )
        for code, pos in points
        if targets
    ]
    assert_same_rows(actual_df.select("code", "distance_km", "nearest"), expected)


def test_min_label_propagation_prefers_lower_cost_over_fewer_hops(spark):
    chain_edges = [(f"n{i}", f"n{i + 1}", 1) for i in range(12)]
    extra_edges = [("n0", "n11", 50), ("n5", "n0", 0), ("unreachable", "n1", 1)]
    edges_df = spark.createDataFrame(chain_edges + extra_edges, EDGES_SCHEMA)
    seeds_df = spark.createDataFrame(
        [("n0", 0), ("alone", 7)], "node string, label bigint"
    )
    assert_same_rows(
        propagate_min_labels(seeds_df, edges_df, lambda label: label + F.col("weight")),
        [("alone", 7), *((f"n{i}", i) for i in range(13))],
    )


@pytest.mark.parametrize("last_links", [0, 1000])
def test_connected_components_of_chain_star_and_random_edges(spark, last_links):
    rng = random.Random(1)
    chain_nodes = [f"c{i}" for i in rng.sample(range(1000), 200)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *(("star", f"s{i}") for i in range(200)),
        *(
            (f"r{rng.randrange(200)}", f"r{rng.randrange(200, 400)}")
            for _ in range(150)
        ),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges, ("loop", "loop")], "node string, other string"
    )
    assert_same_rows(
        connected_components(edges_df, last_links),
        [
            (node, min(component), len(component))
            for node, component in find_connected_components(edges).items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_group_aggregates_matches_plain_join_on_skewed_keys(spark, how):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    counts_df = df.filter("key != 7").groupBy("key").count()
    assert_same_rows(
        join_group_aggregates(df, counts_df, "key", "count", how),
        to_tuples(df.join(counts_df, "key", how)),
    )


def assert_is_pagerank(ranks, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    assert sorted(ranks) == nodes
    assert np.abs(expected - [ranks[node] for node in nodes]).sum() < 1e-9


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(900).selectExpr("if(id < 800, 0, id) AS key", "id AS a")
    right_df = spark.range(790, 820).selectExpr("if(id < 800, 0, id) AS key", "id AS b")
    joined_df = join_many_to_many(left_df, right_df, ["key"], block_rows=20)
    pairs = to_tuples(joined_df.select("*", F.spark_partition_id()))
    assert_same_rows(
        [pair[:-1] for pair in pairs], to_tuples(left_df.join(right_df, "key"))
    )
    assert max(Counter(pair[-1] for pair in pairs).values()) < len(pairs) / 3


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1)],
        [("a", "b", 1), ("b", "a", 9)],
        [*((f"n{i}", f"n{(i + 1) % 7}", 3) for i in range(7)), ("n0", "sink", 1)],
    ],
)
def test_pagerank_with_sinks_and_cycles(spark, edges):
    assert_is_pagerank(
        dict(pagerank(spark.createDataFrame(edges, EDGES_SCHEMA)).collect()), edges
    )


def test_airport_importance(spark, data_dir):
    routes = load_routes(data_dir)
    actual = airport_importance(spark, data_dir).collect()
    assert_is_pagerank({row.airport_code: row.importance for row in actual}, routes)
    for code, _, inbound, outbound in actual:
        assert inbound == sum(weight for _, target, weight in routes if target == code)
        assert outbound == sum(weight for source, _, weight in routes if source == code)


def assert_locally_optimal_communities(actual, edges, tolerance=0.002):
    graph = defaultdict(Counter)
    for source, target, weight in edges:
        graph[source][target] += weight
        graph[target][source] += weight
    nodes = sorted(graph)
    assert {node: degree for node, degree, _ in actual} == {
        n: graph[n].total() for n in nodes
    }
    adjacency = np.array([[graph[u][v] for v in nodes] for u in nodes], dtype=float)
    adjacency /= adjacency.sum()
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )

    def build_membership_matrix(label_by_node):
        labels = np.array([label_by_node[node] for node in nodes])
        return (labels[:, None] == np.unique(labels)).astype(float)

    community = {node: label for node, _, label in actual}
    internal_edges = [
        (u, v) for u in nodes for v in (u, *graph[u]) if community[u] == community[v]
    ]
    assert community == {
        node: min(component)
        for node, component in find_connected_components(internal_edges).items()
    }

    membership = build_membership_matrix(community)
    community_modularity = membership.T @ modularity_matrix @ membership
    assert 2 * np.triu(community_modularity, 1).max() <= tolerance
    affinity = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ membership
    assert (
        2 * (affinity.max(axis=1).clip(0) - (affinity * membership).sum(axis=1)).max()
        <= tolerance
    )

    heaviest_edges = [
        (node, min(graph[node], key=lambda v: (-graph[node][v], v))) for node in nodes
    ]
    baseline = build_membership_matrix(
        {
            node: min(component)
            for node, component in find_connected_components(heaviest_edges).items()
        }
    )
    assert (
        community_modularity.trace()
        >= (baseline.T @ modularity_matrix @ baseline).trace() - 1e-12
    )


def test_communities_of_a_random_graph(spark):
    rng = random.Random(1)
    pairs = {tuple(rng.sample(range(30), 2)) for _ in range(60)}
    edges = [(f"n{u}", f"n{v}", rng.choice([1, 1, 2, 5])) for u, v in sorted(pairs)]
    actual = detect_communities(spark.createDataFrame(edges, EDGES_SCHEMA)).collect()
    assert_locally_optimal_communities(actual, edges)


def test_airport_communities(spark, data_dir):
    actual = airport_communities(spark, data_dir).collect()
    assert_locally_optimal_communities(actual, load_routes(data_dir))
