"""Connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.operators.disjoint_sets import DisjointSets
from paxledger.operators.joins import join_group_aggregates
from paxledger.session import register_pickle_by_value
from paxledger.sources.scratch import MaterializedResult

register_pickle_by_value(__name__)


def connected_components(links: DataFrame, max_local_edges: int = 200_000) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with its ``component``.

    A component's ID is its smallest node, and ``size`` is its node count. Self-loops are ignored,
    so only nodes with a neighbour are returned.

    Each iteration maps every node to itself or a neighbour by pseudorandom priority. This shrinks
    the graph by a constant factor, so the iteration count is logarithmic in component size, even
    for a long chain. Once at most ``max_local_edges`` edges remain, a single task resolves them
    with union-find. To avoid skew, neighbourhoods are only ever aggregated, and the rows of a
    high-degree node or large component are never shuffled to one partition.
    """
    graph = MaterializedResult(_deduplicate_edges(links))
    merge_maps: list[MaterializedResult] = []
    while True:
        merge_maps.append(
            MaterializedResult(_choose_merge_targets(graph.rows, salt=len(merge_maps)))
        )
        contracted = _relabel_endpoint(
            _relabel_endpoint(graph.rows, "node", merge_maps[-1]),
            "other",
            merge_maps[-1],
        )
        graph = graph.replaced_by(_deduplicate_edges(contracted))
        if (num_edges := graph.rows.count()) <= max_local_edges:
            break
    if num_edges:
        merge_maps.append(MaterializedResult(_resolve_small_graph(graph.rows)))
    graph.release()

    # Compose the merge mappings in reverse order, starting with the last and smallest.
    roots = merge_maps.pop()
    for merges in reversed(merge_maps):
        roots = _compose_merges(merges, roots)
    summaries = roots.rows.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    labelled = join_group_aggregates(
        roots.rows, MaterializedResult(summaries).rows, "into", "size"
    )
    return labelled.select("node", "component", "size")


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _choose_merge_targets(links: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node among itself and its neighbours, as ``into``."""
    candidates = (
        F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("draw"),
            F.col(endpoint).alias("into"),
        )
        for endpoint in ("node", "other")
    )
    return (
        links.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.least(*candidates).alias("best"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("best")["into"].alias("into"), F.count("*").alias("degree"))
    )


def _relabel_endpoint(
    links: DataFrame, endpoint: str, merges: MaterializedResult
) -> DataFrame:
    joined = join_group_aggregates(
        links, merges.rows.withColumnRenamed("node", endpoint), endpoint, "degree"
    )
    return joined.drop(endpoint, "degree").withColumnRenamed("into", endpoint)


def _compose_merges(
    merges: MaterializedResult, next_merges: MaterializedResult
) -> MaterializedResult:
    """Remap the targets of ``merges`` through ``next_merges``. Both inputs are released."""
    sizes = merges.rows.groupBy("into").agg(F.count("*").alias("size"))
    next_targets = next_merges.rows.select(
        F.col("node").alias("into"), F.col("into").alias("further")
    )
    targets = next_merges.replaced_by(sizes.join(next_targets, "into", "left"))
    joined = join_group_aggregates(merges.rows, targets.rows, "into", "size")
    composed = merges.replaced_by(
        joined.select("node", F.coalesce("further", "into").alias("into"))
    )
    targets.release()
    return composed


def _resolve_small_graph(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a small graph to its component's root (``into``) in a single task."""
    json_keys = [
        F.to_json(F.array(col)).alias(f"{col}_name") for col in ("node", "other")
    ]
    return (
        links.select("node", "other", *json_keys)
        .groupBy()
        .applyInArrow(_link_to_roots, links.schema)
        .toDF("node", "into")
    )


def _link_to_roots(links: pa.Table) -> pa.Table:
    nodes = pa.chunked_array(links["node"].chunks + links["other"].chunks)
    json_keys = pa.concat_arrays(links["node_name"].chunks + links["other_name"].chunks)
    node_ids = json_keys.dictionary_encode().indices.to_numpy()
    unique_ids, first_indices = np.unique(node_ids, return_index=True)
    union_find = DisjointSets(len(unique_ids))
    union_find.unite(*np.split(node_ids, 2))
    root_indices = first_indices[union_find.roots(unique_ids)]
    return pa.table(
        {"node": nodes.take(first_indices), "other": nodes.take(root_indices)}
    )
