"""SimHash near-duplicate detection, using vantage-point trees for exact range search.

Fingerprints are deduplicated first. A small routing tree then assigns each one to a home shard and
replicates it as an 8-byte probe to every shard whose boundary is within range. Each shard indexes
its own fingerprints in a local tree, streams the probes through it, and emits a spanning forest of
the matches, so a cluster of near-duplicates produces one edge per member rather than one per pair.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, KEY_TYPE, Records, original_id
from paxledger.llm.tasks import (
    Columns,
    core_count,
    map_partitions,
    map_shards,
    map_slices,
)
from paxledger.llm.vantage_tree import VantageTree
from paxledger.llm.words import Words, lengths_to_offsets, from_binary, concat_ranges
from paxledger.operators.components import connected_components
from paxledger.operators.disjoint_sets import DisjointSets
from paxledger.operators.joins import join_group_aggregates
from paxledger.sources.scratch import MaterializedResult

_SEED = 42
_LEAF_SIZE = 256
_QUERY_ROWS = 2**18
_INDEX_ENTRY_DTYPE = np.dtype(
    [("point", np.uint64), ("id", np.int64), ("variant", np.int64)]
)
# Sample size for fitting the routing tree. The sample only affects shard balance.
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 2**22


def assign_simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (a 64-bit long) and ``component_id`` of every row.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter text is a
    single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64
    hashes, so a tie clears it. Texts that are null or have no words get fingerprint 0, which is
    matched like any other. Fingerprints within Hamming distance ``max_distance`` are connected,
    and ``component_id`` is the smallest id in the connected component. The search is exact.

    Each shard holds up to roughly ``shard_rows`` fingerprints.

    Long texts are not truncated. Duplicate rows are preserved, and null ids sort last. Other
    columns are ignored, and empty input produces no rows.
    """
    fingerprints = MaterializedResult(
        _fingerprint_records(Records(docs, id_col, text_col), shingle_words)
    ).rows
    clusters = MaterializedResult(
        _cluster_fingerprints(fingerprints, max_distance, shard_rows)
    ).rows
    return join_group_aggregates(
        fingerprints, clusters, "fingerprint", "copies"
    ).select(
        original_id().alias(id_col),
        "fingerprint",
        original_id(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``assign_simhash_groups`` group, with all columns.

    Duplicate rows collapse to one, and ties between different texts with the same id are broken by
    hash. All texts without words form one group. Empty input produces no rows.
    """
    records = Records(docs, id_col, text_col)
    clusters = _cluster_fingerprints(
        _fingerprint_records(records, shingle_words), max_distance, shard_rows
    )
    leader_keys = clusters.filter(F.col("node") == F.col("leader")).select("leader.*")
    return records.result(records.rows.dropDuplicates(KEY).join(leader_keys, KEY))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts)
    word_bytes, offsets = from_binary(words.to_arrow())
    normalised = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes().lower()
    starts = offsets + np.arange(len(offsets))

    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    first_words = concat_ranges(words.firsts, shingle_counts)
    ends = (
        starts[
            first_words
            + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    spans = zip(memoryview(starts[first_words]), memoryview(ends), strict=True)
    digests = (
        xxhash.xxh64_intdigest(normalised[start:end], _SEED) for start, end in spans
    )
    hashes = np.fromiter(digests, np.uint64, len(first_words))

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)[non_empty]
    thresholds = shingle_counts[non_empty] // 2
    # Count two bit positions per pass, one in each half of a 64-bit sum.
    for bit in range(32):
        votes = np.add.reduceat(hashes >> bit & (1 << 32 | 1), shingle_offsets)
        fingerprints[non_empty[votes & (2**32 - 1) > thresholds]] |= 1 << bit
        fingerprints[non_empty[votes >> 32 > thresholds]] |= 1 << bit + 32
    return fingerprints


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all near-duplicate pairs."""
    num_nodes = nodes.count()
    num_shards = max(core_count(nodes), math.ceil(num_nodes / shard_rows))
    sample_size = min(num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLE_SIZE)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), max(num_nodes, 1)) < sample_size
    sample = nodes.filter(is_sampled).select("fingerprint").toArrow()
    tree = VantageTree(np.sort(_points(sample)), max(1, sample_size // num_shards))
    broadcast_tree = nodes.sparkSession.sparkContext.broadcast(tree)
    routed_df = map_partitions(
        nodes.select("fingerprint", "node.*"),
        lambda batches: _route_to_shards(broadcast_tree.value, max_distance, batches),
        "shard int, visiting boolean, parcel binary",
    )
    edges = map_shards(
        routed_df,
        len(tree.leaves),
        ["visiting"],
        partial(_search_shard, max_distance),
        f"fingerprint bigint, other {KEY_TYPE}",
    )
    return edges.join(nodes, "fingerprint").select("node", "other")


def _fingerprint_records(records: Records, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = compute_fingerprints(batch["body"], shingle_words)
        return [*batch.select(KEY).columns, fingerprints.view(np.int64)]

    schema = "id bigint, variant bigint, fingerprint bigint"
    return map_slices(records.rows.select(*KEY, "body"), fingerprint_batch, schema)


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each fingerprint's ``copies``, smallest key (``node``) and component ``leader``."""
    nodes = MaterializedResult(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY)).alias("node"), F.count("*").alias("copies")
        )
    ).rows
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, shard_rows)
    )
    return nodes.join(components, "node", "left").select(
        "fingerprint", "copies", "node", F.coalesce("component", "node").alias("leader")
    )


def _points(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _concat_into_blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into blocks large enough to amortise a tree traversal."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= _QUERY_ROWS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _route_to_shards(
    tree: VantageTree, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each shard's serialised index entries and probes (fingerprints without keys)."""
    batch_columns = ([_points(batch), *batch.select(KEY).columns] for batch in batches)
    for block in _concat_into_blocks(
        np.rec.fromarrays(cols, _INDEX_ENTRY_DTYPE) for cols in batch_columns
    ):
        points = block["point"].copy()
        home_shards = tree.homes(points)
        for shard, indices in tree.visits(points, reach, home_shards):
            is_local = home_shards[indices] == shard
            entries = block[indices[is_local]]
            probes = points[indices[~is_local]]
            yield [[shard, shard], [False, True], [entries.tobytes(), probes.tobytes()]]


def _search_shard(reach: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for is_probe, group in itertools.groupby(rows, operator.itemgetter("visiting")):
        if not is_probe:
            entries = np.frombuffer(
                b"".join(row["parcel"] for row in group), _INDEX_ENTRY_DTYPE
            )
            if not len(entries):
                return
            index = _ShardIndex(entries, reach)
        else:
            probes = (np.frombuffer(row["parcel"], np.uint64) for row in group)
            yield from map(index.links_of_visitors, _concat_into_blocks(probes))
            yield index.links_of_residents()


class _ShardIndex:
    """An index of a shard's own fingerprints (residents), clustered with union-find.

    Edges do not depend on input order, so a retried task emits the same ones.
    """

    def __init__(self, entries: np.ndarray, reach: int) -> None:
        self._residents = entries[entries["point"].argsort()]
        self._points = self._residents["point"].copy()
        self._reach = reach
        self._tree = VantageTree(self._points, _LEAF_SIZE, confined=True)
        self._sets = DisjointSets(len(entries))
        for start in range(0, len(entries), _QUERY_ROWS):
            queries = self._points[start : start + _QUERY_ROWS]
            for query_indices, entry_indices in self._tree.matches(
                queries, reach, self._tree.homes(queries)
            ):
                self._sets.unite(start + query_indices, entry_indices)

    def links_of_visitors(self, probes: np.ndarray) -> Columns:
        """Return an edge from each probe to its first match, and union the sets of its matches."""
        num_entries = len(self._points)
        first_match = np.full(len(probes), num_entries)
        self._sets.renew(num_entries, len(probes))
        for probe_indices, entry_indices in self._tree.matches(probes, self._reach):
            self._sets.unite(num_entries + probe_indices, entry_indices)
            np.minimum.at(first_match, probe_indices, entry_indices)
        return self._links(
            probes[first_match < num_entries], first_match[first_match < num_entries]
        )

    def links_of_residents(self) -> Columns:
        """Return an edge from each non-root index entry to the root of its set."""
        indices = np.arange(len(self._points))
        roots = self._sets.roots(indices)
        return self._links(self._points[roots != indices], roots[roots != indices])

    def _links(self, points: np.ndarray, target_indices: np.ndarray) -> Columns:
        keys = [self._residents[name][target_indices] for name in KEY]
        return [points.view(np.int64), pa.StructArray.from_arrays(keys, KEY)]
