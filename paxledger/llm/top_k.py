"""Exact top-k inner product search, using branch and bound over one ball tree per shard.

Shards are searched in waves that grow eightfold. After each wave, every query's kth best score
becomes its threshold for the remaining shards. Those shards prune nodes that cannot beat the
threshold and return only hits that do, so each query collects a small multiple of ``k`` rows per
wave, regardless of the number of shards.

Each (shard, query block) pair is processed in one task. A wave is capped at twice as many tasks as
there are shards, so disk usage stays at about three copies of the vectors for any number of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.llm.ball_tree import BallTreeNode, TopKSearch
from paxledger.llm.records import KEY, LONG_MAX, LONG_MIN, Records
from paxledger.llm.tasks import core_count, ship_package_to_executors
from paxledger.llm.vectors import is_finite, to_matrix
from paxledger.sources.scratch import MaterializedResult

_WAVE_GROWTH = 8
_HIT_COLUMNS = [*KEY, "hit", "score"]


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantised)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    k: int = 20,
    skip_own_id: bool = True,
    shard_bytes: int = 16 * 1024 * 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, the id and ``score``.

    Both inputs must contain integer vectors; see ``quantise``. Ties are broken by the smaller id,
    and a query with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or
    vector component are excluded, and duplicate rows count once. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long.

    Each task holds a shard of about ``shard_bytes`` and a query block half that size.

    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    ship_package_to_executors(vectors.sparkSession)
    valid_queries, valid_vectors = (
        MaterializedResult(_select_valid_vectors(rows, id_col, vector_col))
        for rows in (queries, vectors)
    )
    (query_count, query_dim), (vector_count, dim) = map(
        _get_matrix_shape, (valid_queries.rows, valid_vectors.rows)
    )
    dim = max(dim, query_dim)
    num_shards = max(
        core_count(vectors), math.ceil(8 * vector_count * dim / shard_bytes)
    )
    num_blocks = max(1, math.ceil(16 * query_count * max(dim, 2 * k) / shard_bytes))
    max_shards_per_wave = math.ceil(2 * num_shards / num_blocks)

    top_hits, start = None, 0
    while start < num_shards:
        end = min(num_shards, _WAVE_GROWTH * start + 1, start + max_shards_per_wave)
        wave_vectors = (
            valid_vectors.rows.withColumn("shard", F.pmod(F.hash(*KEY), num_shards))
            .filter(F.col("shard").between(start, end - 1))
            .withColumn("block", _explode_range(0, num_blocks))
        )
        hits = (
            _with_score_thresholds(valid_queries.rows, top_hits, k)
            .withColumn("block", F.pmod(F.hash(*KEY), num_blocks))
            .withColumn("shard", _explode_range(start, end))
            .groupBy("shard", "block")
            .cogroup(wave_vectors.groupBy("shard", "block"))
            .applyInArrow(
                lambda query_block, shard: _search_shard(
                    k, dim, skip_own_id, query_block, shard
                ),
                ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
            )
        )
        if top_hits is None:
            top_hits = MaterializedResult(_rank_top_k(hits, k))
        else:
            top_hits = top_hits.replaced_by(
                _rank_top_k(hits.unionByName(top_hits.rows.drop("rank")), k)
            )
        start = end
    valid_queries.release()
    valid_vectors.release()
    return top_hits.rows.select("id", "rank", "hit", "score").toDF(
        "query_id", "rank", id_col, "score"
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    records = Records(df, id_col, vector_col, body_type="array<bigint>")
    is_valid = records.given_id.isNotNull() & F.forall("body", F.isnotnull)
    return records.rows.filter(is_valid).select(*KEY, "body").dropDuplicates(KEY)


def _get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    return rows.agg(F.count("*"), F.greatest(F.max(F.size("body")), F.lit(1))).first()


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))


def _with_score_thresholds(
    queries: DataFrame, top_hits: MaterializedResult | None, k: int
) -> DataFrame:
    """Add the ``hit`` and ``score`` of each query's current kth best hit, or nulls if it has none."""
    if top_hits is None:
        return queries.withColumns(
            dict.fromkeys(["hit", "score"], F.lit(None).cast("bigint"))
        )
    return queries.join(
        top_hits.rows.filter(F.col("rank") == k).drop("rank"), KEY, "left"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy(*KEY).orderBy(F.desc("score"), "hit")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_shard(
    k: int, dim: int, skip_own_id: bool, query_block: pa.Table, shard: pa.Table
) -> pa.Table:
    rows = ids = scores = np.zeros(0, np.int64)
    if len(query_block) and len(shard):
        tree = BallTreeNode(
            shard["id"].to_numpy(), to_matrix(shard["body"], dim, np.int64)
        )
        search = TopKSearch(
            to_matrix(query_block["body"], dim, np.int64),
            k,
            query_block["score"].fill_null(LONG_MIN).to_numpy(),
            query_block["hit"].fill_null(LONG_MAX).to_numpy(),
        )
        rows, ids, scores = search.run(
            tree, query_block["id"].to_numpy() if skip_own_id else None
        )
    return pa.table(
        [*query_block.select(KEY).take(rows).columns, ids, scores], names=_HIT_COLUMNS
    )
