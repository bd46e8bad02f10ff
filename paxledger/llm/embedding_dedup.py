"""Near-duplicate embeddings by an exact, PCA-ordered comparison in tiles.

Turning unit vectors onto their principal axes keeps every cosine, and moves what tells them apart
to the front. A product is then accumulated from the leading dimensions on. What the remaining ones
can add is at most the product of their norms, so most pairs are given up after the first few.

The first axis also cuts the vectors into bands of equal size. A tile is two bands, and a vector is
sent only to the tiles of the bands that lie within its reach on that axis. Tiles are compared in
waves, nearest bands first, so the disks hold a few copies of the vectors however many bands there
are.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, KEY_TYPE, Records, digest, original_id
from paxledger.llm.tasks import (
    Columns,
    add_columns,
    core_count,
    map_slices,
    tree_aggregate,
)
from paxledger.llm.vectors import is_finite, to_matrix
from paxledger.operators.components import connected_components
from paxledger.operators.disjoint_sets import DisjointSets
from paxledger.operators.joins import join_group_aggregates
from paxledger.sources.scratch import MaterializedResult

_INITIAL_DIMENSIONS = 16
_BLOCK_ROWS = 512
# In a wave, a band meets so many others on either side, or more if that leaves cores idle.
_STEPS_PER_WAVE = 2
# Far above the rounding of a rotated product. Pairs this near the threshold are computed plainly.
_TOLERANCE = 1e-9


def embedding_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    band_bytes: int = 16 * 1024 * 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The id, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows link if the cosine of their vectors, in double precision, is ``threshold`` or more.
    ``n_links`` counts a row's direct links, those to its own repeats included. ``component_id`` is
    the smallest id that links lead to, and ``kept`` says that this is the row's own. A vector that
    is null, empty or zero, or holds null, NaN or infinity, links with nothing. Shorter vectors
    count as ending in zeros.

    Equal vectors are compared once. A task holds two bands of about ``band_bytes``, and reports
    counts and a spanning forest, never the pairs themselves.

    A null id is never the smallest. Other columns are ignored, and an empty table gives no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    body = F.col("body")
    has_direction = is_finite(body) & F.exists(body, lambda x: x != 0)
    # Single precision travels as it is, at half the bytes, and is widened in the tasks.
    is_single = (vector_col, "array<float>") in vectors.dtypes
    body_type = "array<float>" if is_single else "array<double>"
    rows = Records(vectors, id_col, vector_col, body_type=body_type).rows
    rows = rows.withColumn("digest", F.when(has_direction, digest(body)))
    usable = F.col("digest").isNotNull()

    distinct = MaterializedResult(
        rows.filter(usable)
        .groupBy("digest")
        .agg(
            F.min(F.struct(*KEY)).alias("node"),
            F.count("*").alias("copies"),
            F.first("body").alias("body"),
        )
    )
    linked = functools.reduce(
        _merge_wave_links, _iter_link_waves(distinct.rows, threshold, band_bytes), None
    )
    classes = distinct.replaced_by(
        distinct.rows.join(linked.rows, "node", "left").select(
            "digest",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("other", "node").alias("leader"),
        )
    )
    linked.release()

    members = MaterializedResult(rows.select(*KEY, "digest")).rows
    labelled = join_group_aggregates(
        members.filter(usable), classes.rows, "digest", "copies"
    )
    leader = original_id(F.coalesce("leader", F.struct(*KEY)))
    return labelled.unionByName(
        members.filter(~usable), allowMissingColumns=True
    ).select(
        original_id().alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        leader.alias("component_id"),
        original_id().eqNullSafe(leader).alias("kept"),
    )


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """An orthogonal matrix whose columns are the unit vectors' axes, by falling variance."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        extended = np.column_stack(
            [np.ones(len(batch)), _l2_normalize(_rescale_vectors(batch[0], width))]
        )
        return extended.T @ extended

    sums = tree_aggregate(vectors, moments, np.add, np.zeros((width + 1, width + 1)))
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.ascontiguousarray(np.linalg.eigh(scatter).eigenvectors[:, ::-1])


class Block:
    """Some rotated unit vectors, cut into steps of dimensions that double in width.

    Each step also holds the norm of what follows it, and of itself with that. Added up, the
    products of ``as_left`` and ``as_right`` therefore give the product so far plus the most still
    to come.
    """

    def __init__(self, rows: np.ndarray, rotated: np.ndarray) -> None:
        self.rows = rows
        self.low = rotated[:, 0].min()
        self.high = rotated[:, 0].max()
        self.as_left: list[np.ndarray] = []
        start, earlier_rest = 0, np.zeros(len(rows))
        while start < rotated.shape[1]:
            end = max(2 * start, _INITIAL_DIMENSIONS)
            rest = np.linalg.norm(rotated[:, end:], axis=1)
            self.as_left.append(
                np.column_stack([rotated[:, start:end], rest, earlier_rest])
            )
            start, earlier_rest = end, rest

    def as_right(self, step: int, chosen: np.ndarray) -> np.ndarray:
        part = self.as_left[step][chosen]
        part[:, -1] *= -1
        return part

    def reaching(
        self, other: Block, least: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows of both blocks, and the cosines, of the pairs with a cosine of ``least`` up."""
        left = np.arange(len(self.rows))
        right = np.arange(len(other.rows))
        bounds = None
        for step, part in enumerate(self.as_left):
            change = part[left] @ other.as_right(step, right).T
            bounds = change if bounds is None else bounds + change
            open_pairs = bounds >= least
            open_left = open_pairs.any(axis=1)
            open_right = open_pairs.any(axis=0)
            left, right = left[open_left], right[open_right]
            bounds = bounds[open_left][:, open_right]
            if not len(left):
                break
        rows, columns = np.nonzero(bounds >= least)
        return self.rows[left[rows]], other.rows[right[columns]], bounds[rows, columns]


def _merge_wave_links(
    linked: MaterializedResult | None, wave: DataFrame
) -> MaterializedResult:
    """Each ``node`` that is linked so far, with its ``links`` and its group's first (``other``)."""
    found = (
        linked.replaced_by(wave.unionByName(linked.rows))
        if linked
        else MaterializedResult(wave)
    )
    links = found.rows.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.rows.select("node", "other"))
    return found.replaced_by(
        groups.selectExpr("node", "component AS other").join(links, "node")
    )


def _iter_link_waves(
    distinct: DataFrame, threshold: float, band_bytes: int
) -> Iterator[DataFrame]:
    """Wave by wave, each linked ``node`` of a tile: its ``links`` there, and an ``other`` one."""
    count, width = distinct.agg(
        F.count("*"), F.coalesce(F.max(F.size("body")), F.lit(1))
    ).first()
    context = distinct.sparkSession.sparkContext
    axes = context.broadcast(principal_axes(distinct.select("body"), width))
    vectors = distinct.select(
        "node", "copies", "body", F.xxhash64("digest").alias("draw")
    )

    # So many bands at least give every core about two tiles.
    bands = max(
        math.ceil(8 * count * width / band_bytes), math.isqrt(4 * core_count(distinct))
    )
    places = map_slices(
        vectors,
        lambda batch: [_project_on_first_axis(axes.value, batch)],
        "place double",
    )
    cuts = places.approxQuantile(
        "place", [band / bands for band in range(1, bands)], 0.1 / bands
    )
    # Linked unit vectors lie no further apart than this, on any axis.
    reach = math.sqrt(2 - 2 * threshold + _TOLERANCE) + 2 * _TOLERANCE

    def band(batch: pa.RecordBatch) -> Columns:
        own = _project_on_first_axis(axes.value, batch)
        return [np.searchsorted(cuts, own + shift) for shift in (0, -reach, reach)]

    banded = add_columns(vectors, band, "band int, first_band int, last_band int")
    reached = np.searchsorted(cuts, np.add(cuts, reach)) - np.arange(len(cuts))
    steps = range(1 + int(reached.max(initial=0)))
    per_wave = max(_STEPS_PER_WAVE, math.ceil(4 * core_count(distinct) / bands))
    for first in steps[::per_wave]:
        shifts = sorted(
            {
                side * step
                for step in steps[first : first + per_wave]
                for side in (-1, 1)
            }
        )
        yield (
            banded.withColumn(
                "partner", F.explode(F.array(*(F.col("band") + by for by in shifts)))
            )
            .filter(F.col("partner").between(F.col("first_band"), F.col("last_band")))
            .select(
                F.least("band", "partner").alias("low"),
                F.greatest("band", "partner").alias("high"),
                *("band", "node", "copies", "body"),
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _compare_tile(axes.value, threshold, tile),
                f"node {KEY_TYPE}, other {KEY_TYPE}, links bigint",
            )
        )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors scaled by powers of two, which is exact, so that no square overflows."""
    matrix = to_matrix(vectors, width, np.float64)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_on_first_axis(axes: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Positions on the first axis, each nudged a little so that equal ones can be cut apart."""
    nudges = batch["draw"].to_numpy() * (_TOLERANCE / 2**64)
    # A matrix product may round differently on another machine, and move a vector across a cut.
    return (_l2_normalize(_rescale_vectors(batch["body"], len(axes))) * axes[:, 0]).sum(
        axis=1
    ) + nudges


def _blocks(
    axes: np.ndarray, matrix: np.ndarray, chosen: np.ndarray
) -> Iterator[Block]:
    rows = np.flatnonzero(chosen)
    rows = rows[np.argsort(_l2_normalize(matrix[rows]) @ axes[:, 0])]
    for start in range(0, len(rows), _BLOCK_ROWS):
        some = rows[start : start + _BLOCK_ROWS]
        yield Block(some, _l2_normalize(matrix[some]) @ axes)


def _exact_cosine_similarities(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    (lefts, rows), (rights, columns) = (
        np.unique(x, return_inverse=True) for x in (left, right)
    )
    first, second = matrix[lefts], matrix[rights]
    squares = np.outer((first * first).sum(axis=1), (second * second).sum(axis=1))
    return (first @ second.T / np.sqrt(squares))[rows, columns]


def _compare_tile(axes: np.ndarray, threshold: float, tile: pa.Table) -> pa.Table:
    matrix = _rescale_vectors(tile["body"], len(axes))
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    bands = tile["band"].to_numpy()
    blocks = functools.partial(_blocks, axes, matrix)
    if low == high:
        block_pairs = itertools.combinations_with_replacement(blocks(bands == low), 2)
    else:
        block_pairs = itertools.product(blocks(bands == low), blocks(bands == high))

    links = np.zeros(len(tile), np.int64)
    sets = DisjointSets(len(tile))
    for first, second in block_pairs:
        if 1 - max(second.low - first.high, 0) ** 2 / 2 < threshold - _TOLERANCE:
            continue
        left, right, cosines = first.reaching(second, threshold - _TOLERANCE)
        if (unsure := cosines < threshold + _TOLERANCE).any():
            cosines[unsure] = _exact_cosine_similarities(
                matrix, left[unsure], right[unsure]
            )
        is_link = (cosines >= threshold) & ((first is not second) | (left < right))
        left, right = left[is_link], right[is_link]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        sets.unite(left, right)
    linked = np.flatnonzero(links)
    nodes = tile["node"]
    others = nodes.take(sets.roots(linked))
    return pa.table(
        {"node": nodes.take(linked), "other": others, "links": links[linked]}
    )
