"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo the
period. For any two identical passages, some shift smaller than the period therefore moves both
starts onto cover positions, so it is enough to hash short anchors at those positions only. For
20-word windows, that means 8-word anchors at 4 of every 13 positions.

1. Find duplicate anchors by hash.
2. Expand each to the full windows that contain it. These candidates include every occurrence of a
   duplicate window, so one aggregation finds each first occurrence without generating pairs.
3. Remove the words of every candidate window that is not a first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, Records
from paxledger.llm.tasks import Columns, add_columns, map_partitions
from paxledger.llm.words import Words, lengths_to_offsets, to_binary
from paxledger.sources.scratch import MaterializedResult

# Perfect difference sets, keyed by period. These are the smallest possible covers.
_DIFFERENCE_SETS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance, causing unnecessary window expansion.
_MIN_ANCHOR_WORDS = 8
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_CACHED_HASHES = 2**18


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions and length for windows of ``window`` words."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> DifferenceCover:
        if window < 1:
            raise ValueError("a window has at least one word")
        max_period = max(1, window - _MIN_ANCHOR_WORDS + 1)
        return cls(
            window, max(period for period in _DIFFERENCE_SETS if period <= max_period)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def holds(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), _DIFFERENCE_SETS[self.period])
        return in_cover[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    report: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages of at least ``window`` words, keeping the first occurrence.

    Occurrences are ordered by id, then by position in the text. Words are compared verbatim and
    always against the original input, so all overlapping duplicates are found. Words are removed
    with their trailing whitespace; the rest of the text is unchanged. ``report`` adds ``n_words``
    (before removal), ``n_removed`` and ``removed_spans`` (``start`` and ``length``, in words).

    A null text has no words and stays null, and a text shorter than the window is unchanged.
    Duplicate rows of the same record are not deduplicated against each other.

    Windows are compared by 128-bit hashes. Texts are shuffled once, and that shuffle is read twice.

    Long texts are not truncated. Null ids sort last. Other columns are preserved unless an added
    column has the same name, and empty input produces no rows.
    """
    cover = DifferenceCover.for_window(window)
    records = Records(docs, id_col, text_col)
    anchored_df = records.rows.join(
        _find_shared_anchors(records.rows, cover), KEY, "left"
    )
    first_occurrences = (
        map_partitions(
            anchored_df.where(F.col("anchors").isNotNull()).sortWithinPartitions(*KEY),
            partial(_expand_anchors_to_windows, cover),
            "high bigint, low bigint, id bigint, variant bigint, position int",
        )
        # Each task has already pre-aggregated its rows. Another partial aggregation would sort them
        # by hash, scattering neighbouring ids so that they no longer compress.
        .repartition("high", "low")
        .groupBy("high", "low")
        .agg(F.min(F.struct(*KEY, "position")).alias("first"))
        .select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("firsts"))
    )
    deduped_df = add_columns(
        anchored_df.join(first_occurrences, KEY, "left"),
        partial(_remove_duplicate_spans, cover),
        "body string, n_words bigint, n_removed bigint,"
        " removed_spans array<struct<start: bigint, length: bigint>>",
    )
    return records.result(
        deduped_df, *(["n_words", "n_removed", "removed_spans"] if report else [])
    )


def _find_shared_anchors(df: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return the positions of duplicate ``anchors`` for each record that has any."""
    anchors = map_partitions(
        # Salts depend on batch contents, so a retried task must receive its rows in the same
        # order.
        df.select(*KEY, "body").sortWithinPartitions(*KEY),
        partial(_emit_anchors, cover),
        "hash bigint, id bigint, variant bigint, position int, repeats boolean",
    )
    has_duplicate_hash = F.count("*").over(Window.partitionBy("hash")) > 1
    return MaterializedResult(
        anchors.withColumn("repeats", F.col("repeats") | has_duplicate_hash)
        .where("repeats")
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("anchors"))
    ).rows


class _RepeatedHashCache:
    """A cache of duplicate hashes a task has already emitted. Eviction only costs an extra row."""

    def __init__(self, width: int) -> None:
        self._hashes = np.zeros((_MAX_CACHED_HASHES, width), np.uint64)
        self._taken = np.zeros(_MAX_CACHED_HASHES, bool)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots(hashes)
        return self._taken[slots] & (self._hashes[slots] == hashes).all(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        slots, first_indices = np.unique(self._slots(hashes), return_index=True)
        self._hashes[slots], self._taken[slots] = hashes[first_indices], True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return hashes[:, 0].view(np.int64) & (_MAX_CACHED_HASHES - 1)


def _emit_anchors(
    cover: DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield every anchor, flagging those already known to be duplicates within the task.

    One occurrence keeps its hash to match across tasks, and the rest are salted to avoid skew. Even
    a passage that appears in every document sends its reducer only about one row per task.
    """
    cache = _RepeatedHashCache(1)
    for batch in batches:
        words = Words(batch["body"])
        positions, remaining = _word_positions(words)
        starts = np.flatnonzero(
            cover.holds(positions) & (remaining >= cover.anchor_words)
        )
        hashes = _hash_ngrams(_hash_words(words)[0], starts, cover.anchor_words)
        unique_hashes, first_indices, inverse_indices, counts = np.unique_all(hashes)
        is_cached = cache.holds(unique_hashes[:, None])
        cache.add(unique_hashes[counts > 1, None])
        salts = starts.astype(np.uint64) + 1
        salts[first_indices[~is_cached]] = 0
        keys = batch.select(KEY).take(words.text_of(starts))
        is_duplicate = (is_cached | (counts > 1))[inverse_indices]
        yield [
            (hashes + salts).view(np.int64),
            *keys.columns,
            positions[starts],
            is_duplicate,
        ]


def _expand_anchors_to_windows(
    cover: DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield windows that contain a shared anchor, skipping any with a known earlier occurrence."""
    cache = _RepeatedHashCache(2)
    for batch in batches:
        words = Words(batch["body"])
        starts = np.flatnonzero(
            _anchored_window_start_mask(cover, words, batch["anchors"])
        )
        hashes = np.column_stack(
            [_hash_ngrams(h, starts, cover.window) for h in _hash_words(words)]
        )
        is_cached = cache.holds(hashes)
        is_duplicate = pd.DataFrame(hashes).duplicated().to_numpy()
        cache.add(hashes[is_duplicate & ~is_cached])
        is_first = ~(is_cached | is_duplicate)
        text_indices = words.text_of(starts[is_first])
        yield [
            *hashes[is_first].view(np.int64).T,
            *batch.select(KEY).take(text_indices).columns,
            starts[is_first] - words.firsts[text_indices],
        ]


def _remove_duplicate_spans(cover: DifferenceCover, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["body"])
    is_duplicate_start = _anchored_window_start_mask(cover, words, batch["anchors"])
    is_duplicate_start[_to_flat_word_indices(words, batch["firsts"])] = False
    duplicate_starts = np.flatnonzero(is_duplicate_start)
    is_removed = _coverage_mask(
        duplicate_starts, duplicate_starts + cover.window, len(words)
    )

    positions, remaining = _word_positions(words)
    first_words = np.flatnonzero(
        is_removed & (~np.roll(is_removed, 1) | (positions == 0))
    )
    last_words = np.flatnonzero(
        is_removed & (~np.roll(is_removed, -1) | (remaining == 1))
    )
    span_offsets = np.searchsorted(first_words, words.bounds)
    spans = pa.StructArray.from_arrays(
        [positions[first_words], last_words - first_words + 1], ["start", "length"]
    )

    next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        next_word_starts, words.text_bounds[words.text_of(last_words) + 1]
    )
    segments = np.split(words.data, np.column_stack([byte_starts, byte_ends]).ravel())
    bytes_removed_before = lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    deduped_texts = to_binary(
        np.concatenate(segments[::2]), words.text_bounds - bytes_removed_before
    )
    return [
        pc.if_else(batch["body"].is_valid(), deduped_texts, None)
        .cast(pa.binary())
        .view(pa.string()),
        words.counts,
        words.sum_by_text(is_removed),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]


def _anchored_window_start_mask(
    cover: DifferenceCover, words: Words, anchors: pa.Array
) -> np.ndarray:
    """Return a mask of the words that start a full window containing one of the anchors."""
    anchor_indices = _to_flat_word_indices(words, anchors)
    is_candidate = _coverage_mask(
        np.maximum(anchor_indices - cover.period + 1, 0), anchor_indices + 1, len(words)
    )
    # This also excludes candidates in the previous text, whose last words cannot start a window.
    return is_candidate & (_word_positions(words)[1] >= cover.window)


def _word_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's position in its text and the remaining word count, including itself."""
    positions = np.arange(len(words)) - np.repeat(words.firsts, words.counts)
    return positions, np.repeat(words.counts, words.counts) - positions


def _to_flat_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of positions to indices into the flattened word array."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    return np.repeat(words.firsts, counts) + positions.flatten().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _hash_words(words: Words) -> np.ndarray:
    """Return the words' 128-bit hashes as two rows of 64-bit halves."""
    encoded = words.to_arrow().dictionary_encode()
    digests = map(
        xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    return halves.take(encoded.indices.to_numpy(), axis=1)


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes ^ hashes >> 29) * _HASH_BASE + word_hashes[offset:][starts]
    return hashes
