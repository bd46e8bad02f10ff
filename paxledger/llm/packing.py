"""Pack documents into training sequences using best-fit decreasing bin packing."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, Records
from paxledger.llm.tasks import Columns, map_partitions, map_shards
from paxledger.llm.tokenizer import Vocabulary
from paxledger.llm.words import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint"
_MAX_SHARDS_PER_TASK = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = 2048,
    separator_id: int = 1,
    shard_documents: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``window`` tokens.

    Each document is tokenized and terminated with ``separator_id``, so a null or empty text yields
    only the separator. Only documents longer than ``window`` are split, into full windows plus a
    remainder. Pieces are packed longest first, with ties broken by id, each into the best-fitting
    open sequence. All rows are packed, including duplicates and rows with a null id.

    Returns one row per piece: the id, its ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, and ``token_ids`` as
    little-endian unsigned 32-bit integers.

    Texts are encoded once, and their token ids are shuffled once into shards of about
    ``shard_documents`` documents. Each shard is packed in a streaming pass and adds about one
    partially filled sequence. Unless the input has duplicate rows, the result is independent of the
    cluster and the input partitioning.

    Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    records = Records(docs, id_col, text_col)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    shuffle_dtype = np.promote_types(
        vocabulary.encoder().id_type, np.min_scalar_type(separator_id)
    )
    num_shards = max(1, math.ceil(docs.count() / shard_documents))
    default_num_tasks = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pieces_df = map_partitions(
        records.rows.select(
            records.given_id.cast("bigint").alias("id"), "variant", "body"
        ),
        partial(
            _split_into_pieces, vocabulary, window, shuffle_dtype.type(separator_id)
        ),
        f"{_PIECE_SCHEMA}, variant bigint, copy bigint, token_ids binary",
    )
    packed_df = map_shards(
        pieces_df.withColumn(
            "shard", F.pmod(F.xxhash64("id", "variant", "copy", "start"), num_shards)
        ),
        max(default_num_tasks, math.ceil(num_shards / _MAX_SHARDS_PER_TASK)),
        ["shard", F.desc("length"), "id", "variant", "start"],
        partial(_place, window, num_shards, shuffle_dtype),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, token_ids binary",
    )
    return packed_df.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces_df: DataFrame, *, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and ``token_ids``.

    Sequences are padded to ``window`` unless their token count is already a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(padding_id, _ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_length * _ID_TYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
    )


class OpenWindows:
    """Partially filled windows, tracked in a segment tree indexed by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so finding the best fit takes
    O(log(window)) steps regardless of the number of open windows.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._opened = 0
        self._by_room: list[list[int]] = [[] for _ in range(window)]
        self._first_leaf = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window and return the window index and offset."""
        if self._most_room[1] < length:
            window_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            node = 1
            while node < self._first_leaf:
                node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
            capacity = node - self._first_leaf
            window_index = self._by_room[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._by_room[capacity - length].append(window_index)
            self._update(capacity - length)
        return window_index, self._window - capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def _split_into_pieces(
    vocabulary: Vocabulary,
    window: int,
    separator: np.integer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # Salt each row with its occurrence number to avoid skew from heavily duplicated rows. Counting
    # across the whole partition produces the same salts even if a retried task receives its rows
    # in a different order.
    occurrence_counters: dict[tuple, Iterator[int]] = defaultdict(itertools.count)
    for batch in batches:
        keys = zip(*batch.select(KEY).to_pydict().values(), strict=True)
        salts = np.array([next(occurrence_counters[key]) for key in keys])
        ids, offsets = vocabulary.encoder().encode(batch["body"])
        ids = np.insert(ids.astype(separator.dtype), offsets[1:], separator)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // window)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(window, doc_tokens[row_indices] - starts)
        yield [
            batch["id"].take(row_indices),
            starts,
            lengths,
            doc_tokens[row_indices],
            batch["variant"].take(row_indices),
            salts[row_indices],
            to_binary(ids, lengths_to_offsets(lengths)),
        ]


def _place(
    window: int, shards: int, narrow: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    get_open_windows = lru_cache(1)(lambda shard: OpenWindows(window))
    for batch in batches:
        pieces = zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist(), strict=True
        )
        window_indices, window_offsets = np.array(
            [get_open_windows(shard).place(length) for shard, length in pieces]
        ).T
        ids, id_offsets = from_binary(batch["token_ids"], narrow)
        yield [
            *batch.select(["id", "start", "length", "doc_tokens"]).columns,
            window_indices * shards + batch["shard"].to_numpy(),
            window_offsets,
            to_binary(ids.astype(_ID_TYPE), id_offsets),
        ]
