"""Token counting with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens.
Misses fall back to the worker's cache, and only then to the tokenizer. Neither texts nor their
pre-tokens are shuffled, and the counts are exact regardless of what is cached.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paxledger.llm.pre_token_tables import MAX_KEY_LENGTH, LengthTable
from paxledger.llm.records import Records
from paxledger.llm.tasks import Columns, add_columns, tree_aggregate
from paxledger.llm.tokenizer import Encoder, Vocabulary
from paxledger.llm.words import lengths_to_offsets

PreTokenCounts = tuple[pa.Array, np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    table_entries: int = 2**17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each document's full text.

    No special tokens are added; any that appear in a text count as one token each. Null, empty and
    blank texts have zero tokens. Each row is counted independently, regardless of its id.

    The broadcast table holds at most ``table_entries`` pre-tokens, at 50 to 100 bytes each.

    Other columns are preserved, but an existing ``n_tokens`` column is overwritten. Empty input
    produces no rows.
    """
    spark = docs.sparkSession
    records = Records(docs, id_col, text_col)
    vocabulary = Vocabulary(spark, tokenizer_path)
    top_pre_tokens = find_frequent_pre_tokens(
        records.rows.select("body"), vocabulary, table_entries
    )
    lengths = np.diff(vocabulary.encoder().encode_uncached(top_pre_tokens)[1])
    broadcast_table = spark.sparkContext.broadcast(LengthTable(top_pre_tokens, lengths))

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return [
            _count_tokens_per_text(
                batch["body"], broadcast_table.value, vocabulary.encoder()
            )
        ]

    return records.result(
        add_columns(records.rows, count_batch_tokens, "n_tokens bigint"), "n_tokens"
    )


def find_frequent_pre_tokens(
    texts: DataFrame, vocabulary: Vocabulary, entries: int
) -> pa.Array:
    """Approximate the most frequent pre-tokens, keeping the top ``entries`` at each merge."""
    empty = pa.array([], pa.large_binary()), np.zeros(0)
    return tree_aggregate(
        texts,
        partial(_count_pre_tokens, vocabulary),
        partial(_merge_top_counts, entries),
        empty,
    )[0]


def _count_pre_tokens(vocabulary: Vocabulary, batch: pa.RecordBatch) -> PreTokenCounts:
    pre_tokens, _ = vocabulary.encoder().pre_tokens(batch[0])
    cacheable = pre_tokens.filter(
        pc.less_equal(pc.binary_length(pre_tokens), MAX_KEY_LENGTH)
    )
    values, counts = cacheable.value_counts().flatten()
    return values, counts.to_numpy()


def _merge_top_counts(
    entries: int, left: PreTokenCounts, right: PreTokenCounts
) -> PreTokenCounts:
    encoded = pa.concat_arrays([left[0], right[0]]).dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), np.concatenate([left[1], right[1]])
    )
    top_indices = np.argsort(-counts, kind="stable")[:entries]
    return encoded.dictionary.take(top_indices), counts[top_indices]


def _count_tokens_per_text(
    texts: pa.Array, table: LengthTable, encoder: Encoder
) -> np.ndarray:
    pre_tokens, text_offsets = encoder.pre_tokens(texts)
    lengths = table.lengths(pre_tokens)
    is_miss = lengths < 0
    lengths[is_miss] = np.diff(encoder.encode_pre_tokens(pre_tokens.filter(is_miss))[1])
    return np.diff(lengths_to_offsets(lengths)[text_offsets])
