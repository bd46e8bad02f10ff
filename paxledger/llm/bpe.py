"""Distributed BPE encoding by divide and conquer, and decoding.

A long text is split recursively at its midpoint, even inside a word, and the leaves are encoded in
separate tasks. Adjacent leaves are then merged bottom-up: a window around each boundary is
re-encoded, doubling in size until it shares a run of tokens with both sides. BPE output is
determined by which tokens can be adjacent, so encodings that share such a run can be spliced
there, and the result is identical to encoding the whole text.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, Records, original_id
from paxledger.llm.tasks import Columns, add_columns, map_slices
from paxledger.llm.tokenizer import Encoder, Vocabulary
from paxledger.llm.words import from_binary, to_binary, to_strings

Encoded = tuple[str, np.ndarray]

_INITIAL_CONTEXT_SIZE = 128
# Exceeds the token count of any contraction or composed character, so none can span a matching run.
_MIN_MATCHING_TOKENS = 16


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    leaf_chars: int = 16_384,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the full text of each row and return its id and ``token_ids``.

    No special tokens are added. Null and empty texts produce no tokens, and duplicate rows are
    preserved. ``with_decoded`` adds the same ``decoded`` column as ``decode_ids``, without a second
    round trip to Python.

    Texts of up to ``leaf_chars`` characters are encoded map-side. Only longer texts are shuffled:
    by leaf for encoding, then by document for merging.

    Null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf holds at least one character")
    texts_df = Records(docs, id_col, text_col).rows.select(*KEY, "body")
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    schema = "id bigint, variant bigint, token_ids array<int>"
    schema += ", decoded string" if with_decoded else ""
    is_long = (F.length("body") > leaf_chars).eqNullSafe(True)

    short_df = map_slices(
        texts_df.filter(~is_long), partial(_encode, vocabulary, with_decoded), schema
    )
    leaves_df = (
        map_slices(
            texts_df.filter(is_long),
            partial(_split_into_leaves, leaf_chars),
            "id bigint, variant bigint, leaf int, body string",
        )
        .groupBy(*KEY, "leaf")
        .agg(F.first("body").alias("body"), F.count("*").alias("copies"))
    )
    long_df = (
        add_columns(leaves_df, partial(_encode_leaves, vocabulary), "ids binary")
        .groupBy(*KEY)
        .applyInArrow(
            lambda leaves: _join_leaves(vocabulary, with_decoded, leaves),
            f"{schema}, copies bigint",
        )
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
    )
    encoded_df = short_df.unionByName(long_df)
    return encoded_df.select(
        original_id().alias(id_col), *encoded_df.drop(*KEY).columns
    )


def decode_ids(
    encoded_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's token ids, including special tokens.

    Null and out-of-vocabulary token ids are skipped; a null array decodes to an empty string.
    """
    records = Records(encoded_df, id_col, ids_col, body_type="array<int>")
    vocabulary = Vocabulary(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        id_lists = (ids or [] for ids in batch["body"].to_pylist())
        valid_id_lists = (
            [x for x in ids if x is not None and x >= 0] for ids in id_lists
        )
        return [list(map(vocabulary.encoder().decode, valid_id_lists))]

    return records.result(
        add_columns(records.rows, decode_batch, "decoded string"), "decoded"
    )


def halves(text: str, leaf_chars: int) -> list[str]:
    """Bisect text into leaves, exceeding ``leaf_chars`` only for long runs of combining marks."""
    if len(text) <= leaf_chars:
        return [text]
    mid = _find_safe_split(text, len(text) // 2, -1) or _find_safe_split(
        text, len(text) // 2, 1
    )
    if mid == len(text):
        return [text]
    return halves(text[:mid], leaf_chars) + halves(text[mid:], leaf_chars)


def concatenate(encoder: Encoder, leaves: Sequence[Encoded]) -> Encoded:
    """Merge consecutive encoded leaves and return the combined text and token ids."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left_text, left_ids = concatenate(encoder, leaves[:mid])
    right_text, right_ids = concatenate(encoder, leaves[mid:])
    min_overlap = max(_MIN_MATCHING_TOKENS, encoder.longest_special_token())
    for context_size in (
        _INITIAL_CONTEXT_SIZE << attempt for attempt in itertools.count()
    ):
        left_context = left_text[
            _find_safe_split(left_text, len(left_text) - context_size, -1) :
        ]
        right_context = right_text[: _find_safe_split(right_text, context_size, 1)]
        ids, offsets = encoder.encode(
            pa.array([left_context, left_context + right_context, right_context])
        )
        tail_ids, window_ids, head_ids = np.split(ids, offsets[1:-1])
        left_splice = (
            (0, 0)
            if left_context == left_text
            else _find_splice_point(left_ids, tail_ids, window_ids, min_overlap)
        )
        right_splice = (
            (0, 0)
            if right_context == right_text
            else _find_splice_point(
                right_ids[::-1], head_ids[::-1], window_ids[::-1], min_overlap
            )
        )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            parts = [
                left_ids[: left_splice[0]],
                window_ids[left_splice[1] : len(window_ids) - right_splice[1]],
                right_ids[len(right_ids) - right_splice[0] :],
            ]
            return left_text + right_text, np.concatenate(parts)


def _find_splice_point(
    side_ids: np.ndarray,
    context_ids: np.ndarray,
    window_ids: np.ndarray,
    min_overlap: int,
) -> tuple[int, int] | None:
    """Return where a shared token run starts in the side and the window, or None if too short.

    ``context_ids`` encodes the text common to both and is used to align them: it ends where
    ``side_ids`` ends and starts where ``window_ids`` starts.
    """
    start = len(context_ids) - _common_prefix_length(context_ids[::-1], side_ids[::-1])
    if _common_prefix_length(context_ids, window_ids) - start < min_overlap:
        return None
    return len(side_ids) - len(context_ids) + start, start


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _find_safe_split(text: str, index: int, step: int) -> int:
    """Move the split index by ``step`` past any combining marks, which normalising may reorder."""
    index = min(max(index, 0), len(text))
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += step
    return index


def _build_output_columns(
    encoder: Encoder, with_decoded: bool, ids: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    columns = {"token_ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32))}
    if with_decoded:
        texts = [
            encoder.decode(token_ids.tolist())
            for token_ids in np.split(ids, offsets[1:-1])
        ]
        columns["decoded"] = pa.array(texts, pa.string())
    return columns


def _encode(
    vocabulary: Vocabulary, with_decoded: bool, batch: pa.RecordBatch
) -> Columns:
    encoder = vocabulary.encoder()
    outputs = _build_output_columns(
        encoder, with_decoded, *encoder.encode(batch["body"])
    )
    return [*batch.select(KEY).columns, *outputs.values()]


def _split_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> Columns:
    leaf_records = [
        (row_index, leaf_index, leaf)
        for row_index, text in enumerate(to_strings(batch["body"]))
        for leaf_index, leaf in enumerate(halves(text, leaf_chars))
    ]
    row_indices, leaf_indices, leaves = map(list, zip(*leaf_records, strict=True))
    return [*batch.select(KEY).take(row_indices).columns, leaf_indices, leaves]


def _encode_leaves(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Columns:
    return [to_binary(*vocabulary.encoder().encode(batch["body"]))]


def _join_leaves(
    vocabulary: Vocabulary, with_decoded: bool, leaves: pa.Table
) -> pa.Table:
    encoder = vocabulary.encoder()
    leaves = leaves.sort_by("leaf")
    ids, offsets = from_binary(leaves["ids"].combine_chunks(), encoder.id_type)
    parts = list(
        zip(leaves["body"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True)
    )
    _, merged_ids = concatenate(encoder, parts)
    outputs = _build_output_columns(
        encoder, with_decoded, merged_ids, np.array([0, len(merged_ids)])
    )
    key_columns = {name: leaves[name][:1] for name in KEY}
    return pa.table({**key_columns, **outputs, "copies": leaves["copies"][:1]})
