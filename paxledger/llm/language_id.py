"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three, lowercased and with word
boundaries marked. A text is assigned the language with the smallest out-of-place distance.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, Records
from paxledger.llm.tasks import Columns, add_columns, map_partitions
from paxledger.llm.words import to_strings

UNDETERMINED = "und"

# Sorted distinct n-grams, each packed into one integer, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]

_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_BLOCK_CHARS = 2**19
_MAX_DOCUMENT_NGRAMS = 300


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 beyond ``size``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float, float]:
        """Return the best-matching language, its score, and its margin over the runner-up."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        ngrams, counts = count_ngrams(text)
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(_MAX_DOCUMENT_NGRAMS, self.size)]
        ]
        indices = np.minimum(
            np.searchsorted(self.grams, top_ngrams), len(self.grams) - 1
        )
        ranks = self.ranks[indices]
        in_profile = (self.grams[indices] == top_ngrams)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(top_ngrams))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        max_distance = len(top_ngrams) * self.size
        best_distance, second_distance = np.sort([*distances, max_distance])[:2]
        margin = (second_distance - best_distance) / max(second_distance, 1)
        return (
            self.languages[distances.argmin()],
            1 - best_distance / max_distance,
            margin,
        )


def learn_profiles(
    docs: DataFrame,
    *,
    sample_documents: int = 2000,
    profile_size: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageProfiles:
    """Train a profile for each label on a sample of up to roughly ``sample_documents`` rows.

    Sampling is hash-based, so it is independent of partitioning. Duplicate texts count once, and
    rows with no label or no letters are ignored. Frequency ties are broken by n-gram length, then
    by code point. Only ``profile_size`` n-grams per label are collected to the driver.
    """
    records = Records(docs, id_col, text_col)
    label = records.column(label_col).cast("string").alias("label")
    labelled_df = records.rows.select(*KEY, label, "body").filter(
        F.col("label").isNotNull()
    )
    label_counts = labelled_df.groupBy("label").count().collect()
    count_by_label = F.create_map(
        *(F.lit(value) for row in label_counts or [("", 1)] for value in row)
    )
    is_sampled = (
        F.pmod(F.xxhash64(*KEY), count_by_label[F.col("label")]) < sample_documents
    )
    sample_df = (
        labelled_df.filter(is_sampled & (F.col("body") != ""))
        .select("label", "body")
        .distinct()
    )

    frequency_window = Window.partitionBy("label").orderBy(F.desc("count"), "gram")
    ranked_ngrams = (
        map_partitions(
            sample_df, _count_by_label, "label string, gram bigint, count bigint"
        )
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .select("label", "gram", F.row_number().over(frequency_window).alias("rank"))
        .filter(F.col("rank") <= profile_size)
        .toArrow()
    )
    languages, columns = np.unique(
        ranked_ngrams["label"].to_numpy(), return_inverse=True
    )
    ngrams, rows = np.unique(ranked_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[rows, columns] = ranked_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, profile_size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``score`` and ``margin`` columns.

    Given the best out-of-place distance, the score is ``1 - distance / max_distance`` and the
    margin is ``1 - distance / runner_up_distance``. Ties go to the first language in code point
    order. Texts that are null or have no letters are labelled ``und`` with score and margin 0, as
    are all texts if ``profiles`` is empty. No shuffle is required.

    Each row is classified independently on its full text, regardless of id or length. Other columns
    are preserved unless they share a name with an added column. Empty input returns no rows.
    """
    records = Records(docs, id_col, text_col)
    return records.result(
        _with_language_predictions(records, profiles), "lang_pred", "score", "margin"
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.3,
    min_margin: float = 0.1,
    high_confidence_score: float = 0.55,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only documents in a profiled language, leaving their columns unchanged.

    Texts that are null, have no letters or score below ``min_score`` are dropped. Below
    ``high_confidence_score``, a margin of at least ``min_margin`` is also required, since an
    unknown language matches all profiles about equally poorly. Otherwise the margin is ignored, so
    that valid texts are not dropped for being short or for quoting another language.

    If ``profiles`` is empty there is nothing to compare against, so all texts with letters are kept.
    """
    records = Records(docs, id_col, text_col)
    if not profiles.languages:
        return records.result(records.rows.filter(F.col("body").rlike(r"\p{L}")))
    is_confident = (F.col("margin") >= min_margin) | (
        F.col("score") >= high_confidence_score
    )
    is_known_language = (F.col("score") >= min_score) & is_confident
    identified_df = _with_language_predictions(records, profiles).filter(
        F.col("lang_pred") != UNDETERMINED
    )
    return records.result(identified_df.filter(is_known_language))


def count_ngrams(text: str) -> NgramCounts:
    """Count the n-grams in the full text, processing it in blocks to bound memory usage."""
    padded = f"  {text} "
    blocks = (
        padded[start : start + _BLOCK_CHARS + 2]
        for start in range(0, len(text) + 1, _BLOCK_CHARS)
    )
    return functools.reduce(
        lambda *pair: _merge_ngram_counts(pair), map(_count_block, blocks)
    )


def _with_language_predictions(
    records: Records, profiles: LanguageProfiles
) -> DataFrame:
    broadcast_profiles = records.rows.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(
                *map(broadcast_profiles.value.identify, to_strings(batch["body"])),
                strict=True,
            )
        )

    return add_columns(
        records.rows, predict_batch, "lang_pred string, score double, margin double"
    )


def _count_block(block: str) -> NgramCounts:
    """Count the n-grams around each character except the first and last."""
    code_points = _case_folding_table()[
        np.frombuffer(block.encode("utf-32-le"), np.uint32)
    ].astype(np.int64)
    in_word = code_points != _SPACE_CODE_POINT
    bigrams = code_points[1:-1] << _CODE_POINT_BITS | code_points[2:]
    trigrams = code_points[:-2] << 2 * _CODE_POINT_BITS | bigrams
    centre_in_word = in_word[1:-1]
    ngrams = [
        code_points[1:-1][centre_in_word],
        bigrams[centre_in_word | in_word[2:]],
        trigrams[centre_in_word],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


@functools.cache
def _case_folding_table() -> np.ndarray:
    """Build a table mapping letters and marks to lowercase, and other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.int32)
    for char in map(chr, range(len(table))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def _merge_ngram_counts(tallies: Sequence[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*tallies, strict=True))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        counts_by_label: dict[str, list[NgramCounts]] = {}
        for label, text in zip(
            to_strings(batch["label"]), to_strings(batch["body"]), strict=True
        ):
            counts_by_label.setdefault(label, []).append(count_ngrams(text))
        for label, (ngrams, counts) in zip(
            counts_by_label,
            map(_merge_ngram_counts, counts_by_label.values()),
            strict=True,
        ):
            yield [pa.repeat(label, len(ngrams)), ngrams, counts]
