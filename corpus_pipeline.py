"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema and
keep ``n_chars`` consistent with the text. The last returns the packed document chunks.

Every stage processes texts of any length without truncation and returns no rows for empty input.
Extra columns may have any name and contain nulls. A null ``doc_id`` stays null and has the lowest
priority wherever rows are ranked by id.

Run as a script to write the final sequences: ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.llm.language_id import filter_known_languages, learn_profiles
from paxledger.llm.line_dedup import drop_repeated_lines
from paxledger.llm.packing import assemble_sequences, pack_documents
from paxledger.llm.queries import CONTEXT_TOKENS, with_checksums
from paxledger.llm.simhash_dedup import drop_near_duplicates
from paxledger.llm.substring_dedup import remove_repeated_passages
from paxledger.session import build_session
from paxledger.sources.dataset import table_path
from paxledger.sources.files import ensure_min_parallelism
from paxledger.sources.scratch import MaterializedResult


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the languages in ``lang``.

    Duplicate rows and rows with a null ``lang`` add nothing to the language profiles, but are
    classified like any other row.
    """
    return filter_known_languages(ensure_min_parallelism(docs), learn_profiles(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping the copy with the largest id.

    Duplicate rows count as one document and get the same result. Documents whose resulting text is
    null or blank are dropped.
    """
    return _refresh_text_stats(
        drop_repeated_lines(docs, min_documents=3, min_chars=20, report=False)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id in each cluster.

    Duplicate rows are reduced to one row. All null or blank texts count as a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first by id and then position.

    Duplicate rows do not count as earlier occurrences of each other. Documents whose resulting text
    is null or blank are dropped.
    """
    return _refresh_text_stats(remove_repeated_passages(docs, window=20, report=False))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into sequences.

    Every row is packed; a null or empty text yields only the separator token. Ties in length are
    broken by document id.
    """
    return with_checksums(pack_documents(docs, window=CONTEXT_TOKENS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    materialized = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        materialized = (
            materialized.replaced_by(result)
            if materialized
            else MaterializedResult(result)
        )
        docs = materialized.rows
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> None:
    """Run the pipeline, and write one row per training sequence to a new Parquet folder."""
    assemble_sequences(run(spark, data_dir), window=CONTEXT_TOKENS).write.parquet(
        output
    )


def _refresh_text_stats(docs: DataFrame) -> DataFrame:
    non_blank_docs = docs.filter(F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" not in docs.columns:
        return non_blank_docs
    return non_blank_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    arguments = parser.parse_args()
    write_sequences(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output
    )
