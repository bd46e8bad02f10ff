"""Predefined queries, each applying one operator to a full table in a dataset directory.

The tables are ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). Long outputs are returned as digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.llm import warc
from paxledger.llm.bpe import encode_texts
from paxledger.llm.embedding_dedup import embedding_groups
from paxledger.llm.language_id import identify_languages, learn_profiles
from paxledger.llm.line_dedup import drop_repeated_lines
from paxledger.llm.packing import pack_documents
from paxledger.llm.simhash_dedup import assign_simhash_groups
from paxledger.llm.substring_dedup import remove_repeated_passages
from paxledger.llm.token_counts import count_tokens
from paxledger.llm.top_k import quantise, top_inner_products
from paxledger.sources.dataset import table_path
from paxledger.sources.files import ensure_min_parallelism
from paxledger.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 2048


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count, component and keep flag at cosine similarity >= 0.95."""
    return embedding_groups(_read_embeddings(spark, data_dir), threshold=0.95)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""
    archive_dir = create_scratch_folder(spark, "archives")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    warc.write_archives(pages, archive_dir, min_revisit_bytes=1000)

    def parse_page_id(header: str) -> Column:
        return F.try_element_at("headers", F.lit(header.lower())).cast("bigint")

    return warc.select_valid_records(warc.read_archives(spark, archive_dir)).select(
        parse_page_id(warc.PAGE_ID_HEADER).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id(warc.REFERS_TO_PAGE_HEADER).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages; return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    single_spaced = F.trim(
        F.regexp_replace(_text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced, "kept_sha256")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group at Hamming distance <= 3."""
    groups = assign_simhash_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        _read_texts(spark, data_dir), window=CONTEXT_TOKENS, separator_id=1
    )
    return with_checksums(chunks).drop("token_ids")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines; return line counts and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        _read_texts(spark, data_dir), min_documents=3, min_chars=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(_text_or_empty(), "kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training profiles without the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_texts(spark, data_dir, "lang").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    predictions = identify_languages(docs.drop("lang"), profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "margin")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    return count_tokens(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.octet_length(_text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(_read_texts(spark, data_dir), with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), "ids_sha256"
        ),
        _sha256(F.col("decoded"), "decoded_sha256"),
    )


def top_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    vectors = _read_embeddings(spark, data_dir).withColumn(
        "embedding", quantise("embedding", 64)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that readers can verify their token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return ensure_min_parallelism(docs.select("doc_id", "text", *more))


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(name)
