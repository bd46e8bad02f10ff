"""End-to-end tests for the predefined queries on a full dataset."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from paxledger.llm import queries, queries_sql
from paxledger.sources.dataset import table_path
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import label_connected_components
from tests.llm.test_simhash_dedup import (
    find_pairs_within_distance,
    reference_fingerprint,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pq.read_table(table_path(data_dir, "documents")).sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def ids(docs, library):
    return {
        doc["doc_id"]: library.encode(doc["text"], add_special_tokens=False).ids
        for doc in docs
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_duckdb_reference(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def test_simhash_near_duplicates(spark, data_dir, docs):
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    groups = label_connected_components(
        len(docs), find_pairs_within_distance(fingerprints)
    )
    assert_same_rows(
        queries.simhash_near_duplicates(spark, data_dir),
        [
            (doc["doc_id"], f"{fingerprint:016x}", docs[group]["doc_id"])
            for doc, fingerprint, group in zip(docs, fingerprints, groups, strict=True)
        ],
    )


def test_document_languages(spark, data_dir, docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_document_token_counts(spark, data_dir, docs, ids):
    byte_counts = {doc["doc_id"]: len(doc["text"].encode()) for doc in docs}
    assert_same_rows(
        queries.document_token_counts(spark, data_dir),
        [
            (doc_id, byte_counts[doc_id], len(token_ids), len(token_ids) > 2048)
            for doc_id, token_ids in ids.items()
        ],
    )


def test_bpe_round_trip(spark, data_dir, ids, library):
    assert_same_rows(
        queries.bpe_round_trip(spark, data_dir),
        [
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(library.decode(token_ids, False)),
            )
            for doc_id, token_ids in ids.items()
        ],
    )


def test_packed_sequences(spark, data_dir, ids):
    expected = []
    for doc_id, token_ids in ids.items():
        ids_with_eos = np.array([*token_ids, 1], "<u4")
        for start in range(0, len(ids_with_eos), 2048):
            chunk = ids_with_eos[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids_with_eos))
            )
    chunks = to_tuples(queries.packed_sequences(spark, data_dir))
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert sum(chunk[2] for chunk in chunks) > 0.995 * 2048 * len(
        {chunk[5] for chunk in chunks}
    )
