import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def synthetic_corpus(spark):
    """Build a corpus that exercises every stage and return (texts by ID, DataFrame)."""
    rng = random.Random(0)
    boilerplate = random_text(rng, 8)
    passage = random_text(rng, 60)
    original = random_text(rng, 3000)
    texts = {
        **{doc_id: random_text(rng, 200) for doc_id in range(10)},
        **{10: None, 11: "12345 !!!", 12: "совсем другой язык"},
        **{
            20: boilerplate,
            21: f"{random_text(rng, 50)}\n{boilerplate}",
            22: f"{boilerplate}\n{random_text(rng, 50)}",
        },
        **{30: original, 31: f"{original} added"},
        **{
            40: f"{random_text(rng, 99)} {passage}",
            41: f"{passage} {random_text(rng, 99)}",
            42: passage,
        },
    }
    rows = [
        (doc_id, text, None if 10 <= doc_id <= 12 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    return texts, spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_each_stage_processes_previous_stage_output(spark):
    texts, docs = synthetic_corpus(spark)
    docs = with_conflicting_columns(docs, "score", "n_lines", "n_words")
    stage_outputs = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.dtypes == expected_dtypes
        rows = result.collect()
        docs = spark.createDataFrame(rows, result.schema)
        assert all(row.n_chars == len(row.text) for row in rows)
        assert {row[5:] for row in rows} == {
            ("mine",) * (len(CONFLICTING_COLUMN_NAMES) + 3)
        }
        stage_outputs.append({row.doc_id: row.text for row in rows})

    stage_inputs = [texts, *stage_outputs]
    assert [set(a) - set(b) for a, b in zip(stage_inputs, stage_outputs)] == [
        {10, 11, 12},
        {20},
        {31},
        {42},
    ]
    changed_ids = [
        {doc_id for doc_id in b if a[doc_id] != b[doc_id]}
        for a, b in zip(stage_inputs, stage_outputs)
    ]
    assert changed_ids == [set(), {21}, set(), {41}]
    assert docs.count() == len(stage_outputs[-1])


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 3, 3, 4]),
        ("simhash_near_dedup", [None, 0, 3, 4]),
        ("substring_dedup", [None, 3, 3, 4]),
        ("packing", [None, 0, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    rng = random.Random(1)
    texts = [
        (0, None),
        (1, ""),
        (2, " \n"),
        *[(3, random_text(rng, 40))] * 2,
        (4, random_text(rng, 100_000)),
    ]
    rows = [
        (None, random_text(rng, 900), "xx", None, None),
        *((*row, None, None, None) for row in texts),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), "start", "fingerprint"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    if name == "packing":
        result = [row for row in result if row.start == 0]
    else:
        assert {row[:2] for row in result} <= {row[:2] for row in rows}
    assert Counter(row.doc_id for row in result) == Counter(ids)


def test_run_packs_retained_documents(spark, tmp_path):
    texts, docs = synthetic_corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in chunks} == set(texts) - {10, 11, 12, 20, 31, 42}
    assert all(len(row.token_ids) == 4 * row.length for row in chunks)


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert sequences_df.isEmpty() and "token_ids" in sequences_df.columns
