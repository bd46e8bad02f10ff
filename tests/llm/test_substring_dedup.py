import random
import re

import numpy as np
import pyarrow as pa
import pytest

from paxledger.llm import substring_dedup
from paxledger.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
    make_documents_df,
)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, retained_words, len(words), len(removed_indices)


def assert_matches_brute_force(spark, texts, window=20):
    deduped_rows = remove_repeated_passages(
        documents(spark, texts), window=window
    ).collect()
    actual = [
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
        for row in deduped_rows
    ]
    assert sorted(actual) == list(brute_force_dedup(texts, window))
    assert all(
        sum(span.length for span in row.removed_spans) == row.n_removed
        for row in deduped_rows
    )


@pytest.mark.parametrize("window", [1, 9, 10, 14, 20, 28, 50, 100])
def test_any_two_start_positions_share_anchor_offset_within_window(window):
    cover = DifferenceCover.for_window(window)
    offsets = np.arange(window - cover.anchor_words + 1)
    is_anchor = np.array(
        [cover.holds(start + offsets) for start in range(cover.period)]
    )
    assert (is_anchor @ is_anchor.T).all()


@pytest.mark.parametrize("length", [19, 20])
def test_boundary_length_passages_match_brute_force_at_every_alignment(spark, length):
    rng, texts = random.Random(length), []
    for first_offset in range(13):
        for second_offset in range(13):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, first_offset)} {passage}",
                f"{random_text(rng, second_offset)} {passage} end",
            ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("window", [3, 20, 50])
def test_overlapping_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    source_words = random_text(rng, 1500).split()
    starts_per_doc = [rng.choices(range(1500), k=rng.randint(0, 5)) for _ in range(200)]
    texts = [
        " ".join(w for i in starts for w in source_words[i : i + rng.randint(5, 80)])
        for starts in starts_per_doc
    ]
    small_vocab_texts = [" ".join(rng.choices("ab", k=900)) for _ in range(5)]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_TEXTS, *texts, *small_vocab_texts, "la " * 70, "tic tac toe " * 40],
        window,
    )


def test_handles_long_text_and_many_duplicates(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 300_000)
    assert_matches_brute_force(
        spark,
        [
            *[random_text(rng, 40)] * 500,
            f"{long_text} {long_text[:500_000]}",
            long_text[-5000:],
        ],
    )


def test_passage_shared_by_all_documents_is_emitted_once_per_task():
    cover = DifferenceCover.for_window(20)
    passage = random_text(random.Random(0), 20)
    rows = [
        {"id": doc_id, "variant": 0, "body": passage, "anchors": [0]}
        for doc_id in range(100)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(10)
    emitted_ids = pa.concat_arrays(
        columns[2]
        for columns in substring_dedup._expand_anchors_to_windows(cover, batches)
    )
    assert emitted_ids.to_pylist() == [0]
    hashes = np.concatenate(
        [columns[0] for columns in substring_dedup._emit_anchors(cover, batches)]
    )
    assert (hashes == hashes[0]).sum() == 1


def test_preserves_text_outside_removed_spans(spark):
    texts = ["a b c", " Start\tx\na  b\nc \nEnd\n", None]
    assert_same_rows(
        remove_repeated_passages(documents(spark, texts), window=3),
        [
            (0, "a b c", 3, 0, []),
            (1, " Start\tx\nEnd\n", 6, 3, [{"start": 2, "length": 3}]),
            (2, None, 0, 0, []),
        ],
    )


def test_preserves_duplicate_rows_and_orders_null_id_last(spark):
    text = random_text(random.Random(1), 30)
    rows = [(None, text), (5, text), (5, text), (7, text), (7, f"own {text}")]
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows), report=False),
        [(None, ""), (5, text), (5, text), (7, ""), (7, "own ")],
    )


def test_handles_extra_columns_and_empty_input(spark):
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, ["a " * 30]), "n_words")
    )
    assert deduped_df.first()[:-1] == (
        0,
        "a ",
        *["mine"] * len(CONFLICTING_COLUMN_NAMES),
        30,
        29,
    )
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert remove_repeated_passages(documents(spark, [None])).first().text is None


def test_texts_are_shuffled_once(spark, set_conf, data_root):
    set_conf("spark.sql.maxPlanStringLength", 100_000)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan = physical_plan(remove_repeated_passages(docs).select("doc_id", "n_removed"))
    assert re.search(r"ReusedExchange \[[^\]]*body", plan)
