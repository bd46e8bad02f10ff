import random
from collections import defaultdict

import numpy as np
import pytest

from paxledger.llm.packing import OpenWindows, assemble_sequences, pack_documents
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    make_documents_df,
)


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_window(window):
    rng = random.Random(window)
    tree = OpenWindows(window)
    capacities = []
    for length in rng.choices(range(1, window + 1), k=2000):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        window_index, offset = tree.place(length)
        if window_index == len(capacities):
            capacities.append(window)
        assert capacities[window_index] == best_fit == window - offset
        capacities[window_index] -= length


def test_packing_uses_best_fit_decreasing(spark):
    texts = ["a " * (n_tokens - 1) for n_tokens in (2, 6, 23, 7, 4)]
    assert_same_rows(
        pack_documents(documents(spark, texts), window=10).drop("token_ids"),
        [
            *[
                (2, 0, 10, 23, 0, 0),
                (2, 10, 10, 23, 1, 0),
                (3, 0, 7, 7, 2, 0),
                (1, 0, 6, 6, 3, 0),
            ],
            *[(4, 0, 4, 4, 3, 6), (2, 20, 3, 23, 2, 7), (0, 0, 2, 2, 4, 0)],
        ],
    )


def test_packs_every_token_exactly_once_without_gaps(spark, set_conf, library):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randint(1, 90)) for _ in range(900)),
    ]
    docs = documents(spark, texts)
    chunks = to_tuples(pack_documents(docs, window=256, shard_documents=200))
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, _, _, _, token_ids in sorted(chunks):
        assert start == len(tokens_by_doc[doc_id]) and length == len(
            unpack_token_ids(token_ids)
        )
        tokens_by_doc[doc_id] += unpack_token_ids(token_ids)
    for _, _, length, _, sequence_id, offset, _ in sorted(
        chunks, key=lambda chunk: chunk[5]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    expected = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))
    assert max(sequence_lengths.values()) == 256 and sum(
        sequence_lengths.values()
    ) > 0.97 * 256 * len(sequence_lengths)
    set_conf("spark.sql.shuffle.partitions", 1)
    assert_same_rows(
        pack_documents(docs.repartition(5), window=256, shard_documents=200), chunks
    )


def test_duplicate_rows_are_spread_across_shards_regardless_of_input_order(spark):
    rows = [*[(1, "a a")] * 300, *((doc_id, "a") for doc_id in range(2, 300))]
    baseline, reordered = (
        to_tuples(
            pack_documents(
                make_documents_df(spark, input_rows).coalesce(1), shard_documents=150
            )
        )
        for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
    )
    assert_same_rows(baseline, reordered)
    assert len({chunk[4] for chunk in baseline if chunk[0] == 1}) == 4


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks_df = pack_documents(documents(spark, ["a " * 5, "a " * 3, ""]), window=8)
    sequences = (
        assemble_sequences(chunks_df, window=8, padding_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.n_tokens, row.offsets, unpack_token_ids(row.token_ids))
        for row in sequences
    ] == [
        (7, [0, 6], [320, 320, 320, 320, 320, 1, 1, 9]),
        (4, [0], [320, 320, 320, 1]),
    ]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, None), (1, "a"), (1, "a")]), "start", "offset"
    )
    assert_same_rows(
        pack_documents(docs).select("doc_id", "length", "sequence_id", "offset"),
        [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)],
    )
    assert pack_documents(documents(spark, [])).isEmpty()
