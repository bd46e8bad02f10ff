"""Test token counting, encoding and decoding against the tokenizers library run on unsplit texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paxledger.llm.bpe import concatenate, decode_ids, encode_texts, halves
from paxledger.llm.pre_token_tables import IdCache, LengthTable
from paxledger.llm.token_counts import count_tokens, find_frequent_pre_tokens
from paxledger.llm.tokenizer import Vocabulary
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

# Synthetic fragments whose tokenization depends on the adjacent text.
FRAGMENTS = (
    *(
        "a",
        "ab",
        "The",
        " ",
        "\n",
        " ",
        "'",
        "'s",
        "'ll",
        "!",
        "<|",
        "<|endoftext|>",
        "7",
    ),
    *("é", "̣", "́", "≠", "ᄒ", "ᅡ", "ᆫ", "語", "😀", "İ", "Σ"),
)


def generate_fuzz_texts(seed, count):
    rng = random.Random(seed)
    run_lengths = (1, 1, 1, 1, 1, 2, 3, 40, 400)
    return [
        "".join(
            part * rng.choice(run_lengths)
            for part in rng.choices(rng.sample(FRAGMENTS, 5), k=40)
        )
        for _ in range(count)
    ]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    long_word = random_text(rng, 20_000).replace(" ", "")
    return [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(0, 40),
        random_text(rng, 100_000, "abcd"),
        long_word,
        "a" * 50_001,
    ]


@pytest.mark.parametrize("table_entries", [0, 50, 2**17])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_path, texts, table_entries
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path, table_entries=table_entries
    )
    assert_same_rows(
        counts_df.drop("text"), enumerate(len(encode_text(tokenizer, t)) for t in texts)
    )


def test_texts_are_split_only_for_compatible_tokenizers(
    spark, tokenizer_path, tmp_path
):
    texts = ["one two\nthree", None, "four"]
    _, offsets = Vocabulary(spark, tokenizer_path).encoder().pre_tokens(pa.array(texts))
    assert offsets.tolist() == [0, 3, 3, 4]

    no_split_tokenizer = Tokenizer.from_file(tokenizer_path)
    no_split_tokenizer.pre_tokenizer = ByteLevel(use_regex=False)
    no_split_tokenizer.save(path := str(tmp_path / "unsplit.json"))
    rows = count_tokens(documents(spark, [*texts, *EDGE_CASE_TEXTS]), path).collect()
    assert all(
        row.n_tokens == len(encode_text(no_split_tokenizer, row.text)) for row in rows
    )


def test_length_table_matches_only_exact_frequent_pre_tokens(spark):
    max_length_word = "x" * 23
    docs = documents(
        spark,
        [
            f"the the {max_length_word} rare{n} {max_length_word}s {max_length_word}s"
            for n in range(300)
        ],
    )
    frequent_pre_tokens = find_frequent_pre_tokens(
        docs.select("text"), Vocabulary(spark), 2
    )
    table = LengthTable(frequent_pre_tokens, np.array([1, 5]))
    lookup_keys = pa.array(
        ["the", max_length_word, "rare7", f"{max_length_word}s", "the\0", "th"]
    )
    assert table.lengths(lookup_keys).tolist() == [1, 5, -1, -1, -1, -1]


@pytest.mark.parametrize("bits", [1, 12])
def test_cache_collisions_do_not_change_token_ids(spark, library, bits):
    words = [
        template.format(chr(code_point))
        for code_point in range(0x250)
        for template in ("{}", "Ab{0}{0}c")
    ]
    words += [f"{'a' * size}{suffix}" for size in range(20, 26) for suffix in "xy"]
    words += ["1" * 11, "1" * 12]
    expected = [token_id for word in words for token_id in encode_text(library, word)]
    cache = IdCache(np.uint16, bits)
    encode = Vocabulary(spark).encoder().encode_uncached
    for _ in range(2):
        assert cache.ids(pa.array(words), encode)[0].tolist() == expected


def test_count_tokens_preserves_all_rows_without_shuffle(spark, set_conf):
    set_conf("spark.sql.maxPlanStringLength", 100_000)
    rows = [(None, "a b"), (1, "a"), (1, "a")]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens")
    )
    extra_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        counts_df, [(*row, *extra_values, len(row[1].split())) for row in rows]
    )
    assert "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize("leaf_chars", [7, 300])
def test_concatenated_chunks_match_full_text_encoding(
    spark, tokenizer_path, leaf_chars
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = Vocabulary(spark, tokenizer_path).encoder()
    for text in generate_fuzz_texts(leaf_chars, leaf_chars + 10):
        chunks = [
            (chunk, encoder.encode(pa.array([chunk]))[0])
            for chunk in halves(text, leaf_chars)
        ]
        merged_text, token_ids = concatenate(encoder, chunks)
        assert merged_text == text and token_ids.tolist() == encode_text(
            tokenizer, text
        )


def test_concatenation_within_long_word_reencodes_only_chunk_boundaries(
    spark, library, monkeypatch
):
    encoder = Vocabulary(spark).encoder()
    text = random_text(random.Random(1), 20_000).replace(" ", "")
    chunks = [
        (chunk, encoder.encode(pa.array([chunk]))[0]) for chunk in halves(text, 30_000)
    ]
    reencoded_batches, encode = [], encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda batch: reencoded_batches.append(batch) or encode(batch),
    )
    assert concatenate(encoder, chunks)[1].tolist() == encode_text(library, text)
    assert sum(batch.nbytes for batch in reencoded_batches) < len(text) / 20


def test_encoding_and_decoding_match_reference_tokenizer(spark, tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in enumerate(
            encode_text(tokenizer, text) for text in texts
        )
    ]
    docs = documents(spark, texts)
    assert_same_rows(
        encode_texts(docs, tokenizer_path, leaf_chars=999, with_decoded=True), expected
    )
    assert_same_rows(
        decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path), expected
    )


def test_encoding_handles_null_ids_duplicate_rows_and_extra_columns(spark, library):
    rows = [
        (None, "long " * 9),
        (None, "x"),
        (1, "again " * 9),
        (1, "again " * 9),
        (1, "new " * 9),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, rows), "token_ids", "leaf"),
        leaf_chars=10,
    )
    assert_same_rows(
        encoded_df, [(doc_id, encode_text(library, text)) for doc_id, text in rows]
    )


def test_decoding_skips_invalid_token_ids(spark):
    rows = [(0, None), (1, [None, -1, 320, 10**6])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert_same_rows(decode_ids(encoded_df).drop("token_ids"), [(0, ""), (1, "a</w>")])


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
    assert decode_ids(encode_texts(documents(spark, []))).isEmpty()
