import codecs
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paxledger.llm.language_id import (
    count_ngrams,
    identify_languages,
    filter_known_languages,
    learn_profiles,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    random_text,
    with_conflicting_columns,
    make_documents_df,
)

# Synthetic languages, each defined by its letter frequencies.
ALPHABETS = {"aa": "aaabbcdefg", "bb": "abcdeeffgg", "cc": "ääöüßabcde"}


def reference_ngram_counts(text):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        counts.update(word)
        for size in (2, 3):
            counts.update(
                f" {word} "[i : i + size] for i in range(len(word) + 3 - size)
            )
    return counts


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def make_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, text, lang) for doc_id, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (random_text(rng, 80, letters), lang)
        for lang, letters in list(ALPHABETS.items()) * 30
    ]


def test_scores_match_reference_out_of_place_distance(spark, training):
    rng = random.Random(1)
    texts = [
        random_text(rng, n, letters).title()
        for n in (1, 30, 900)
        for letters in ALPHABETS.values()
    ]
    profiles = {
        lang: reference_profile(
            " ".join(text for text, label in training if label == lang), 400
        )
        for lang in ALPHABETS
    }

    def predict_language(text):
        doc_profile = reference_profile(text, 300)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else 400
                    for rank, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (400 * len(doc_profile))

    noisy_rows = [
        *training,
        *training[:1] * 50,
        (None, "aa"),
        ("123", "dd"),
        ("zzz zz", None),
    ]
    learned_profiles = learn_profiles(
        with_conflicting_columns(make_labelled_df(spark, noisy_rows)), profile_size=400
    )
    assert_same_rows(
        identify_languages(documents(spark, texts), learned_profiles).drop(
            "text", "margin"
        ),
        [(doc_id, *predict_language(text)) for doc_id, text in enumerate(texts)],
    )


def test_sampling_is_stratified_by_language_and_independent_of_partitioning(
    spark, training
):
    docs = make_labelled_df(spark, [*training, ("xyz zyx", "rare")])
    baseline, repartitioned = (
        learn_profiles(df, sample_documents=8) for df in (docs, docs.repartition(5))
    )
    assert baseline.languages == ("aa", "bb", "cc", "rare")
    assert (baseline.ranks == repartitioned.ranks).all()
    assert len(baseline.grams) < len(learn_profiles(docs).grams)


def test_count_ngrams_does_not_truncate_long_text():
    text = random_text(random.Random(2), 250_000)
    assert sorted(count_ngrams(text)[1]) == sorted(
        reference_ngram_counts(text).values()
    )


def test_handles_non_alphabetic_text_ties_duplicate_rows_and_extra_columns(spark):
    profiles = learn_profiles(
        make_labelled_df(spark, [("same words", "zz"), ("same words", "yy")])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! ́"),
        (3, "日本語"),
        *[(None, "Same, words")] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score")
    assert_same_rows(
        identify_languages(docs, profiles).select("doc_id", "lang_pred", "score"),
        [
            *((doc_id, "und", 0.0) for doc_id in range(3)),
            (3, "yy", 0.0),
            *[(None, "yy", 1.0)] * 2,
        ],
    )
    assert_same_rows(filter_known_languages(docs, profiles), map(tuple, docs.tail(2)))


def test_filter_drops_documents_with_low_score_and_low_margin(spark):
    aa_text = random_text(random.Random(0), 400, "abcdef")
    zz_text = random_text(random.Random(0), 400, "uvwxyz")
    profiles = learn_profiles(
        make_labelled_df(spark, [(aa_text, "aa"), (zz_text, "zz")])
    )
    docs = documents(
        spark, [aa_text, f"{aa_text} {zz_text}", f"{aa_text[:50]} {zz_text}"]
    )
    assert_same_rows(
        filter_known_languages(docs, profiles).select("doc_id"), [(0,), (2,)]
    )


def test_filter_keeps_mixed_language_documents_and_drops_unknown_languages(
    spark, data_root
):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = learn_profiles(docs)
    assert filter_known_languages(docs, profiles).count() == docs.count()

    long_docs = (
        docs.filter("n_chars > 1000")
        .groupBy("lang")
        .agg(F.min_by("text", "doc_id"))
        .collect()
    )
    texts = [text[:1000] for _, text in long_docs]
    mixed = list(map(" ".join, itertools.combinations(texts, 2)))
    # ROT13 simulates an unknown language that uses the same alphabet.
    unknown = [codecs.encode(text, "rot13") for text in texts]
    assert_same_rows(
        filter_known_languages(documents(spark, mixed + unknown), profiles),
        enumerate(mixed),
    )


def test_handles_empty_training_set(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    docs = documents(spark, ["words", "123"])
    assert {row.lang_pred for row in identify_languages(docs, profiles).collect()} == {
        "und"
    }
    assert_same_rows(filter_known_languages(docs, profiles), [(0, "words")])
    assert identify_languages(documents(spark, []), profiles).isEmpty()
