"""Tests for the ID and extra-column handling shared by all operators, using synthetic rows."""

import pytest

from paxledger.llm.bpe import encode_texts
from paxledger.llm.embedding_dedup import embedding_groups
from paxledger.llm.records import KEY, LONG_MAX, LONG_MIN, Records, original_id
from paxledger.llm.simhash_dedup import assign_simhash_groups
from paxledger.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import documents, embeddings, make_documents_df


@pytest.mark.parametrize(
    ("null_id", "order"),
    [
        (LONG_MAX, [LONG_MIN, 0, LONG_MAX, None]),
        (LONG_MIN, [None, LONG_MIN, 0, LONG_MAX]),
    ],
)
def test_null_id_sorts_first_or_last_without_colliding_with_min_or_max_id(
    spark, null_id, order
):
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id in order for text in (None, "a", "b", "c")]
    )
    sorted_df = Records(docs, "doc_id", "text", null_id=null_id).rows.orderBy(*KEY)
    assert to_tuples(sorted_df.select(original_id(null_id=null_id))) == [
        (doc_id,) for doc_id in order for _ in range(4)
    ]


def test_long_max_id_is_preserved(spark):
    docs = make_documents_df(spark, [(LONG_MAX, "a"), (None, "a")])
    assert_same_rows(encode_texts(docs), [(LONG_MAX, [320]), (None, [320])])
    expected_groups = [(LONG_MAX, LONG_MAX), (None, LONG_MAX)]
    assert_same_rows(assign_simhash_groups(docs).drop("fingerprint"), expected_groups)
    vectors = embeddings(spark, [(LONG_MAX, [1.0]), (None, [2.0])], "float")
    assert_same_rows(
        embedding_groups(vectors).select("vec_id", "component_id"), expected_groups
    )


def test_preserves_extra_columns_with_arbitrary_types_and_duplicate_names(spark):
    extra_columns = (
        "map('k', 1) AS extra",
        "NULL AS extra",
        "array(named_struct('a', 1.5)) AS EXTRA",
    )
    docs = documents(spark, ["a"]).selectExpr(
        "*", *extra_columns, "timestamp_micros(1) AS seen"
    )
    counts_df = count_tokens(docs)
    assert counts_df.dtypes == [*docs.dtypes, ("n_tokens", "bigint")]
    assert counts_df.first() == (*docs.first(), 1)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="no column 'html'"):
        Records(documents(spark, []), "doc_id", "html")
