"""Synthetic test inputs and simple reference implementations for verifying results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "1234 5678 !?",
    "It's 'TIS we'Ll don't ''s",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "ÉCOLE école ́ İstanbul ΟΔΟΣ STRAẞE",
    "no break em\u0085next\u001cfile line​zero",
    "日本語のテキスト 한국어 한 😀👩‍👩‍👧 \x00\x7f",
]
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "variant",
        "body",
        "column_0",
        "position",
        "positions",
        "line",
        "lines",
        "hash",
    ),
    *(
        "anchors",
        "firsts",
        "shard",
        "node",
        "copies",
        "label",
        "digest",
        "a.b",
        "with space",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def label_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
