"""Cross-document line deduplication for boilerplate such as menus, notices and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, LONG_MIN, Records, digest, lower_ascii
from paxledger.llm.words import WHITE_SPACE
from paxledger.operators.joins import join_group_aggregates
from paxledger.sources.scratch import MaterializedResult


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_chars: int = 20,
    report: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove boilerplate lines. ``report`` adds ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    ASCII letters. A line of at least ``min_chars`` characters that occurs in at least
    ``min_documents`` documents is kept only in the one with the largest id. Other lines keep their
    content and order.

    A null or empty text counts as one empty line and is unchanged; a text with all lines removed
    becomes empty. Rows with the same id count as one document, as do all rows with a null id.

    Only hashes and positions are aggregated and joined to find duplicates. Full texts are shuffled
    once, to join with the positions to drop, and everything runs in the JVM.

    Texts are never truncated. Other columns are preserved unless they share a name with an added
    column. Empty input returns no rows.
    """
    records = Records(docs, id_col, text_col, null_id=LONG_MIN)
    dropped_positions_df = _dropped_positions(records.rows, min_documents, min_chars)

    lines = F.col("lines")
    dropped_positions = F.col("positions")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    cleaned_df = (
        records.rows.join(dropped_positions_df, KEY, "left")
        .withColumn("lines", _split_lines())
        .withColumns(
            {
                "body": F.when(dropped_positions.isNull(), F.col("body")).otherwise(
                    cleaned_text
                ),
                "n_lines": F.size(lines).cast("bigint"),
                "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
                    "bigint"
                ),
            }
        )
    )
    return records.result(cleaned_df, *(["n_lines", "n_dropped"] if report else []))


def _split_lines() -> Column:
    return F.split(F.coalesce("body", F.lit("")), "\n")


def _dropped_positions(df: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected record."""
    line_occurrences = MaterializedResult(
        df.select(*KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", lower_ascii(F.col("line")))
        .withColumn("line", digest(F.col("line")))
    )
    duplicate_lines = MaterializedResult(
        line_occurrences.rows.groupBy("line")
        .agg(
            F.count_distinct("id").alias("documents"),
            F.max("id").alias("keeper"),
            F.count("*").alias("places"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped_positions = line_occurrences.replaced_by(
        join_group_aggregates(
            line_occurrences.rows, duplicate_lines.rows, "line", "places"
        )
        .filter(F.col("id") != F.col("keeper"))
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    duplicate_lines.release()
    return dropped_positions.rows
