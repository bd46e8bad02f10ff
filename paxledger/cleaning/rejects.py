"""Helpers for the ``error`` column that marks rejected lines in the airport and booking feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_error(lines: DataFrame, error: Column) -> DataFrame:
    """Set the ``error`` column through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse each line for every check. A filter on a generator's output cannot be pushed down.
    """
    return lines.withColumn("error", F.explode(F.array(error)))


def rejected_lines(checked: DataFrame, *carried: str) -> DataFrame:
    """Select the ``carried`` columns, original ``raw_line`` and ``error`` from rejected lines."""
    return checked.filter(F.col("error").isNotNull()).select(
        *carried, "raw_line", "error"
    )


def null_accepted_raw_lines(checked: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for accepted lines, as it accounts for most of the row size."""
    return checked.withColumn(
        "raw_line", F.when(F.col("error").isNotNull(), F.col("raw_line"))
    )
