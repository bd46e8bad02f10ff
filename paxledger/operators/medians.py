"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.operators.joins import join_null_safe


def median_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: int,
    **sum_exprs: Column,
) -> DataFrame:
    """Compute the non-null ``count`` and ``median`` of an integer column per group, plus sums.

    Spark's built-in median holds all of a group's distinct values in one task. This uses a
    histogram to locate the median's bin, then ranks only the values in that bin. Rows per group in
    any task are bounded by the bin count or ``bin_width``, so the square root of the value range is
    a good width. ``sum_exprs`` maps output names to expressions of ``value_col`` to sum. An
    all-null group has a null median.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count(value_col).alias("_times"))
        .withColumn("_bin", F.floor(F.col(value_col) / bin_width))
    )
    frequency = F.col("_times")
    histogram = value_counts.groupBy(*keys, "_bin").agg(
        F.sum(frequency).alias("_in_bin"),
        *(F.sum(expr * frequency).alias(name) for name, expr in sum_exprs.items()),
    )

    group_window = Window.partitionBy(*keys)
    lower_rank = F.ceil(F.col("count") / 2)
    upper_rank = F.floor(F.col("count") / 2) + 1
    rank_offset = F.col("_before")
    median_bins = histogram.withColumns(
        {
            "count": F.sum("_in_bin").over(group_window),
            "_before": F.sum("_in_bin").over(group_window.orderBy("_bin"))
            - F.col("_in_bin"),
            **{name: F.sum(name).over(group_window) for name in sum_exprs},
        }
    ).filter(
        (rank_offset < upper_rank) & (rank_offset + F.col("_in_bin") >= lower_rank)
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_last_rank") >= rank, F.col(value_col)))

    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        join_null_safe(value_counts, median_bins, [*keys, "_bin"])
        .withColumn("_last_rank", rank_offset + F.sum(frequency).over(bin_window))
        .groupBy(*keys)
        .agg(
            (value_at(lower_rank) / 2 + value_at(upper_rank) / 2).alias("median"),
            *(F.first(name).alias(name) for name in ("count", *sum_exprs)),
        )
    )
