"""Size tasks by row count, since compressed size is a poor estimate of sort memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from paxledger.session import setting

TASK_ROWS_SETTING = "spark.paxledger.taskRows"
DEFAULT_TASK_ROWS = 500_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to sort ``df`` within the per-task row limit. Triggers a count."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return math.ceil(df.count() / rows_per_task)


def min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Return a context in which shuffles use at least ``min_partitions`` partitions.

    Spark never raises the partition count on its own. Unlike ``repartition``, this allows
    map-side partial aggregation of hot keys before the shuffle.
    """
    needs_increase = min_partitions > _get_shuffle_partitions(spark)
    return (
        setting(spark, _PARTITIONS_SETTING, min_partitions)
        if needs_increase
        else nullcontext()
    )


def ensure_min_partitions(
    df: DataFrame, min_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition if needed so that grouping by ``keys`` uses at least ``min_partitions``.

    Use this for DataFrames that are evaluated later, outside a ``min_shuffle_partitions``
    context. The data must not contain hot keys.
    """
    return (
        df.repartition(min_partitions, *keys)
        if min_partitions > _get_shuffle_partitions(df.sparkSession)
        else df
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))
