"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.sources.scratch import MaterializedResult

BROADCAST_BYTES_SETTING = "spark.paxledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
_HASH_BYTES = 8
_MAX_HOT_KEYS = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated file or cache size is within the threshold.

    Broadcasting avoids shuffling the large side, and with it the skew from hub airports. Larger
    inputs fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return F.broadcast(df) if size_bytes <= _get_broadcast_threshold(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``broadcast_if_small`` hints ``df``, avoiding a shuffle of the other side."""
    return broadcast_if_small(df) is not df


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose keys appear in the batch.

    Use before an exact join or aggregation. If the batch's key hashes are small enough to
    broadcast, a semi join keeps most of a large history out of that shuffle.
    """
    if batch.count() * _HASH_BYTES > _get_broadcast_threshold(batch):
        return stored
    hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
    return stored.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, handling key skew. Supports inner and left joins.

    ``aggregates`` has one narrow row per key, with the group's row count in ``count_col``. Hot keys
    hold at least 1/10,000 of all rows, so there are at most 10,000 of them. They use a broadcast
    join, and only the remaining keys are shuffled. Both inputs are read more than once and should
    be materialized.
    """
    total_rows = aggregates.agg(F.sum(count_col)).first()[0] or 0
    is_hot = F.col(count_col) >= total_rows / _MAX_HOT_KEYS
    hot_groups = F.broadcast(aggregates.filter(is_hot))
    if total_rows <= _MAX_HOT_KEYS:
        return df.join(hot_groups, key, how)
    cold_joined = df.join(hot_groups, key, "left_anti").join(
        aggregates.filter(~is_hot), key, how
    )
    return df.join(hot_groups, key).unionByName(cold_joined)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 1000
) -> DataFrame:
    """Perform a salted inner join for keys with high fan-out. ``left`` is read twice.

    Adaptive query execution detects skew by input bytes, not output rows. Each key's left rows are
    therefore salted into blocks of about ``block_rows``, and its right rows are replicated to every
    block.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    hot_keys = broadcast_if_small(
        MaterializedResult(block_counts.filter(F.col("_blocks") > 1)).rows
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, [*keys], "left")
            .withColumn("_block", salt)
            .drop("_blocks")
        )

    salted = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_blocks))
    replicated = add_salt(right, F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    # An explicit partition count stops Spark from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, *keys, "_block")
        .join(replicated, [*keys, "_block"])
        .drop("_block")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
