"""Ordered window functions that stay parallel on skewed keys.

A window shuffles all rows for a key to one task, and some booking keys are too large for that, such
as the passenger id of unnamed seats. ``transform_timelines`` detects these hot keys by sampling and
processes them separately; all other keys use regular windows. Each hot key is range-partitioned
into slices, windows run per slice, and the value carried between slices is derived from per-slice
aggregates. Sampling only affects partitioning, so the results are exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paxledger.operators.joins import join_null_safe
from paxledger.sources.scratch import MaterializedResult
from paxledger.sources.sizing import estimate_sort_tasks

HOT_KEY_ROWS_SETTING = "spark.paxledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Limit collected and broadcast data to a few values per shuffle partition.
_HOT_KEYS_PER_PARTITION = 2
_SPLIT_POINTS_PER_PARTITION = 16
_SAMPLES_PER_HOT_KEY = 50
_SEED = 1


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by ``times``, then ``ties``, nulls first.

    ``times`` are timestamp or integer columns.
    """

    keys: Sequence[str]
    times: Sequence[str]
    ties: Sequence[str] = ()

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag); null for a key's first row."""
        return self._with_neighbour(df, name, value, F.lag, F.max_by)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead); null for a key's last row."""
        return self._with_neighbour(df, name, value, F.lead, F.min_by)

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum through the current row and its ties. ``value`` must not be null."""
        scan = _Scan(
            within=lambda window: F.sum(value).over(window),
            total=F.sum(value),
            across=lambda total, window: F.sum(total).over(_preceding_frame(window)),
            combine=lambda partial_sum, carry: partial_sum
            + F.coalesce(carry, F.lit(0)),
        )
        return self._with_scan(df, name, scan)

    def with_running_max(
        self, df: DataFrame, name: str, value: Column, include_current: bool = True
    ) -> DataFrame:
        """Add the running maximum of ``value``, ignoring nulls.

        With ``include_current``, the frame includes the current row and its ties; otherwise it
        ends at the previous row.
        """
        frame = (lambda window: window) if include_current else _preceding_frame
        scan = _Scan(
            within=lambda window: F.max(value).over(frame(window)),
            total=F.max(value),
            across=lambda total, window: F.max(total).over(_preceding_frame(window)),
            combine=F.greatest,
        )
        return self._with_scan(df, name, scan)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        shift: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value from a missing neighbour in the slice.
        wrapped = F.struct(value.alias("value"))
        scan = _Scan(
            within=lambda window: shift(wrapped).over(window),
            total=boundary_agg(wrapped, F.struct(*self.times, *self.ties)),
            across=lambda total, window: shift(total).over(window),
            combine=F.coalesce,
        )
        return self._with_scan(df, name, scan).withColumn(name, F.col(name)["value"])

    def _with_scan(self, df: DataFrame, name: str, scan: _Scan) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.times, *self.ties)
        return df.withColumn(name, scan.within(window))


TimelineTransform = Callable[[DataFrame, Timeline], DataFrame]


def transform_timelines(
    df: DataFrame,
    timeline: Timeline,
    transform: TimelineTransform,
    sample_from: DataFrame | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``transform(reduce(df), timeline)``, splitting hot keys across tasks.

    ``transform`` must process each key independently and use the timeline it receives for all
    order-dependent operations. If ``df`` is expensive to compute, pass its source table as
    ``sample_from``, which only needs the key columns and a similar or larger row count.

    ``reduce`` is an aggregation whose groups never span keys. For regular keys it shares a shuffle
    with the windows. For hot keys it runs before slicing, so duplicates are collapsed first.
    """
    conf = df.sparkSession.conf
    hot_key_threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    key_hash = F.xxhash64(*timeline.keys)
    source_df = df if sample_from is None else sample_from
    num_tasks = estimate_sort_tasks(source_df)
    num_partitions = max(num_tasks, int(conf.get("spark.sql.shuffle.partitions")))
    hot_keys = _detect_hot_keys(source_df, key_hash, hot_key_threshold, num_partitions)
    regular_df = df.filter(~key_hash.isin(hot_keys)) if hot_keys else df
    if num_tasks > 1:
        # Set the partition count explicitly: AQE coalesces by compressed size and never adds any.
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        regular_df = regular_df.repartition(max(num_tasks, num_cores), *timeline.keys)
    elif reduce:
        regular_df = regular_df.repartition(*timeline.keys)
    regular_result = transform(reduce(regular_df) if reduce else regular_df, timeline)
    if not hot_keys:
        return regular_result
    hot_df = df.filter(key_hash.isin(hot_keys))
    hot_df = MaterializedResult(reduce(hot_df) if reduce else hot_df).rows
    sliced = _slice_timeline(
        timeline, hot_df, num_partitions, rows_per_slice=hot_key_threshold / 4
    )
    return regular_result.union(
        transform(hot_df, sliced).select(*regular_result.columns)
    )


@dataclass(frozen=True)
class _Scan:
    """A window function decomposed for parallel evaluation over slices.

    ``within`` evaluates the function inside a slice, and ``total`` aggregates each slice.
    ``across`` derives each slice's carry value from the other slices' aggregates, and ``combine``
    merges it with the within-slice result.
    """

    within: Callable[[WindowSpec], Column]
    total: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True, kw_only=True)
class _SlicedTimeline(Timeline):
    slice_no: Column
    tasks: int

    def _with_scan(self, df: DataFrame, name: str, scan: _Scan) -> DataFrame:
        # Keep the _slice column in the output so consecutive scans share one shuffle.
        # An explicit partition count stops AQE from coalescing slices that compress well.
        keys = [*self.keys, "_slice"]
        if "_slice" not in df.columns:
            df = df.withColumn("_slice", self.slice_no).repartition(self.tasks, *keys)
        totals = df.groupBy(*keys).agg(scan.total.alias("_carried"))
        carry = scan.across(
            F.col("_carried"), Window.partitionBy(*self.keys).orderBy("_slice")
        )
        # Safe to broadcast: one row per slice, bounded by the number of split points plus hot keys.
        carry_df = F.broadcast(
            MaterializedResult(totals.withColumn("_carried", carry)).rows
        )
        partial_df = Timeline(keys, self.times, self.ties)._with_scan(df, name, scan)
        return (
            join_null_safe(partial_df, carry_df, keys, "left")
            .withColumn(name, scan.combine(F.col(name), F.col("_carried")))
            .drop("_carried")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _detect_hot_keys(
    df: DataFrame, key_hash: Column, min_rows: int, num_partitions: int
) -> list[int]:
    """Return the hashes of keys estimated from a sample to have at least ``min_rows`` rows.

    Only the ``2 * num_partitions`` most frequent keys are returned. The rest need no splitting,
    since none can hold more than half the rows of an average partition.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = df.sample(fraction, _SEED).groupBy(key_hash).count()
    hot_keys = key_counts.filter(F.col("count") >= min_rows * fraction).orderBy(
        F.desc("count")
    )
    return [key for key, _ in hot_keys.take(_HOT_KEYS_PER_PARTITION * num_partitions)]


def _slice_timeline(
    timeline: Timeline, df: DataFrame, num_partitions: int, rows_per_slice: float
) -> Timeline:
    """Range-partition the timeline into slices at randomly sampled split points.

    A row's slice number is the count of split points at or before it, found by binary search.
    """
    dtypes = dict(df.dtypes)
    times = (
        F.unix_micros(col) if dtypes[col] == "timestamp" else col
        for col in timeline.times
    )
    sort_key = F.array(F.xxhash64(*timeline.keys), *times)
    max_split_points = _SPLIT_POINTS_PER_PARTITION * num_partitions
    sample_df = (
        df.sample(1 / max(rows_per_slice, df.count() / max_split_points, 1), _SEED)
        .select(sort_key.alias("position"))
        .orderBy(F.xxhash64("position"))
        .limit(max_split_points)
    )
    (split_points,) = sample_df.agg(F.sort_array(F.collect_set("position"))).first()
    split_points_col = F.from_json(
        F.lit(json.dumps(split_points)), "array<array<bigint>>"
    )
    strides = [2**power for power in range(len(split_points).bit_length(), -1, -1)]

    def binary_search_step(index: Column, stride: Column) -> Column:
        probe = index + stride
        return F.when(F.get(split_points_col, probe - 1) <= sort_key, probe).otherwise(
            index
        )

    return _SlicedTimeline(
        **vars(timeline),
        slice_no=F.aggregate(F.lit(strides), F.lit(0), binary_search_step),
        tasks=min(len(split_points) + 1, num_partitions),
    )
