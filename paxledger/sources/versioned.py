"""Versioned Parquet tables with atomic commits.

Each write goes to a new, numbered folder and is committed by a marker file. Interrupted writes
are therefore invisible, and rewriting a committed version is a no-op. This makes merges and
micro-batches atomic and idempotent without a transactional table format. Concurrent writers are
not supported.

A table instance deletes the superseded folders it wrote after a grace period, so that active
readers can finish. Folders from earlier runs are retained; ``superseded`` lists them.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxledger.functions.times import utc_date
from paxledger.sources import catalog, filesystem
from paxledger.sources.files import (
    partition_folder,
    parse_partition_values,
    enable_timestamp_statistics,
    write_parquet,
)
from paxledger.sources.sizing import (
    min_shuffle_partitions,
    ensure_min_partitions,
    estimate_sort_tasks,
)

BUCKET_BYTES_SETTING = "spark.paxledger.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024

_COMPLETE_MARKER = "_COMPLETE"
_BUCKETS_MARKER = "_BUCKETS-"
_PERIOD = "period"
_KEY_HASH = "key_hash"
_BUCKET = "_bucket"

# A period is identified by its start date. Rows with a null timestamp belong to the None period.
Period = dt.date | None
PeriodFilter = Collection[Period] | None


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitions a table by the UTC day, week, month or year of a timestamp column.

    Updates read whole partitions, so larger tables should use a finer ``grain``.
    """

    column: str
    grain: str = "month"

    def of(self, timestamp: Column | None = None) -> Column:
        day = utc_date(self.column if timestamp is None else timestamp)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def touched_by(self, df: DataFrame, *timestamps: Column) -> set[Period]:
        """Collect the distinct periods of ``timestamps`` in ``df``, defaulting to ``column``.

        The result size is bounded by the number of calendar periods, not by the row count.
        """
        period_cols = [self.of(timestamp) for timestamp in timestamps] or [self.of()]
        return {
            row[0]
            for row in df.select(F.explode(F.array(*period_cols))).distinct().collect()
        }


@dataclass(frozen=True)
class _Segment:
    """A committed folder containing versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str
    paths: dict[Period, str]
    size: int
    buckets: int | None

    def paths_of(self, periods: PeriodFilter) -> dict[Period, str]:
        return {
            key: path
            for key, path in self.paths.items()
            if periods is None or key in periods
        }


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        periods: PeriodPartitioning | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._periods = periods
        # Committed folders are immutable, so their listings can be cached.
        self._inspected: dict[str, _Segment | None] = {}
        self._written: dict[str, filesystem.ManagedFolder] = {}

    def next_version(self) -> int:
        return next((segment.last + 1 for segment in self._newest_first()), 0)

    def periods(self) -> set[Period]:
        """Return all periods that have been written."""
        return {period for segment in self._newest_first() for period in segment.paths}

    def _newest_first(self, before: float | None = None) -> Iterator[_Segment]:
        """Yield the fewest committed segments that cover the versions, without opening others."""
        before = math.inf if before is None else before
        names = filesystem.list_names(self._spark, self._folder)
        # Names are sorted, so a compacted folder precedes an uncompacted one with the same range.
        version_ranges = [(*map(int, name.split("-")[1:3]), name) for name in names]
        for first, last, name in sorted(
            version_ranges, key=lambda item: (-item[1], item[0])
        ):
            if last < before:
                segment = self._inspected.get(name) or self._inspect(first, last, name)
                if segment:
                    self._inspected[name], before = segment, first
                    yield segment

    def _inspect(self, first: int, last: int, name: str) -> _Segment | None:
        folder = f"{self._folder}/{name}"
        entries = filesystem.list_names(self._spark, folder)
        if _COMPLETE_MARKER not in entries:
            return None
        paths: dict[Period, str] = {} if self._periods else {None: folder}
        for period in parse_partition_values(entries, _PERIOD):
            paths[period] = f"{folder}/{partition_folder(_PERIOD, period)}"
        bucket_counts = (
            int(entry.split("-")[1])
            for entry in entries
            if entry.startswith(_BUCKETS_MARKER)
        )
        size_bytes = filesystem.get_folder_size(self._spark, folder)
        return _Segment(
            first, last, folder, paths, size_bytes, next(bucket_counts, None)
        )

    def _new_folder(self, first: int, last: int, prefix: str = "version") -> str:
        folder = filesystem.ManagedFolder(
            self._spark, self._folder, f"{prefix}-{first}-{last}"
        )
        self._written[folder.path] = folder
        return folder.path

    def _write(
        self, folder: str, df: DataFrame, covered: Collection[Period] = ()
    ) -> None:
        if self._periods:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.withColumn(_PERIOD, self._periods.of()).hint("rebalance", _PERIOD)
        write_parquet(df, folder, _PERIOD if self._periods else None)
        for period in covered:
            filesystem.make_folder(
                self._spark, f"{folder}/{partition_folder(_PERIOD, period)}"
            )
        filesystem.make_marker(self._spark, f"{folder}/{_COMPLETE_MARKER}")

    def _remove_own(self, folders: Iterable[str]) -> None:
        for folder in filter(None, (self._written.pop(path, None) for path in folders)):
            self._inspected.pop(folder.name, None)
            folder.remove()

    def _scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        if paths:
            return self._spark.read.schema(schema).parquet(*paths)
        null_struct = F.lit(None).cast(schema).alias("row")
        return self._spark.range(0).select(null_struct).select("row.*").limit(0)


class SnapshotTable(_VersionedTable):
    """A table in which each version overwrites all rows or selected period partitions."""

    _GRACE_VERSIONS = 3

    def versions(self) -> list[int]:
        """Return the committed version numbers that are still retained, oldest first."""
        return sorted(segment.last for segment in self._newest_first())

    def publish(
        self, version: int, df: DataFrame, covered: Collection[Period] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``covered``."""
        if version >= self.next_version():
            self._write(
                self._new_folder(version, version),
                df.select(*self._schema.names),
                covered,
            )
        self._remove_own(self.superseded(before=version + 1 - self._GRACE_VERSIONS))

    def read(
        self, before: int | None = None, periods: PeriodFilter = None
    ) -> DataFrame:
        latest_paths: dict[Period, str] = {}
        for segment in self._newest_first(before):
            latest_paths = segment.paths_of(periods) | latest_paths
            if not self._periods:
                break
        return self._scan(latest_paths.values(), self._schema)

    def superseded(self, before: int | None = None) -> list[str]:
        """List the folders of versions that later versions have fully replaced."""
        segments = list(self._newest_first(before))
        active_folders = {
            period: segment.folder
            for segment in reversed(segments)
            for period in segment.paths
        }.values()
        return [
            segment.folder
            for segment in reversed(segments[1:])
            if segment.folder not in active_folders
        ]


class AppendOnlyTable(_VersionedTable):
    """An append-only table stored as a few large segments and a short uncompacted tail.

    When the tail has too many segments or bytes, it is compacted together with the newest segments
    that are not much larger than it. This keeps write and read amplification logarithmic.

    If ``keys`` is set, segments larger than ``spark.paxledger.bucketBytes`` are bucketed by key,
    so ``matching`` can join them to a batch without shuffling them. ``reduce`` aggregates the rows
    of each key and must give the same result on partially reduced input. The rows within each
    version must already be reduced.
    """

    _LONGEST_TAIL = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        periods: PeriodPartitioning | None = None,
        keys: Sequence[str] = (),
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, folder, schema, periods)
        self._keys = keys
        self._reduce = reduce
        self._stored_schema = StructType([*self._schema]).add(_KEY_HASH, "long")

    def append(self, version: int, df: DataFrame) -> None:
        if version >= self.next_version():
            self.compact(before=version)
            self._write(self._new_folder(version, version), self._hashed(df))

    def read(
        self, before: int | None = None, periods: PeriodFilter = None
    ) -> DataFrame:
        return self._rows(self._newest_first(before), periods).drop(_KEY_HASH)

    def read_since(self, start_version: int) -> DataFrame:
        """Read rows appended in ``start_version`` or later. The latest is never compacted."""
        segments = [
            segment for segment in self._newest_first() if segment.last >= start_version
        ]
        if segments and segments[-1].first < start_version:
            raise LookupError(
                f"version {start_version} has been compacted with earlier ones"
            )
        return self._rows(segments).drop(_KEY_HASH)

    def periods_around(self, version: int, *timestamps: Column) -> set[Period]:
        """Return a version's periods plus any stored periods containing its rows' ``timestamps``.

        Each timestamp must be within one period of its row. The version's own periods come from
        its folder listing, so only those adjacent to another stored period need to be scanned.
        """
        latest, *older = self._newest_first(version + 1)
        version_periods = set(latest.paths)
        stored_periods = version_periods.union(*(segment.paths for segment in older))
        adjacent_pairs = itertools.pairwise(sorted(stored_periods - {None}))
        boundary_periods = {
            period
            for pair in adjacent_pairs
            if not version_periods.issuperset(pair)
            for period in pair
        }
        return version_periods | (
            stored_periods
            & self._periods.touched_by(
                self._rows([latest], boundary_periods), *timestamps
            )
        )

    def read_reduced(self) -> DataFrame:
        """Read all rows, reduced by key. Keys found only in the oldest segment skip ``reduce``."""
        segments = list(self._newest_first())
        if len(segments) < 2:
            return self.read()
        updates_df = self._rows(segments[:-1])
        base_df = self._in_buckets(segments[-1])
        unmatched_df, matched_df = (
            _join_on_key_hash(base_df, updates_df, how)
            for how in ("left_anti", "left_semi")
        )
        combined_df = matched_df.unionByName(updates_df).drop(_KEY_HASH)
        # Each segment is already reduced, so each update matches roughly one base row.
        reduced_df = self._reduce(
            ensure_min_partitions(
                combined_df, 2 * estimate_sort_tasks(updates_df), self._keys
            )
        )
        return unmatched_df.select(*self._schema.names).union(
            reduced_df.select(*self._schema.names)
        )

    def matching(
        self, batch_df: DataFrame, before: int, periods: PeriodFilter = None
    ) -> DataFrame:
        """Return rows from earlier versions whose keys appear in ``batch_df``.

        Hash collisions can cause rare false positives. The batch's key hashes are sent to the
        buckets, so bucketed segments are not shuffled, regardless of the number of keys or buckets.
        """
        self.compact(before)
        segments = list(self._newest_first(before))
        stored_dfs = [
            self._in_buckets(segment, periods)
            for segment in segments
            if segment.buckets
        ]
        stored_dfs.append(
            self._rows(
                (segment for segment in segments if not segment.buckets), periods
            )
        )
        key_hashes_df = batch_df.select(F.xxhash64(*self._keys).alias(_KEY_HASH))
        matched_dfs = (
            _join_on_key_hash(df, key_hashes_df, "left_semi").select(
                *self._schema.names
            )
            for df in stored_dfs
        )
        return functools.reduce(lambda acc, df: acc.union(df), matched_dfs)

    def compact(self, before: int) -> None:
        """Compact versions below ``before`` into one segment if needed. Safe to interrupt."""
        segments = list(self._newest_first(before))
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        merge_count = sum(
            segment.first == segment.last and not segment.buckets
            for segment in segments
        )
        total_bytes = sum(segment.size for segment in segments[:merge_count])
        if merge_count < self._LONGEST_TAIL and not (
            self._keys and total_bytes > bucket_bytes
        ):
            return
        while (
            merge_count < len(segments)
            and segments[merge_count].size <= 2 * total_bytes
        ):
            merge_count, total_bytes = (
                merge_count + 1,
                total_bytes + segments[merge_count].size,
            )
        self._remove_own(self.superseded())
        segments_to_merge = segments[:merge_count]
        df = self._rows(segments_to_merge).drop(_KEY_HASH)
        num_tasks = estimate_sort_tasks(df)
        df = self._hashed(self._reduce(df) if merge_count > 1 else df)
        folder = self._new_folder(
            segments_to_merge[-1].first, segments_to_merge[0].last, "compacted"
        )
        with min_shuffle_partitions(self._spark, num_tasks):
            if self._keys and total_bytes > bucket_bytes:
                self._write_buckets(
                    folder, df, self._bucket_count(total_bytes, bucket_bytes, num_tasks)
                )
            else:
                self._write(folder, df if self._periods else df.hint("rebalance"))

    def superseded(self) -> list[str]:
        """List the folders that were replaced by compaction or never committed."""
        active_folders = {segment.folder for segment in self._newest_first()}
        return [
            path
            for path in filesystem.list_paths(self._spark, self._folder)
            if path not in active_folders
        ]

    def _hashed(self, df: DataFrame) -> DataFrame:
        df = df.select(*self._schema.names)
        return df.withColumn(_KEY_HASH, F.xxhash64(*self._keys)) if self._keys else df

    def _rows(
        self, segments: Iterable[_Segment], periods: PeriodFilter = None
    ) -> DataFrame:
        paths = [
            path for segment in segments for path in segment.paths_of(periods).values()
        ]
        return self._scan(paths, self._stored_schema)

    def _bucket_count(self, total_bytes: int, bucket_bytes: int, num_tasks: int) -> int:
        """Choose a bucket count that limits both bytes and rows per bucket.

        A join sorts each bucket in a single task, across all periods.
        """
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(max(math.ceil(total_bytes / bucket_bytes), num_tasks), max_buckets)

    def _write_buckets(self, folder: str, df: DataFrame, num_buckets: int) -> None:
        location = filesystem.qualify_path(self._spark, folder)
        partition_cols = {_PERIOD: self._periods.of()} if self._periods else {}
        rebalance_cols = partition_cols | {
            _BUCKET: F.pmod(F.hash(_KEY_HASH), F.lit(num_buckets))
        }
        # Rebalance to write one file per bucket and period, splitting large ones across tasks.
        df = (
            df.withColumns(rebalance_cols)
            .hint("rebalance", *rebalance_cols)
            .drop(_BUCKET)
        )
        writer = df.write.partitionBy(*partition_cols)
        with catalog.passing_name(
            self._spark
        ) as temp_table, enable_timestamp_statistics(df):
            writer.bucketBy(num_buckets, _KEY_HASH).saveAsTable(
                temp_table, "parquet", path=location
            )
        filesystem.make_marker(self._spark, f"{folder}/{_BUCKETS_MARKER}{num_buckets}")
        filesystem.make_marker(self._spark, f"{folder}/{_COMPLETE_MARKER}")

    def _in_buckets(self, segment: _Segment, periods: PeriodFilter = None) -> DataFrame:
        """Read a segment, exposing its bucketing metadata to Spark if it is bucketed."""
        if not (segment.buckets and segment.paths_of(periods)):
            return self._rows([segment], periods)
        schema_ddl = self._stored_schema.toDDL()
        clauses = [f"CLUSTERED BY ({_KEY_HASH}) INTO {segment.buckets} BUCKETS"]
        if self._periods:
            schema_ddl += f", {_PERIOD} date"
            clauses.insert(0, f"PARTITIONED BY ({_PERIOD})")
        location = filesystem.qualify_path(self._spark, segment.folder)
        with catalog.passing_name(self._spark) as temp_table:
            catalog.register_table(
                self._spark, temp_table, schema_ddl, location, *clauses
            )
            df = self._spark.table(temp_table)
        if self._periods and periods is not None:
            in_periods = F.col(_PERIOD).isin(*filter(None, periods))
            df = df.filter(
                in_periods | F.col(_PERIOD).isNull() if None in periods else in_periods
            )
        return df.drop(_PERIOD)


def _join_on_key_hash(stored_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    return stored_df.join(other_df.select(_KEY_HASH), _KEY_HASH, how)
