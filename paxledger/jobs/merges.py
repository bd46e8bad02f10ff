"""Tables maintained by upserting incoming batches.

Every merge is atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxledger.analytics.legs import LEG_KEYS, latest_row_sort_key
from paxledger.cleaning.airports import airport_rows, check_airport_lines
from paxledger.cleaning.rejects import rejected_lines
from paxledger.schemas import AIRPORT_LINES_SCHEMA, AIRPORTS, BOOKING_UPDATES_SCHEMA
from paxledger.sources.scratch import cached
from paxledger.sources.sizing import min_shuffle_partitions, estimate_sort_tasks
from paxledger.sources.versioned import (
    AppendOnlyTable,
    PeriodPartitioning,
    SnapshotTable,
)


class LatestLegs:
    """A table of the latest row for each passenger leg, regardless of merge order.

    Merges are append-only and never shuffle the stored history. Ties on event time and status are
    broken by the columns in ``ties``, which must list all remaining non-key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = BOOKING_UPDATES_SCHEMA,
        ties: Sequence[str] = ("arrival_date", "age", "passenger_type", "batch_no"),
        grain: str | None = None,
    ) -> None:
        """Set ``grain`` to partition by departure, speeding up ``merge_with_changes`` on long histories."""
        table_schema = StructType.fromDDL(schema)
        self._names = table_schema.fieldNames()
        self._state = StructType(
            [table_schema[name] for name in ("event_time", "booking_status", *ties)]
        )
        self._rank = latest_row_sort_key(*ties)
        self._periods = PeriodPartitioning("departure_date", grain) if grain else None
        table_schema.add("replaced", self._state)
        self.changes = AppendOnlyTable(
            spark, folder, table_schema, self._periods, LEG_KEYS, self._latest
        )

    def read(self) -> DataFrame:
        """Return the current row for each leg."""
        return self.changes.read_reduced().select(*self._names)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch that matches the table's schema, without reading existing data.

        Appends the batch's latest row per leg. Conflicts are resolved on read and during compaction.
        """
        self._append(self.changes.next_version(), self._latest(batch), batch)

    def merge_with_changes(self, batch: DataFrame) -> int:
        """Like ``merge``, but append only inserts and updates, with the prior state in ``replaced``.

        Returns the version of ``changes`` that contains them.
        """
        version = self.changes.next_version()
        candidates = batch.select(*self._names, F.lit(False).alias("is_stored"))
        if version:
            affected_periods = self._periods and self._periods.touched_by(batch)
            existing = self.changes.matching(batch, version, affected_periods)
            candidates = candidates.union(existing.select(*self._names, F.lit(True)))
        old, new = F.col("old"), F.col("new")
        replaced = F.when(
            old.isNotNull(), F.struct(*(f"old.{name}" for name in self._state.names))
        )
        upserts = (
            candidates.groupBy(*LEG_KEYS)
            .agg(
                F.min(self._rank).alias("new"),
                F.min(F.when(F.col("is_stored"), self._rank)).alias("old"),
            )
            .filter(~new.eqNullSafe(old))
            .select(*LEG_KEYS, "new.*", replaced.alias("replaced"))
        )
        self._append(version, upserts, batch)
        return version

    def _append(self, version: int, upserts: DataFrame, batch: DataFrame) -> None:
        """Append the upserts, counting the batch first to scale shuffle partitions to its size."""
        with min_shuffle_partitions(upserts.sparkSession, estimate_sort_tasks(batch)):
            self.changes.append(version, upserts)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy(*LEG_KEYS).agg(F.min(self._rank).alias("new"))
        return latest.select(
            *LEG_KEYS, "new.*", F.lit(None).cast(self._state).alias("replaced")
        )


class AirportDimension:
    """A dimension table with one row per airport id. Merges upsert airports and never delete them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{AIRPORTS.schema}, change_type string, changed_columns string"
        self._table = SnapshotTable(spark, f"{folder}/airports", schema)
        rejects_schema = f"{AIRPORT_LINES_SCHEMA}, error string"
        self._rejects = SnapshotTable(spark, f"{folder}/rejects", rejects_schema)

    def read(self) -> DataFrame:
        return self._table.read().select(*AIRPORTS.names)

    def last_changes(self) -> DataFrame:
        """Return all airports with change metadata from the last merge.

        ``change_type`` is inserted, updated, unchanged, or retained if absent from the batch.
        """
        return self._table.read()

    def last_rejects(self) -> DataFrame:
        """Return the rejected lines from the last raw batch."""
        return self._rejects.read()

    def merge_lines(self, lines: DataFrame) -> None:
        """Merge a batch of raw lines, keeping the last valid line by ``line_id`` for each airport id."""
        with cached(check_airport_lines(lines)) as validated:
            self._rejects.publish(
                self._rejects.next_version(), rejected_lines(validated, "line_id")
            )
            last_row = F.max_by(F.struct(*AIRPORTS.names), "line_id").alias("last")
            by_id = airport_rows(validated, "line_id").groupBy("airport_id")
            self.merge(by_id.agg(last_row).select("last.*"))

    def merge(self, airports: DataFrame) -> None:
        """Upsert typed airport rows. Rows with the same id are assumed to be duplicates."""

        def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.select("airport_id", F.struct(*AIRPORTS.names).alias(alias))

        def get_name_if_changed(column: str) -> Column:
            return F.when(~old[column].eqNullSafe(new[column]), column)

        old, new = F.col("old"), F.col("new")
        change_type = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "retained")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        changed_columns = F.when(
            old != new, F.concat_ws(",", *map(get_name_if_changed, AIRPORTS.names))
        )
        merged = (
            to_keyed_struct(self.read(), "old")
            .join(
                to_keyed_struct(airports, "new").dropDuplicates(["airport_id"]),
                "airport_id",
                "full",
            )
            .select(
                F.coalesce(new, old).alias("airport"),
                change_type.alias("change_type"),
                changed_columns.alias("changed_columns"),
            )
        )
        self._table.publish(self._table.next_version(), merged.select("airport.*", "*"))
