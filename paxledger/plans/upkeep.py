"""Plans that maintain stored tables and build derived tables from them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics.lifecycle import status_periods
from paxledger.functions.times import utc_date
from paxledger.jobs import erasure, loads
from paxledger.jobs.backfill import backfill
from paxledger.jobs.daily_arrivals import DailyArrivals
from paxledger.jobs.merges import AirportDimension, LatestLegs
from paxledger.jobs.reporting import publish_enriched_bookings
from paxledger.plans.dates import BACKFILL_DAYS
from paxledger.schemas import ARRIVAL_MONTH, BOOKINGS
from paxledger.sources import replay, warehouse
from paxledger.sources.dataset import (
    read_bookings_and_airports,
    read_raw_lines,
    read_table,
)
from paxledger.sources.scratch import MaterializedResult, create_scratch_folder


def merge_booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update batches in order and return the latest row for each passenger leg."""
    latest_legs = LatestLegs(spark, create_scratch_folder(spark, "latest-legs"))
    latest_legs.merge(
        read_table(spark, data_dir, "bookings").withColumn("batch_no", F.lit(0))
    )
    for batch_df in _iter_update_batches(spark, data_dir):
        latest_legs.merge(batch_df)
    return latest_legs.read()


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the airport feed and return each airport with its change type and changed columns."""
    dimension = AirportDimension(spark, create_scratch_folder(spark, "airports"))
    dimension.merge(read_table(spark, data_dir, "airports"))
    dimension.merge_lines(read_table(spark, data_dir, "airport_lines"))
    return dimension.last_changes()


def refresh_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily passenger counts per country, before and after applying the update batches."""
    bookings_df, airports_df = read_bookings_and_airports(spark, data_dir)
    arrivals = DailyArrivals(
        spark, create_scratch_folder(spark, "daily-arrivals"), airports_df
    )
    arrivals.apply(bookings_df)
    before_df = MaterializedResult(
        arrivals.read().withColumnRenamed("passengers", "passengers_before")
    ).rows
    for batch_df in _iter_update_batches(spark, data_dir):
        arrivals.apply(batch_df)
    after_df = arrivals.read().withColumnRenamed("passengers", "passengers_after")
    return before_df.join(
        after_df, ["local_arrival_date", "destination_country"], "full"
    ).fillna(0)


def backfill_arrival_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date range from the raw feed and summarise the bookings table by arrival day."""
    table = _create_clustered_bookings(spark, data_dir)
    backfill(
        spark,
        table,
        replay.export_as_text_files(spark, data_dir, "booking_lines"),
        BACKFILL_DAYS,
    )
    return (
        spark.table(table)
        .groupBy(utc_date("arrival_date").alias("arrival_day"))
        .agg(
            F.count("*").alias("booking_rows"),
            F.count_distinct("uci").alias("travellers"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def cluster_bookings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the bookings clustered by arrival and destination, and summarise the result."""
    return (
        spark.table(_create_clustered_bookings(spark, data_dir))
        .groupBy(ARRIVAL_MONTH, "destination_airport")
        .agg(
            F.count("*").alias("booking_rows"),
            F.min("arrival_date").alias("first_arrival"),
            F.max("arrival_date").alias("last_arrival"),
        )
    )


def booking_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status history table (SCD type 2) of the legs, for point-in-time queries."""
    table = f"{warehouse.create_scratch_database(spark)}.status_history"
    warehouse.create_or_replace(
        table, status_periods(read_table(spark, data_dir, "bookings"))
    )
    return spark.table(table)


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the bookings with countries, local times, season and weekday for the dashboard."""
    table = f"{warehouse.create_scratch_database(spark)}.enriched_bookings"
    publish_enriched_bookings(*read_bookings_and_airports(spark, data_dir), table)
    return spark.table(table).drop(ARRIVAL_MONTH)


def erase_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and return the remaining bookings, event passengers and rejects."""
    table = _create_clustered_bookings(spark, data_dir)
    tables = erasure.PassengerTables(
        table, f"{table}_events", warehouse.error_table_name(table)
    )
    erasure.store_events(tables.events, read_table(spark, data_dir, "booking_events"))
    lines_df = read_raw_lines(spark, data_dir, "booking_lines")
    loads.quarantine(loads.booking_feed().check(lines_df), table, "line_id")
    erasure.erase(tables, read_table(spark, data_dir, "erasure_requests"))

    def read_tagged(
        tag: str, source_table: str, source_id_expr: str, *columns: str
    ) -> DataFrame:
        lineage_exprs = (
            f"'{tag}' AS table_name",
            f"CAST({source_id_expr} AS bigint) AS source_id",
        )
        return spark.table(source_table).selectExpr(*lineage_exprs, *columns)

    event_exprs = "event_time", "inline_outer(passengers)"
    return (
        read_tagged("bookings", tables.bookings, "NULL", *BOOKINGS.names)
        .unionByName(
            read_tagged("booking_events", tables.events, "event_id", *event_exprs), True
        )
        .unionByName(read_tagged("bookings_error", tables.rejects, "line_id"), True)
    )


def _create_clustered_bookings(spark: SparkSession, data_dir: str) -> str:
    table = f"{warehouse.create_scratch_database(spark)}.bookings"
    warehouse.write_clustered(table, read_table(spark, data_dir, "bookings"), BOOKINGS)
    return table


def _iter_update_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    updates_df = read_table(spark, data_dir, "booking_updates")
    for (batch_no,) in sorted(updates_df.select("batch_no").distinct().collect()):
        yield updates_df.filter(F.col("batch_no") == batch_no)
