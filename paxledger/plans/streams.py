"""Streaming jobs that replay a full table in micro-batches and return the final result."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics.destinations import reported_rows
from paxledger.functions.times import utc_date
from paxledger.jobs import loads
from paxledger.jobs.backfill import backfill
from paxledger.plans.dates import BACKFILL_DAYS
from paxledger.schemas import BOOKINGS
from paxledger.sources import replay, warehouse
from paxledger.sources.dataset import read_table
from paxledger.sources.scratch import MaterializedResult, create_scratch_folder
from paxledger.streaming import events, monitors, reports
from paxledger.streaming.ingest import ingest_bookings, read_with_lineage
from paxledger.streaming.live import LiveResult


def stream_booking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return valid and rejected rows with their source line IDs."""
    table = f"{warehouse.create_scratch_database(spark)}.bookings"
    warehouse.create_table(spark, table, BOOKINGS)
    _ingest_feed(spark, data_dir, table)
    valid_df = read_with_lineage(spark, table).select("line_id", *BOOKINGS.names)
    rejected_df = read_with_lineage(spark, warehouse.error_table_name(table)).select(
        "line_id", "error"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per arrival day after the batch load, stream and backfill, and in the report."""
    database = warehouse.create_scratch_database(spark)
    table = f"{database}.bookings"
    arrival_day = utc_date("arrival_date").alias("arrival_day")
    counts: dict[str, DataFrame] = {}

    def record_counts(stage: str, df: DataFrame) -> None:
        counts[stage] = MaterializedResult(
            df.groupBy(arrival_day).agg(F.count("*").alias(stage))
        ).rows

    loads.set_up_warehouse(spark, table, f"{database}.airports")
    loads.load_typed_rows(read_table(spark, data_dir, "bookings"), BOOKINGS, table)
    record_counts("rows_after_load", spark.table(table))
    _ingest_feed(spark, data_dir, table)
    record_counts("rows_after_stream", spark.table(table))
    backfill(
        spark,
        table,
        replay.export_as_text_files(spark, data_dir, "booking_lines"),
        BACKFILL_DAYS,
    )
    record_counts("rows_after_backfill", spark.table(table))
    airports_df = read_table(spark, data_dir, "airports")
    record_counts("report_passengers", reported_rows(spark.table(table), airports_df))
    combined_df = functools.reduce(
        lambda acc, df: acc.unionByName(df, True), counts.values()
    )
    sum_exprs = (F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in counts)
    return combined_df.groupBy("arrival_day").agg(*sum_exprs)


def stream_destination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the destination report incrementally from the raw feed."""
    airports_df = read_table(spark, data_dir, "airports")
    return _replay_stream(
        spark, data_dir, "booking_lines", reports.live_destination_report, airports_df
    )


def stream_top_country_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming leaderboard of the top two countries per arrival day."""
    airports_df = read_table(spark, data_dir, "airports")
    return _replay_stream(
        spark, data_dir, "bookings", reports.live_daily_board, airports_df
    )


def stream_latest_status_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily passenger counts per country, retracting cancelled legs."""
    airports_df = read_table(spark, data_dir, "airports")
    return _replay_stream(
        spark, data_dir, "bookings", reports.live_daily_arrivals, airports_df
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of accepted and rejected lines per day and rejection reason."""
    return _replay_stream(spark, data_dir, "booking_lines", monitors.live_line_outcomes)


def stream_booking_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmations and cancellations per airline over sliding 24-hour windows."""
    return _replay_stream(spark, data_dir, "bookings", monitors.live_activity)


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for legs cancelled within 24 hours of confirmation."""
    return _replay_stream(spark, data_dir, "bookings", events.live_quick_cancellations)


def stream_record_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize edits to each booking record, including the last event of each session."""
    return _replay_stream(spark, data_dir, "booking_events", events.live_edit_sessions)


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booking events and return their passenger and product array sizes."""
    return _replay_stream(
        spark, data_dir, "booking_events", events.live_distinct_events
    ).selectExpr(
        "event_id",
        "record_id",
        "envelope_number",
        "event_time",
        "coalesce(array_size(passengers), 0) AS passenger_entries",
        "coalesce(array_size(products), 0) AS product_entries",
    )


def _ingest_feed(spark: SparkSession, data_dir: str, table: str) -> None:
    source = replay.create_stream_source(spark, data_dir, "booking_lines")
    ingest_bookings(
        spark, source, table, create_scratch_folder(spark, "ingest")
    ).awaitTermination()


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., LiveResult],
    *lookup_dfs: DataFrame,
) -> DataFrame:
    source = replay.create_stream_source(spark, data_dir, table)
    return job(
        spark, source, create_scratch_folder(spark, "stream"), *lookup_dfs
    ).when_finished()
