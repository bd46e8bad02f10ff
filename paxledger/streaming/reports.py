"""Streaming versions of the destination reports.

Bookings precede their flights by months and can arrive at any time, so no watermark could finalize
a day. None is needed: state grows with the number of dates and countries, not with input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics import destinations
from paxledger.analytics.destinations import REPORT_KEYS, HOME_MARKET, Market
from paxledger.cleaning.bookings import booking_rows, check_booking_lines
from paxledger.cleaning.rejects import rejected_lines
from paxledger.jobs.daily_arrivals import DailyArrivals
from paxledger.schemas import BOOKINGS, REPORT_SCHEMA
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.scratch import cached
from paxledger.sources.versioned import AppendOnlyTable, SnapshotTable
from paxledger.streaming.live import LiveResult, checkpoint_path

_REJECTS_SCHEMA = "line_id bigint, file_name string, raw_line string, error string"
_BOARD_SCHEMA = """
    local_arrival_date date, top_country string, top_passengers bigint,
    runner_up string, runner_up_passengers bigint
"""


def open_report_rejects(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Open the table of lines rejected by ``live_destination_report``."""
    return AppendOnlyTable(spark, f"{folder}/rejects", _REJECTS_SCHEMA)


def live_destination_report(
    spark: SparkSession,
    inbox: FileStreamSource,
    folder: str,
    airports: DataFrame,
    market: Market = HOME_MARKET,
) -> LiveResult:
    """Incrementally compute the season and weekday report from the raw feed.

    Each micro-batch is parsed once for both the report and the rejects, and its counts are added
    to the snapshot published by the previous batch.
    """
    rejects = open_report_rejects(spark, folder)
    report = SnapshotTable(spark, f"{folder}/report", REPORT_SCHEMA)
    total_passengers = F.sum("passengers_per_country").alias("passengers_per_country")

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated:
            rejects.append(batch_id, rejected_lines(validated, "line_id", "file_name"))
            report_rows = destinations.reported_rows(
                booking_rows(validated), airports, market=market
            )
            counts = destinations.report_counts(report_rows).unionByName(
                report.read(before=batch_id)
            )
            report.publish(batch_id, counts.groupBy(*REPORT_KEYS).agg(total_passengers))

    lines = check_booking_lines(inbox.booking_lines(spark).drop("received_at"))
    return LiveResult(inbox.start(lines, publish, checkpoint_path(folder)), report.read)


def live_daily_board(
    spark: SparkSession,
    inbox: FileStreamSource,
    folder: str,
    airports: DataFrame,
    market: Market = HOME_MARKET,
) -> LiveResult:
    """Maintain the top two countries per arrival day from a stream of booking rows."""
    leaderboard = SnapshotTable(spark, f"{folder}/board", _BOARD_SCHEMA)

    def publish(counts: DataFrame, batch_id: int) -> None:
        leaderboard.publish(
            leaderboard.next_version(), destinations.daily_leaderboard(counts)
        )

    bookings = inbox.rows(spark, BOOKINGS.schema)
    report_rows = destinations.reported_rows(bookings, airports, market=market)
    counts = destinations.daily_counts(report_rows)
    query = inbox.start_summary(counts, publish, checkpoint_path(folder), "complete")
    return LiveResult(query, leaderboard.read)


def live_daily_arrivals(
    spark: SparkSession,
    inbox: FileStreamSource,
    folder: str,
    airports: DataFrame,
    market: Market = HOME_MARKET,
    grain: str = "year",
) -> LiveResult:
    """Maintain daily arrival counts, counting each leg once and retracting it on cancellation."""
    arrivals = DailyArrivals(spark, folder, airports, market, grain)
    bookings = inbox.rows(spark, BOOKINGS.schema).drop("age", "passenger_type")
    airline_bookings = bookings.filter(F.col("operating_airline") == market.airline)
    query = inbox.start(
        airline_bookings,
        lambda batch_df, _: arrivals.apply(batch_df),
        checkpoint_path(folder),
    )
    return LiveResult(query, arrivals.read)
