"""Streaming metrics for monitoring the booking feed.

Aggregation state has one row per day and outcome, or per window and airline. That is small enough
to retain indefinitely, so late data is always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.cleaning.bookings import check_booking_lines
from paxledger.functions.codes import CANCELLED, CONFIRMED
from paxledger.functions.columns import share_of_group
from paxledger.functions.times import utc_date
from paxledger.schemas import BOOKINGS
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.scratch import cached
from paxledger.sources.versioned import PeriodPartitioning, SnapshotTable
from paxledger.streaming.live import LiveResult, checkpoint_path

_OUTCOMES_SCHEMA = """
    received_day date, outcome string, line_count bigint, share double, first_line_id bigint
"""
_ACTIVITY_SCHEMA = """
    window_start timestamp, operating_airline string,
    booking_rows bigint, confirmed_rows bigint, cancelled_rows bigint
"""


def live_line_outcomes(
    spark: SparkSession, inbox: FileStreamSource, folder: str
) -> LiveResult:
    """Count lines by day received and validation outcome (accepted, or the rejection reason)."""
    outcomes = SnapshotTable(spark, f"{folder}/outcomes", _OUTCOMES_SCHEMA)

    def publish(counts: DataFrame, batch_id: int) -> None:
        shares = counts.withColumn(
            "share", share_of_group("line_count", "received_day")
        )
        outcomes.publish(outcomes.next_version(), shares)

    counts = (
        check_booking_lines(inbox.booking_lines(spark))
        .groupBy(
            utc_date("received_at").alias("received_day"),
            F.coalesce("error", F.lit("accepted")).alias("outcome"),
        )
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    query = inbox.start_summary(counts, publish, checkpoint_path(folder), "complete")
    return LiveResult(query, outcomes.read)


def live_activity(
    spark: SparkSession,
    inbox: FileStreamSource,
    folder: str,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> LiveResult:
    """Count rows, confirmations and cancellations per airline over sliding event-time windows."""
    merge_keys = ["window_start", "operating_airline"]
    partitioning = PeriodPartitioning("window_start", "year")
    activity = SnapshotTable(
        spark, f"{folder}/activity", _ACTIVITY_SCHEMA, partitioning
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates:
            existing = activity.read(periods=partitioning.touched_by(updates))
            merged = existing.join(updates, merge_keys, "left_anti").unionByName(
                updates
            )
            activity.publish(activity.next_version(), merged)

    status = F.col("booking_status")
    counts = (
        inbox.rows(spark, BOOKINGS.schema)
        .withColumn("booking_status", F.upper(status))
        .groupBy(F.window("event_time", length, slide), "operating_airline")
        .agg(
            F.count("*").alias("booking_rows"),
            F.count_if(status == CONFIRMED).alias("confirmed_rows"),
            F.count_if(status == CANCELLED).alias("cancelled_rows"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    query = inbox.start_summary(counts, upsert, checkpoint_path(folder), "update")
    return LiveResult(query, activity.read)
