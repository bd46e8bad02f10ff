"""Backfill a range of arrival dates, leaving the rest of the bookings table unchanged."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paxledger.functions.times import DateRange, utc_month
from paxledger.jobs.loads import booking_feed
from paxledger.schemas import ARRIVAL_MONTH, BOOKINGS
from paxledger.sources import files, table_changes


def backfill(
    spark: SparkSession,
    table: str,
    input_path: str,
    date_range: DateRange,
    strict: bool = False,
) -> None:
    """Replace rows whose UTC arrival date is in ``date_range`` with those from the raw input.

    Only the month partitions in range are rewritten, whether they were batch-loaded or streamed.
    """
    table_version = table_changes.settled(spark, table)
    files.validate_inputs_outside_targets(spark, input_path, table_version.home)
    feed = booking_feed(strict)
    in_range = date_range.holds(F.col("arrival_date"))
    reloaded = (
        feed.rows(feed.check(files.read_lines(spark, input_path)))
        .filter(in_range)
        .withColumn(ARRIVAL_MONTH, utc_month("arrival_date"))
    )
    existing = table_changes.read_content_with_lineage(spark, table_version)
    retained = existing.filter(date_range.touches(F.col(ARRIVAL_MONTH)) & ~in_range)
    months = [
        month
        for month in table_changes.list_month_partitions(spark, table_version)
        if month and date_range.start.replace(day=1) <= month <= date_range.end
    ]
    combined = retained.unionByName(reloaded, allowMissingColumns=True)
    table_changes.overwrite_month_partitions(
        table_version, combined, months, BOOKINGS.cluster_by
    )
