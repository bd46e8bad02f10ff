"""The end-to-end daily pipeline: load raw files into the warehouse and export the CSV report."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paxledger.functions.times import DateRange
from paxledger.jobs import loads, reporting
from paxledger.sources import filesystem

REPORT_FILE = "destination_report.csv"


def run_daily(
    spark: SparkSession,
    bookings_path: str,
    airports_path: str,
    start: str,
    end: str,
    output_folder: str,
    bookings_table: str = "bookings",
    airports_table: str = "airports",
    run_id: str | None = None,
    parsed: Mapping[str, DataFrame] | None = None,
) -> str:
    """Load both feeds, publish the report and return the path of its CSV file.

    Every step overwrites its outputs, so an interrupted run is safe to retry. With a ``run_id``,
    such as the scheduler's date, a retry skips the loads already completed under that id.

    ``parsed`` maps feed names to outcomes that the caller has already materialized for these
    inputs. Parsing dominates the cost of a load, and sharing outcomes across retries does it once.
    """
    # Fail fast on invalid dates, rather than after hours of loading.
    DateRange.parse(start, end)
    loads.set_up_warehouse(spark, bookings_table, airports_table)
    for feed, path, table in (
        (loads.airport_feed(), airports_path, airports_table),
        (loads.booking_feed(), bookings_path, bookings_table),
    ):
        marker_path = f"{output_folder}/_progress/{run_id}/{feed.name}"
        if run_id and filesystem.exists(spark, marker_path):
            continue
        loads.load_table(spark, feed, path, table, (parsed or {}).get(feed.name))
        if run_id:
            filesystem.make_marker(spark, marker_path)
    report_path = posixpath.join(output_folder, REPORT_FILE)
    reporting.export_report(
        spark, bookings_table, airports_table, start, end, report_path
    )
    return report_path
