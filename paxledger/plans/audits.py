"""Data quality audits: issues in the feeds and their impact on the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import quality, reconciliation
from paxledger.analytics.drift import schema_inventory
from paxledger.cleaning.airports import (
    airport_issues,
    airport_rows,
    check_airport_lines,
)
from paxledger.cleaning.bookings import booking_issues
from paxledger.functions.times import DateRange
from paxledger.jobs.issues import log_issues
from paxledger.plans.dates import REPORT_PERIOD
from paxledger.sources.dataset import (
    read_bookings_and_airports,
    read_raw_lines,
    read_table,
)
from paxledger.sources.scratch import MaterializedResult
from paxledger.sources.warehouse import create_scratch_database


def booking_field_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of missing or invalid booking fields and how the load handles each."""
    table = f"{create_scratch_database(spark)}.booking_issues"
    log_issues(
        booking_issues(read_raw_lines(spark, data_dir, "booking_lines"), "line_id"),
        table,
    )
    return spark.table(table)


def airport_field_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of missing or invalid airport fields, each logged under its own field name."""
    table = f"{create_scratch_database(spark)}.airport_issues"
    log_issues(
        airport_issues(read_raw_lines(spark, data_dir, "airport_lines"), "line_id"),
        table,
    )
    return spark.table(table)


def booking_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each JSON path and value type in the raw feed, with first and last seen times."""
    return schema_inventory(read_raw_lines(spark, data_dir, "booking_lines"))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily input lines with loaded rows; count rejects, duplicates and late events."""
    return quality.delivery_audit(read_raw_lines(spark, data_dir, "booking_lines"))


def implausible_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with the same origin and destination, or an implausible duration or speed."""
    return quality.find_invalid_flights(*read_bookings_and_airports(spark, data_dir))


def passenger_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger ids with inconsistent ages or passenger types."""
    return quality.profile_conflicts(read_table(spark, data_dir, "bookings"))


def airport_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each booked airport code for rows the report's joins would drop or duplicate."""
    return reconciliation.code_audit(*read_bookings_and_airports(spark, data_dir))


def missing_zone_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a time zone for each booked destination without one and count affected passengers."""
    return reconciliation.zone_suggestions(*read_bookings_and_airports(spark, data_dir))


def report_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the booking rows included in the report, and the excluded rows by reason."""
    dates = DateRange.parse(*REPORT_PERIOD)
    return reconciliation.exclusion_funnel(
        *read_bookings_and_airports(spark, data_dir), dates
    )


def report_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's overcount from non-unique codes, duplicate rows and stale statuses."""
    return reconciliation.overcount(*read_bookings_and_airports(spark, data_dir))


def airport_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the report would change if the incoming airport feed replaced the stored table."""
    incoming = airport_rows(
        check_airport_lines(read_table(spark, data_dir, "airport_lines"))
    )
    bookings, airports = read_bookings_and_airports(spark, data_dir)
    return reconciliation.refresh_impact(
        bookings, airports, MaterializedResult(incoming).rows
    )
