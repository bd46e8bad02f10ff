"""The destination report, its variants and related demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import demand, destinations
from paxledger.functions.times import DateRange
from paxledger.jobs import reporting
from paxledger.plans.dates import MONTHLY_REPORT_PERIOD, REPORT_PERIOD, TREND_DAYS
from paxledger.schemas import REPORT_SCHEMA
from paxledger.sources.dataset import (
    read_bookings_and_airports,
    read_table,
    register_temp_view,
)
from paxledger.sources.files import read_csv_file
from paxledger.sources.scratch import create_scratch_folder
from paxledger.sources.warehouse import create_scratch_database

CSV_ROW_LIMIT = 1000


def top_destinations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed KL passengers from the Netherlands by season, local weekday and country."""
    return reporting.run_report(
        spark, *_register_table_views(spark, data_dir), *REPORT_PERIOD
    )


def latest_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the destination report from deduplicated legs whose latest status is confirmed."""
    view_names = _register_table_views(spark, data_dir)
    return reporting.run_report(spark, *view_names, *REPORT_PERIOD, latest_status=True)


def settled_destination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-status report after resolving rescheduled legs and undated cancellations."""
    date_range = DateRange.parse(*REPORT_PERIOD)
    return destinations.resolved_legs_report(
        *read_bookings_and_airports(spark, data_dir), date_range
    )


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one month's destination report to a sorted CSV file and read it back."""
    path = f"{create_scratch_folder(spark, 'report')}/report.csv"
    view_names = _register_table_views(spark, data_dir)
    reporting.export_report(
        spark, *view_names, *MONTHLY_REPORT_PERIOD, path, CSV_ROW_LIMIT
    )
    return read_csv_file(spark, path, REPORT_SCHEMA)


def report_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the destination report for each requested date range, quarantining invalid requests."""
    return reporting.serve_requests(
        *read_bookings_and_airports(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
        error_table=f"{create_scratch_database(spark)}.report_requests_error",
    )


def daily_country_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the destination report's passengers by local arrival date and country."""
    return destinations.daily_report(_get_reported_rows(spark, data_dir))


def top_country_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular destination country for each local arrival date."""
    return destinations.daily_top_countries(_get_reported_rows(spark, data_dir))


def leading_countries_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten countries, with passenger counts pivoted by weekday."""
    return destinations.seasonal_top_countries(_get_reported_rows(spark, data_dir))


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals of the destination report, including distinct traveller counts."""
    return destinations.subtotals(_get_reported_rows(spark, data_dir))


def country_passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adult and child counts and age statistics per destination country."""
    return destinations.passenger_mix(_get_reported_rows(spark, data_dir))


def country_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily passengers per country, with rolling totals and year-over-year growth."""
    return demand.demand_trend(
        destinations.daily_counts(_get_reported_rows(spark, data_dir)), TREND_DAYS
    )


def bookings_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers booked on future flights to each country as of the start of each month."""
    tables = read_bookings_and_airports(spark, data_dir)
    return demand.monthly_booking_snapshots(*tables, TREND_DAYS.start, TREND_DAYS.end)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's passengers confirmed at fixed booking lead times."""
    return demand.lead_time_curve(*read_bookings_and_airports(spark, data_dir))


def departure_day_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's market share per country pair, by departure season and weekday."""
    return demand.market_shares(*read_bookings_and_airports(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passengers, flights, passenger-kilometres and airline share for each route."""
    return demand.route_volumes(*read_bookings_and_airports(spark, data_dir))


def _register_table_views(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return register_temp_view(spark, data_dir, "bookings"), register_temp_view(
        spark, data_dir, "airports"
    )


def _get_reported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return destinations.reported_rows(*read_bookings_and_airports(spark, data_dir))
