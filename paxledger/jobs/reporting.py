"""Jobs that publish the destination report, its CSV export and related tables from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics import destinations
from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.functions.times import DateRange, calendar_labels
from paxledger.functions.zones import local_time
from paxledger.schemas import ARRIVAL_MONTH, BOOKINGS
from paxledger.sources import files, warehouse


def run_report(
    spark: SparkSession,
    bookings_table: str,
    airports_table: str,
    start: str,
    end: str,
    market: Market = HOME_MARKET,
    latest_status: bool = False,
) -> DataFrame:
    """Build the destination report from two catalog tables. Dates are in YYYYMMDD format."""
    date_range = DateRange.parse(start, end)
    bookings = warehouse.read_rows(spark, bookings_table)
    airports = warehouse.read_rows(spark, airports_table)
    return destinations.destination_report(
        bookings, airports, date_range, market, latest_status
    )


def write_report(report: DataFrame, path: str, limit: int | None = None) -> None:
    """Write the report, or its first ``limit`` rows, to a single sorted CSV file with a header."""
    output = report if limit is None else report.filter(F.col("row_no") <= limit)
    files.write_csv_file(output, path, order="row_no")


def export_report(
    spark: SparkSession,
    bookings_table: str,
    airports_table: str,
    start: str,
    end: str,
    path: str,
    limit: int | None = None,
) -> None:
    """Run the report with default options and write it to a CSV file."""
    write_report(
        run_report(spark, bookings_table, airports_table, start, end), path, limit
    )


def serve_requests(
    bookings: DataFrame,
    airports: DataFrame,
    requests: DataFrame,
    error_table: str,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Build reports for valid requests, and write invalid ones to ``error_table`` with the reason."""
    validated = destinations.validate_requests(requests)
    invalid = validated.filter(F.col("error").isNotNull()).select(
        *requests.columns, "error"
    )
    warehouse.create_or_replace(error_table, invalid)
    report_input = destinations.reported_rows(bookings, airports, market=market)
    return destinations.build_request_reports(report_input, validated)


def publish_enriched_bookings(
    bookings: DataFrame, airports: DataFrame, table: str
) -> None:
    """Write all bookings enriched with countries, local times, season and weekday.

    The table uses the same layout as the bookings table, so date range queries skip unrelated files.
    """
    unique_airports = deduplicate_by_code(airports)
    # Range-partition before the joins to shuffle ten columns rather than sixteen. The sort must
    # come after the joins.
    df = warehouse.apply_table_layout(bookings, BOOKINGS)
    for role in ("origin", "destination"):
        df = join_airport(df, unique_airports, role, "country", "zone", how="left")
    enriched = df.select(
        *BOOKINGS.names,
        "origin_country",
        "destination_country",
        local_time("departure_date", "origin_zone").alias("local_departure"),
        local_time("arrival_date", "destination_zone").alias("local_arrival"),
        ARRIVAL_MONTH,
    ).withColumns(calendar_labels(F.col("local_arrival").cast("date")))
    ordered = enriched.sortWithinPartitions(ARRIVAL_MONTH, *BOOKINGS.cluster_by)
    warehouse.create_or_replace(table, ordered, partition_by=ARRIVAL_MONTH)
