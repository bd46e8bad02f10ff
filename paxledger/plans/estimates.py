"""Approximate queries with known error, based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import estimates
from paxledger.sources import warehouse
from paxledger.sources.dataset import read_bookings_and_airports, read_table


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct travellers per country by month, year and overall from stored sketches."""
    table = f"{warehouse.create_scratch_database(spark)}.traveller_sketches"
    sketches = estimates.monthly_traveller_sketches(
        *read_bookings_and_airports(spark, data_dir)
    )
    warehouse.create_or_replace(table, sketches)
    return estimates.travellers_per_period(spark.table(table))


def approx_country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traveller overlap for each pair of destination countries."""
    return estimates.shared_travellers(*read_bookings_and_airports(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of confirmation lead time per route."""
    return estimates.lead_time_quantiles(read_table(spark, data_dir, "bookings"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest routes per year, with approximate counts."""
    return estimates.busiest_routes(read_table(spark, data_dir, "bookings"))


def sampled_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the destination report from a 10% sample of bookings, with standard errors."""
    return estimates.report_preview(*read_bookings_and_airports(spark, data_dir))
