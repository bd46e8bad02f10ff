"""Readers for a dataset folder, where each input table is a ``<name>.parquet`` file or folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paxledger import schemas
from paxledger.session import prepare
from paxledger.sources.files import ensure_min_parallelism

TABLE_SCHEMAS = {
    "booking_lines": schemas.BOOKING_LINES_SCHEMA,
    "airport_lines": schemas.AIRPORT_LINES_SCHEMA,
    "bookings": schemas.BOOKINGS.schema,
    "booking_updates": schemas.BOOKING_UPDATES_SCHEMA,
    "booking_events": schemas.BOOKING_EVENTS_SCHEMA,
    "airports": schemas.AIRPORTS.schema,
    "report_requests": schemas.REPORT_REQUESTS_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUESTS_SCHEMA,
    "route_launches": schemas.ROUTE_LAUNCHES_SCHEMA,
    "launch_bookings": schemas.BOOKINGS.schema,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_raw_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw lines, repartitioning if needed to parse it in parallel."""
    return ensure_min_parallelism(read_table(spark, data_dir, table))


def read_bookings_and_airports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the bookings and airports tables, the inputs to most reports."""
    return read_table(spark, data_dir, "bookings"), read_table(
        spark, data_dir, "airports"
    )


def register_temp_view(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register the table as a temporary view, for the jobs that take table names."""
    view_name = f"{table}_{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex}"
    read_table(spark, data_dir, table).createOrReplaceTempView(view_name)
    return view_name
