"""Warehouse setup and raw feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.jobs import loads
from paxledger.jobs.daily_run import run_daily
from paxledger.jobs.issues import recover_bookings
from paxledger.plans.dates import REPORT_PERIOD
from paxledger.schemas import AIRPORTS, BOOKINGS, REPORT_SCHEMA
from paxledger.sources import replay, warehouse
from paxledger.sources.dataset import read_raw_lines, read_table
from paxledger.sources.files import read_csv_file
from paxledger.sources.scratch import create_scratch_folder
from paxledger.streaming.ingest import load_new_files, summarize_loaded_files


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the bookings and airports tables, rerun setup, and profile each column."""
    database = warehouse.create_scratch_database(spark)
    specs = {"bookings": BOOKINGS, "airports": AIRPORTS}
    tables = {name: f"{database}.{name}" for name in specs}
    loads.set_up_warehouse(spark, tables["bookings"], tables["airports"])
    for name, spec in specs.items():
        loads.load_typed_rows(read_table(spark, data_dir, name), spec, tables[name])
    loads.set_up_warehouse(spark, tables["bookings"], tables["airports"])
    bookings_profile_df, airports_profile_df = (
        warehouse.describe_columns(spark, tables[name], spec).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, spec in specs.items()
    )
    return bookings_profile_df.union(airports_profile_df)


def load_bookings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw events into the bookings table: one row per passenger and flight leg."""
    return _load_and_read_table(spark, loads.booking_feed(), data_dir, "booking_lines")


def load_airports_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw airport file into the typed airport dimension."""
    return _load_and_read_table(spark, loads.airport_feed(), data_dir, "airport_lines")


def load_booking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each invalid booking line to the error table with its first validation error."""
    return _load_and_read_rejects(
        spark, loads.booking_feed(), data_dir, "booking_lines"
    )


def load_airport_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each invalid airport line to the error table with its first validation error."""
    return _load_and_read_rejects(
        spark, loads.airport_feed(), data_dir, "airport_lines"
    )


def export_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned bookings and rejected lines to separate folders, bypassing the warehouse."""
    return _export_and_read_files(
        spark, loads.booking_feed(), data_dir, "booking_lines"
    )


def export_airport_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned airports and rejected lines to separate folders, bypassing the warehouse."""
    return _export_and_read_files(
        spark, loads.airport_feed(), data_dir, "airport_lines"
    )


def strict_booking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking load's rows with impossible ages and unknown passenger types nulled."""
    feed = loads.booking_feed(strict=True)
    return feed.rows(feed.check(read_raw_lines(spark, data_dir, "booking_lines")))


def replay_dropped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows the load drops for using the spellings in the feed's data dictionary."""
    table = f"{warehouse.create_scratch_database(spark)}.recovered_bookings"
    recover_bookings(read_raw_lines(spark, data_dir, "booking_lines"), table, "line_id")
    return spark.table(table)


def incremental_booking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in three batches, rerun with no new files, and return per-file statistics."""
    table = f"{warehouse.create_scratch_database(spark)}.bookings"
    warehouse.create_table(spark, table, BOOKINGS)
    work_dir = create_scratch_folder(spark, "incremental")
    input_dir = f"{work_dir}/inbox"
    checkpoint_dir = f"{work_dir}/checkpoint"
    for _ in replay.replay_booking_feed(spark, data_dir, input_dir, count=3):
        load_new_files(spark, input_dir, table, checkpoint_dir)
    load_new_files(spark, input_dir, table, checkpoint_dir)
    return summarize_loaded_files(spark, table)


def raw_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on both raw feeds and return the published destination report."""
    database = warehouse.create_scratch_database(spark)
    report_path = run_daily(
        spark,
        replay.export_as_text_files(spark, data_dir, "booking_lines"),
        replay.export_as_text_files(spark, data_dir, "airport_lines"),
        *REPORT_PERIOD,
        output_folder=create_scratch_folder(spark, "daily-run"),
        bookings_table=f"{database}.bookings",
        airports_table=f"{database}.airports",
    )
    return read_csv_file(spark, report_path, REPORT_SCHEMA).withColumnRenamed(
        "line_no", "row_no"
    )


def _load_and_read_table(
    spark: SparkSession, feed: loads.Feed, data_dir: str, raw_table: str
) -> DataFrame:
    table = f"{warehouse.create_scratch_database(spark)}.{feed.name}"
    warehouse.create_table(spark, table, feed.spec)
    loads.load_table(
        spark, feed, replay.export_as_text_files(spark, data_dir, raw_table), table
    )
    return spark.table(table).select(*feed.spec.names)


def _load_and_read_rejects(
    spark: SparkSession, feed: loads.Feed, data_dir: str, raw_table: str
) -> DataFrame:
    table = f"{warehouse.create_scratch_database(spark)}.{feed.name}"
    loads.quarantine(
        feed.check(read_raw_lines(spark, data_dir, raw_table)), table, "line_id"
    )
    return spark.table(warehouse.error_table_name(table))


def _export_and_read_files(
    spark: SparkSession, feed: loads.Feed, data_dir: str, raw_table: str
) -> DataFrame:
    work_dir = create_scratch_folder(spark, "export")
    folder_names = ("proper", "incorrect")
    paths = [f"{work_dir}/{name}" for name in folder_names]
    loads.export_files(
        spark, feed, replay.export_as_text_files(spark, data_dir, raw_table), *paths
    )
    valid_df, rejected_df = (
        df.select(F.lit(name).alias("folder"), "*")
        for name, df in zip(
            folder_names, loads.read_export(spark, feed, *paths), strict=True
        )
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)
