"""Command-line interface. Run with ``python -m paxledger <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from paxledger.analytics.destinations import HOME_MARKET, Market
from paxledger.functions.times import DateRange, compact_date
from paxledger.jobs import erasure, loads, reporting
from paxledger.jobs.backfill import backfill
from paxledger.jobs.daily_run import run_daily
from paxledger.plans import all_queries
from paxledger.schemas import ERASURE_REQUESTS_SCHEMA
from paxledger.session import build_session
from paxledger.sources import table_changes, warehouse
from paxledger.sources.files import enable_timestamp_statistics
from paxledger.sources.inbox import FileStreamSource
from paxledger.streaming.ingest import compact_bookings, ingest_bookings

Job = Callable[[SparkSession, argparse.Namespace], None]

# Maximum rows to print when no output path is given. A report has 28 rows per country.
_MAX_DISPLAY_ROWS = 100
_MAX_REPORT_DISPLAY_ROWS = 100_000


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        run(build_session(f"paxledger {arguments.command}"), arguments)
    except (warehouse.MissingTableError, warehouse.TableOwnershipError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, resolving table names against ``--warehouse`` if it is set."""
    if getattr(arguments, "warehouse", None):
        database = warehouse.database_for_folder(spark, arguments.warehouse)
        for option in ("table", "bookings_table", "airports_table", "events_table"):
            if getattr(arguments, option, None):
                setattr(arguments, option, f"{database}.{getattr(arguments, option)}")
    arguments.job(spark, arguments)


def _create_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the bookings and airports tables, unless they exist."""
    loads.set_up_warehouse(spark, arguments.bookings_table, arguments.airports_table)


def _load_bookings(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean JSON booking events into files, or into a table."""
    _load(spark, loads.booking_feed(arguments.strict), arguments)


def _load_airports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean the airport CSV into files, or into a table."""
    _load(spark, loads.airport_feed(), arguments)


def _load(spark: SparkSession, feed: loads.Feed, arguments: argparse.Namespace) -> None:
    if arguments.table:
        loads.load_table(spark, feed, arguments.input, arguments.table)
    else:
        output_folders = arguments.clean_folder, arguments.reject_folder
        loads.export_files(spark, feed, arguments.input, *output_folders)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count passengers per season, weekday and destination country."""
    report = reporting.run_report(
        spark,
        arguments.bookings_table,
        arguments.airports_table,
        arguments.start,
        arguments.end,
        Market(arguments.airline, arguments.origin_country),
        arguments.latest_status,
    )
    if arguments.output:
        reporting.write_report(report, arguments.output, arguments.limit)
    else:
        row_limit = (
            _MAX_REPORT_DISPLAY_ROWS if arguments.limit is None else arguments.limit
        )
        report.drop("row_no").show(row_limit, truncate=False)


def _daily_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Set up the tables, load both feeds and write the report."""
    report_path = run_daily(
        spark,
        arguments.bookings,
        arguments.airports,
        arguments.start,
        arguments.end,
        arguments.output,
        arguments.bookings_table,
        arguments.airports_table,
        arguments.run_id,
    )
    print(report_path)


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reload a range of arrival dates from raw events."""
    date_range = DateRange.parse(arguments.start, arguments.end)
    backfill(spark, arguments.table, arguments.input, date_range, arguments.strict)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the booking files of a folder that are not loaded yet."""
    source = FileStreamSource(
        arguments.input, "text", arguments.files_per_batch, arguments.poll_every
    )
    ingest_bookings(
        spark, source, arguments.table, arguments.checkpoint
    ).awaitTermination()


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a bookings table that batches have left in many small files."""
    compact_bookings(spark, arguments.table)


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Remove or pseudonymise passengers in a bookings table, its rejects and stored events."""
    error_table = warehouse.error_table_name(arguments.table)
    tables = erasure.PassengerTables(
        arguments.table, arguments.events_table, error_table
    )
    requests = spark.read.schema(ERASURE_REQUESTS_SCHEMA).parquet(arguments.requests)
    if stale_folders := erasure.erase(tables, requests):
        raise SystemExit(
            "\n".join(
                ["to complete the erasure, delete these old folders:", *stale_folders]
            )
        )


def _list_stale_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List a table's old folders, which can be deleted once no reader needs them."""
    for folder in table_changes.list_stale_folders(spark, arguments.table):
        print(folder)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    result = all_queries()[arguments.name](spark, arguments.dataset)
    if arguments.output:
        with enable_timestamp_statistics(result):
            result.write.parquet(arguments.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _validate_date(text: str) -> str:
    try:
        compact_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paxledger", description="Flight-booking jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    warehouse_opts, table_opts, date_opts, io_opts, strict_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--warehouse", help="keep tables in this folder; no metastore is needed"
    )
    table_opts.add_argument("--bookings-table", default="bookings")
    table_opts.add_argument("--airports-table", default="airports")
    date_opts.add_argument(
        "--start",
        type=_validate_date,
        required=True,
        help="first arrival date, YYYYMMDD",
    )
    date_opts.add_argument(
        "--end", type=_validate_date, required=True, help="last arrival date, YYYYMMDD"
    )
    io_opts.add_argument("input", nargs="+", help="files, folders, globs or URIs")
    io_opts.add_argument(
        "--table", help="replace this table's rows instead of writing files"
    )
    io_opts.add_argument("--clean-folder", default="output/proper")
    io_opts.add_argument("--reject-folder", default="output/incorrect")
    strict_opts.add_argument(
        "--strict", action="store_true", help="null impossible ages and types"
    )

    add_command("create-tables", _create_tables, warehouse_opts, table_opts)
    add_command("load-bookings", _load_bookings, warehouse_opts, io_opts, strict_opts)
    add_command("load-airports", _load_airports, warehouse_opts, io_opts)

    report_parser = add_command(
        "report", _report, warehouse_opts, table_opts, date_opts
    )
    report_parser.add_argument("--airline", default=HOME_MARKET.airline)
    report_parser.add_argument("--origin-country", default=HOME_MARKET.origin_country)
    report_parser.add_argument(
        "--latest-status", action="store_true", help="count still confirmed legs"
    )
    report_parser.add_argument("--limit", type=int, help="only the first so many rows")
    report_parser.add_argument("--output", help="CSV file to write instead of printing")

    daily_parser = add_command(
        "daily-run", _daily_run, warehouse_opts, table_opts, date_opts
    )
    daily_parser.add_argument("--bookings", required=True, help="raw booking events")
    daily_parser.add_argument("--airports", required=True, help="raw airport file")
    daily_parser.add_argument("--output", required=True, help="folder for the report")
    daily_parser.add_argument(
        "--run-id", help="a restart with the same id skips finished loads"
    )

    backfill_parser = add_command(
        "backfill", _backfill, warehouse_opts, date_opts, strict_opts
    )
    backfill_parser.add_argument("input", help="raw booking events")
    backfill_parser.add_argument("--table", default="bookings")

    ingest_parser = add_command("ingest", _ingest, warehouse_opts)
    ingest_parser.add_argument("input", help="folder in which text files arrive")
    ingest_parser.add_argument("--table", default="bookings")
    ingest_parser.add_argument(
        "--checkpoint", required=True, help="folder for the record of progress"
    )
    ingest_parser.add_argument("--files-per-batch", type=int)
    ingest_parser.add_argument(
        "--poll-every", help='keep running at this interval, such as "1 minute"'
    )

    erase_parser = add_command("erase", _erase, warehouse_opts)
    erase_parser.add_argument(
        "requests", help="Parquet with erasure_id, uci, requested_at and action"
    )
    erase_parser.add_argument("--table", default="bookings")
    erase_parser.add_argument(
        "--events-table", help="table of nested booking events, if there is one"
    )

    add_command("compact", _compact, warehouse_opts).add_argument(
        "--table", default="bookings"
    )
    add_command("leftovers", _list_stale_folders, warehouse_opts).add_argument(
        "--table", default="bookings"
    )

    queries = all_queries()
    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query_parser.add_argument(
        "dataset", help="folder with the input tables as <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder to write instead of printing"
    )
    return parser
