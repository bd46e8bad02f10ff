"""Full loads of the two raw feeds into warehouse tables or files.

A load parses its input once and overwrites both outputs: the clean rows and the rejects. A table
keeps its old rows until the new ones are fully written. Loads are idempotent, even if a run is
interrupted between the two writes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.cleaning.airports import airport_rows, check_airport_lines
from paxledger.cleaning.bookings import (
    booking_outcomes,
    booking_rows,
    check_booking_lines,
    null_implausible_values,
)
from paxledger.cleaning.rejects import rejected_lines
from paxledger.schemas import AIRPORTS, BOOKINGS, REJECTS_SCHEMA, TableSpec
from paxledger.sources import files, warehouse
from paxledger.sources.scratch import MaterializedResult, releasing_stored

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A raw feed definition: ``check`` validates its lines, and ``rows`` converts them to table rows.

    ``outcomes`` returns the same rows plus one row for each rejected line.
    """

    name: str
    spec: TableSpec
    check: Step
    rows: Step
    outcomes: Step


def booking_feed(strict: bool = False) -> Feed:
    """JSON booking events. ``strict`` also nulls impossible ages and unknown passenger types."""

    def apply_strict_mode(flatten: Step) -> Step:
        return (lambda df: null_implausible_values(flatten(df))) if strict else flatten

    steps = (
        check_booking_lines,
        apply_strict_mode(booking_rows),
        apply_strict_mode(booking_outcomes),
    )
    return Feed("bookings", BOOKINGS, *steps)


def airport_feed() -> Feed:
    """Return the feed for the headerless airport CSV."""
    return Feed("airports", AIRPORTS, check_airport_lines, airport_rows, lambda df: df)


def set_up_warehouse(
    spark: SparkSession, bookings_table: str, airports_table: str
) -> None:
    """Create the bookings and airports tables if missing, leaving existing tables unchanged.

    Nothing is created if the folder of either table, or of its error table, contains unrelated files.
    """
    for table in (bookings_table, airports_table):
        _table_locations(spark, table)
    warehouse.create_table(spark, bookings_table, BOOKINGS)
    warehouse.create_table(spark, airports_table, AIRPORTS)


def load_table(
    spark: SparkSession,
    feed: Feed,
    input_path: str | list[str],
    table: str,
    outcomes: DataFrame | None = None,
) -> None:
    """Overwrite ``table``, which must exist, and create or replace its error table.

    Pass ``outcomes`` if they are already materialized for this input, to avoid parsing it again.
    """
    files.validate_inputs_outside_targets(
        spark, input_path, *_table_locations(spark, table)
    )
    warehouse.open_table(spark, table)
    with releasing_stored():
        if outcomes is None:
            outcomes = _stage_outcomes(spark, feed, input_path)
        warehouse.overwrite_table(
            table, outcomes.filter(F.col("error").isNull()), feed.spec
        )
        quarantine(outcomes, table)


def quarantine(validated: DataFrame, table: str, *passthrough: str) -> None:
    """Create or replace the error table of ``table`` with the lines that failed validation."""
    rejects = files.rebalance_for_write(rejected_lines(validated, *passthrough))
    warehouse.create_or_replace(warehouse.error_table_name(table), rejects)


def load_typed_rows(df: DataFrame, spec: TableSpec, table: str) -> None:
    """Like ``load_table``, but for rows that already match the table's schema.

    Rows that violate a not-null or length constraint are written to the error table as JSON.
    """
    _table_locations(df.sparkSession, table)
    validated = df.withColumn("error", warehouse.first_constraint_violation(spec))
    warehouse.overwrite_table(table, validated.filter(F.col("error").isNull()), spec)
    quarantine(validated.withColumn("raw_line", files.to_json_line(*spec.names)), table)


def export_files(
    spark: SparkSession,
    feed: Feed,
    input_path: str | list[str],
    clean_folder: str,
    reject_folder: str,
) -> None:
    """Write the clean rows and the rejects as JSON Lines, overwriting this feed's previous export."""
    clean_target = (clean_folder, feed.name)
    reject_target = (reject_folder, f"{feed.name}_error")
    target_paths = files.export_folder(*clean_target), files.export_folder(
        *reject_target
    )
    files.validate_inputs_outside_targets(spark, input_path, *target_paths)
    with releasing_stored():
        outcomes = _stage_outcomes(spark, feed, input_path)
        valid_rows = outcomes.filter(F.col("error").isNull()).select(*feed.spec.names)
        files.write_json_lines(valid_rows, *clean_target)
        files.write_json_lines(
            files.rebalance_for_write(rejected_lines(outcomes)), *reject_target
        )


def read_export(
    spark: SparkSession, feed: Feed, clean_folder: str, reject_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the clean rows and the rejects written by ``export_files``."""
    return (
        files.read_json_lines(spark, clean_folder, feed.name, feed.spec.schema),
        files.read_json_lines(
            spark, reject_folder, f"{feed.name}_error", REJECTS_SCHEMA
        ),
    )


def _table_locations(spark: SparkSession, table: str) -> list[str]:
    return [
        warehouse.resolve_table_root(spark, name)
        for name in (table, warehouse.error_table_name(table))
    ]


def _stage_outcomes(
    spark: SparkSession, feed: Feed, input_path: str | list[str]
) -> DataFrame:
    """Parse and flatten the input once, and materialize the outcomes in the shared scratch folder."""
    return MaterializedResult(
        feed.outcomes(feed.check(files.read_lines(spark, input_path)))
    ).rows
