"""Exactly-once streaming ingestion of booking files into the warehouse.

The checkpoint durably records which files belong to each micro-batch, and table appends are
idempotent per batch, so a failure at any point causes no data loss or duplicates. Streamed rows go
to the same month partitions as batch-loaded rows, so reports and backfills read both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxledger.cleaning.bookings import booking_rows, check_booking_lines
from paxledger.cleaning.rejects import rejected_lines
from paxledger.functions.times import utc_month
from paxledger.schemas import ARRIVAL_MONTH, BOOKINGS, LINEAGE_COLUMNS, REJECTS_SCHEMA
from paxledger.sources import files, table_changes, warehouse
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.scratch import cached

_LEDGER_SCHEMA = "file_name string, line_count bigint"


def ledger_table_name(table: str) -> str:
    """Return the name of the ledger table that tracks the files streamed into ``table``."""
    return f"{table}_files"


def ingest_bookings(
    spark: SparkSession,
    inbox: FileStreamSource,
    table: str,
    checkpoint: str,
    error_table: str | None = None,
) -> StreamingQuery:
    """Append valid rows to the bookings ``table`` (which must exist) and rejects to the error table.

    Both are stored with line and file lineage columns, which ``read_with_lineage`` exposes.
    """
    error_table, ledger_table = error_table or warehouse.error_table_name(
        table
    ), ledger_table_name(table)
    targets = (
        warehouse.open_table(spark, table),
        warehouse.open_or_create_table(
            spark, error_table, warehouse.TableDefinition(REJECTS_SCHEMA)
        ),
        warehouse.open_or_create_table(
            spark, ledger_table, warehouse.TableDefinition(_LEDGER_SCHEMA)
        ),
    )
    files.validate_inputs_outside_targets(
        spark, inbox.folder, *(target.home for target in targets)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and prevents batch ID collisions between streams.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df) as validated:
            for table_name, df in (
                (table, _partition_by_month(booking_rows(validated, *LINEAGE_COLUMNS))),
                (
                    error_table,
                    files.rebalance_for_write(
                        rejected_lines(validated, *LINEAGE_COLUMNS)
                    ),
                ),
                (
                    ledger_table,
                    validated.groupBy("file_name").agg(
                        F.count("*").alias("line_count")
                    ),
                ),
            ):
                table_changes.append_once(table_name, df, f"{query_id}/{batch_id}")
                # Micro-batches run in a cloned session, so refresh this one to see the new files.
                spark.catalog.refreshTable(table_name)

    lines = inbox.booking_lines(spark).select(*LINEAGE_COLUMNS, "raw_line")
    return inbox.start(check_booking_lines(lines), write_batch, checkpoint)


def load_new_files(
    spark: SparkSession, input_folder: str, table: str, checkpoint: str
) -> None:
    """Incrementally load text files not yet processed with this checkpoint, blocking until done."""
    ingest_bookings(
        spark, FileStreamSource(input_folder, "text"), table, checkpoint
    ).awaitTermination()


def read_with_lineage(spark: SparkSession, table: str) -> DataFrame:
    """Read a table with leading ``line_id`` and ``file_name`` columns (null unless streamed)."""
    return table_changes.read_content_with_lineage(
        spark, warehouse.open_table(spark, table)
    )


def compact_bookings(spark: SparkSession, table: str) -> None:
    """Compact the small files left by micro-batches into large, sorted files."""
    df = table_changes.read_content_with_lineage(
        spark, table_changes.settled(spark, table)
    )
    warehouse.overwrite_table_content(
        table, warehouse.apply_table_layout(df, BOOKINGS, *LINEAGE_COLUMNS)
    )


def summarize_loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the stored line, reject and row counts and event time range for each streamed file."""
    line_counts = warehouse.read_rows(spark, ledger_table_name(table))
    rejects = read_with_lineage(spark, warehouse.error_table_name(table)).select(
        "file_name", "error"
    )
    bookings = read_with_lineage(spark, table).select("file_name", "event_time")
    return (
        line_counts.unionByName(rejects, allowMissingColumns=True)
        .unionByName(bookings, allowMissingColumns=True)
        .filter(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("error").alias("rejected_lines"),
            F.count("event_time").alias("booking_rows"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def _partition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance a batch into one sorted file per arrival month, or several for a large month."""
    with_month = df.withColumn(ARRIVAL_MONTH, utc_month("arrival_date"))
    return with_month.hint("rebalance", ARRIVAL_MONTH).sortWithinPartitions(
        ARRIVAL_MONTH, *BOOKINGS.cluster_by
    )
