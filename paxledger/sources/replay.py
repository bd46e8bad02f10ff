"""Replay a dataset's tables, unchanged, as input for file-based and streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paxledger.sources import filesystem
from paxledger.sources.dataset import read_table, table_path
from paxledger.sources.files import ensure_min_parallelism, enable_timestamp_statistics
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.scratch import create_scratch_folder

_FILES_PER_BATCH = 4


def export_as_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table of raw lines as text files and return the output folder."""
    folder = f"{create_scratch_folder(spark, 'feed')}/{table_name}"
    ensure_min_parallelism(
        read_table(spark, data_dir, table_name).select("raw_line")
    ).write.text(folder)
    return folder


def replay_booking_feed(
    spark: SparkSession, data_dir: str, inbox: str, count: int
) -> Iterator[None]:
    """Move the booking feed's files into ``inbox`` in ``count`` batches, yielding after each."""
    staging_dir = f"{create_scratch_folder(spark, 'feed')}/waiting"
    lines_df = read_table(spark, data_dir, "booking_lines").select(
        "file_name", "raw_line"
    )
    delivery_col = F.pmod(F.xxhash64("file_name"), count)
    lines_df.withColumn("delivery", delivery_col).write.partitionBy(
        "delivery", "file_name"
    ).text(staging_dir)
    filesystem.make_folder(spark, inbox)
    for delivery_id in range(count):
        if filesystem.exists(
            spark, partition_dir := f"{staging_dir}/delivery={delivery_id}"
        ):
            filesystem.move(spark, partition_dir, f"{inbox}/delivery-{delivery_id}")
        yield


def create_stream_source(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> FileStreamSource:
    """Create a file source that streams the whole table in roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied to smaller files.
    """
    df, folder = read_table(spark, data_dir, table_name), table_path(
        data_dir, table_name
    )
    num_files = len(df.inputFiles())
    min_files = num_batches * _FILES_PER_BATCH
    if num_files < min_files:
        folder = f"{create_scratch_folder(spark, 'inbox')}/{table_name}"
        with enable_timestamp_statistics(df):
            df.write.option("maxRecordsPerFile", df.count() // min_files + 1).parquet(
                folder
            )
        num_files = sum(
            name.startswith("part-") for name in filesystem.list_names(spark, folder)
        )
    return FileStreamSource(folder, files_per_batch=math.ceil(num_files / num_batches))
