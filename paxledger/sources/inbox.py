"""Structured Streaming source for files arriving in a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from paxledger.schemas import BOOKING_LINES_SCHEMA
from paxledger.session import prepare, setting

BatchHandler = Callable[[DataFrame, int], None]

_SUMMARY_PARTITIONS = 4


@dataclass(frozen=True)
class FileStreamSource:
    """The landing folder, batch size and trigger of a file stream.

    With a ``poll_every`` interval, such as ``"1 minute"``, a job runs until it is stopped.
    Otherwise it processes the available files and terminates, which suits scheduled runs.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    poll_every: str | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._reader(spark).schema(schema).load(self.folder)

    def booking_lines(self, spark: SparkSession) -> DataFrame:
        """Read the raw booking feed as a stream.

        For plain text, ``line_id`` is null and ``received_at`` is the file's modification time.
        """
        prepare(spark)
        if self.file_format != "text":
            return self.rows(spark, BOOKING_LINES_SCHEMA)
        text_df = self._reader(spark).load(self.folder)
        return text_df.select(
            F.lit(None).cast("bigint").alias("line_id"),
            _extract_file_name(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("raw_line"),
        )

    def start(
        self,
        stream_df: DataFrame,
        handle_batch: BatchHandler,
        checkpoint: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query on this source. The last batch may be reprocessed on restart."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_summary(
        self,
        summary_df: DataFrame,
        handle_batch: BatchHandler,
        checkpoint: str,
        output_mode: str,
    ) -> StreamingQuery:
        """Like ``start``, for an aggregation whose state stays small regardless of input size.

        Uses few shuffle partitions, because Spark keeps a state store per partition and commits
        them all in every batch. A query copies the session settings at startup, so the override
        only needs to last until then.
        """
        with setting(
            summary_df.sparkSession, "spark.sql.shuffle.partitions", _SUMMARY_PARTITIONS
        ):
            return self.start(summary_df, handle_batch, checkpoint, output_mode)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark silently skips a file that is a week older than the newest it has seen.
        reader = spark.readStream.format(self.file_format).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


def _extract_file_name(uri: Column) -> Column:
    """Return the URI's base name, or ``<name>`` for shards in a ``file_name=<name>`` partition."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    shard_pattern = r"/file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]+))/[^/]+$"
    partition_value = percent_decode(
        percent_decode(F.regexp_extract(uri, shard_pattern, 1))
    )
    return F.when(uri.rlike(shard_pattern), partition_value).otherwise(
        percent_decode(F.substring_index(uri, "/", -1))
    )
