"""Helpers to read text feeds and write JSON, CSV and Parquet files."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.session import prepare, setting
from paxledger.sources import filesystem
from paxledger.sources.scratch import get_shared_folder

# Spark's defaults would truncate timestamps to milliseconds and trim whitespace in CSV fields.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|part-\d+-[0-9a-f-]{36}-c\d+\.json(\.\w+)?"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read UTF-8 lines from a file, folder, glob or URI into a ``raw_line`` column.

    A leading byte order mark is treated as an encoding marker, not as part of the first line.
    """
    prepare(spark)
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return ensure_min_parallelism(text_df.select(F.col("value").alias("raw_line")))


def validate_inputs_outside_targets(
    spark: SparkSession, inputs: str | list[str], *targets: str
) -> None:
    """Raise ``ValueError`` if an input is inside a folder that the job is about to modify."""
    target_prefixes = tuple(
        f"{filesystem.qualify_path(spark, target)}/" for target in targets
    )
    for path in [inputs] if isinstance(inputs, str) else inputs:
        if f"{filesystem.qualify_path(spark, path)}/".startswith(target_prefixes):
            raise ValueError(f"the input {path} lies within the job's own output")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input with too few splits, such as a single gzip file, before parsing.

    Parsing costs far more than the shuffle. Input with enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large input to avoid writing one small file per split."""
    return df.hint("rebalance")


def to_json_line(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def export_folder(folder: str, export_name: str) -> str:
    return f"{folder}/export={export_name}"


def write_json_lines(df: DataFrame, folder: str, export_name: str) -> None:
    """Write sharded JSON lines to ``folder/export=<export_name>``, overwriting only that export.

    The rest of the folder, including other jobs' exports, is left unchanged. Raises
    ``FileExistsError`` instead of overwriting if the export itself contains unrelated files.
    """
    target = export_folder(folder, export_name)
    if not all(
        map(
            _EXPORT_FILE_PATTERN.fullmatch,
            filesystem.list_names(df.sparkSession, target),
        )
    ):
        raise FileExistsError(f"{target} holds files that are not part of an export")
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(target)


def read_json_lines(
    spark: SparkSession, folder: str, export_name: str, schema: str
) -> DataFrame:
    reader = spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST")
    return reader.json(export_folder(folder, export_name))


def write_csv_file(report_df: DataFrame, path: str, order: str) -> None:
    """Write an aggregated report as one CSV file, sorted by ``order`` and omitting that column."""
    spark = report_df.sparkSession
    staging = filesystem.ManagedFolder(spark, get_shared_folder(spark), "csv")
    try:
        sorted_df = report_df.repartition(1).sortWithinPartitions(order).drop(order)
        sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(staging.path)
        file_names = filesystem.list_names(spark, staging.path)
        (part_file,) = (name for name in file_names if name.startswith("part-"))
        filesystem.copy_file(spark, f"{staging.path}/{part_file}", path)
    finally:
        staging.remove()


def read_csv_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_csv_file``, adding the row number as ``line_no``.

    Reports contain no null strings, so empty fields are read as empty strings.
    """
    # A multi-line file is never split, so the generated ids are consecutive from 0.
    df = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
    return df.fillna("").withColumn(
        "line_no", (F.monotonically_increasing_id() + 1).cast("int")
    )


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    overwrite_partitions: bool = False,
) -> None:
    """Write Parquet to a new folder, or dynamically overwrite the partitions present in ``df``."""
    writer = df.write
    if overwrite_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with enable_timestamp_statistics(df):
        writer.parquet(folder, partitionBy=partition_by)


def partition_folder(column: str, partition_date: dt.date | None) -> str:
    return f"{column}={partition_date or _NULL_PARTITION}"


def parse_partition_values(names: Iterable[str], column: str) -> list[dt.date | None]:
    """Parse the dates from the column's ``partition_folder`` names, ignoring other names."""
    values = (
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )
    return [
        None if value == _NULL_PARTITION else dt.date.fromisoformat(value)
        for value in values
    ]


def enable_timestamp_statistics(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which Parquet writes record min/max timestamps for data skipping.

    Spark's default Parquet timestamp type (INT96) has no statistics.
    """
    return setting(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
