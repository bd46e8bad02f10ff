"""SQL helpers for the session catalog."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from paxledger.session import setting


def register_table(
    spark: SparkSession, table: str, schema_ddl: str, location: str, *clauses: str
) -> None:
    """Register a Parquet folder as an external table. Dropping the table keeps the files.

    Partitions are discovered from the folder rather than tracked in the catalog, so a single
    location change switches the whole table.
    """
    with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(
            f"CREATE TABLE {quote_table_name(table)} ({schema_ddl}) USING parquet"
            f" {' '.join(clauses)} LOCATION {sql_text(location)}"
        )


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's location, None if it does not exist, or an empty string for a view."""
    if not spark.catalog.tableExists(table):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table_name(table)}").collect()
    return {row.col_name: row.data_type for row in details}.get("Location", "")


@contextlib.contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit. Bucketing needs a catalog table."""
    temp_table = f"paxledger_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def quote_table_name(table: str) -> str:
    """Quote each part of a qualified table name for use in SQL."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in table.split("."))


def sql_text(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
