"""Clustered Parquet tables with typed, documented columns and atomic overwrites.

Each table has a root folder in its database, with a marker showing that this library owns it. A
full write goes to a new version folder, and the catalog is updated only after the write commits.
Readers therefore see either the old or the new version, and a session without a persistent
metastore can discover the latest committed version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.functions.columns import first_failure
from paxledger.functions.times import utc_month
from paxledger.schemas import ColumnSpec, TableSpec
from paxledger.sources import catalog, filesystem
from paxledger.sources.catalog import quote_table_name, sql_text
from paxledger.sources.files import write_parquet
from paxledger.sources.scratch import create_scratch_folder

# Plain Parquet tables do not preserve NOT NULL constraints or sort order, and report VARCHAR as
# string after a location change, so all three are stored as table properties.
REQUIRED_PROPERTY = "paxledger.required"
LENGTH_PROPERTY = "paxledger.maxLengths"
CLUSTER_PROPERTY = "paxledger.clusterBy"

_OWNERSHIP_RECORD = "_PAXLEDGER_TABLE"
_COMPLETE = "_complete"
_MOST_ROWS_PER_FILE = 8_000_000
_FEWEST_ROWS_PER_TASK = 4_000

_COLUMN_REPORT_SCHEMA = """
    column_name string, ordinal int, is_required boolean, max_length int, cluster_position int,
    stored_values bigint, description string
"""


class MissingTableError(LookupError):
    """Raised when the target table has not been created."""


class TableOwnershipError(FileExistsError):
    """Raised when a table name or folder is in use by something this library did not create."""


@dataclass(frozen=True)
class TableDefinition:
    columns: str
    partition_by: str | None = None
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table."""

    table: str
    home: str
    name: str
    definition: TableDefinition

    @property
    def folder(self) -> str:
        return f"{self.home}/{self.name}"

    @property
    def partition_by(self) -> str | None:
        return self.definition.partition_by

    def earlier(self, spark: SparkSession) -> list[str]:
        """List the folders of earlier versions, including uncommitted ones."""
        names = filesystem.list_names(spark, self.home)
        return [
            f"{self.home}/{name}" for name in names if "content-" < name < self.name
        ]


def error_table_name(table: str) -> str:
    """Return the name of the error table that stores a table's rejected rows."""
    return f"{table}_error"


def database_for_folder(spark: SparkSession, folder: str) -> str:
    """Create a database at ``folder`` if needed and return its deterministic name."""
    location = filesystem.qualify_path(spark, folder)
    name = f"paxledger_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(location)}")
    return name


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database and return its name. Its files are removed at application exit."""
    return database_for_folder(spark, create_scratch_folder(spark, "database"))


def create_table(spark: SparkSession, table: str, spec: TableSpec) -> None:
    """Create the table defined by ``spec`` if it does not exist."""
    columns = [_column_definition(column) for column in spec.columns]
    if spec.month_partition:
        columns.append(
            f"{spec.month_partition} date COMMENT 'UTC month of {spec.cluster_by[0]}'"
        )
    max_lengths = {
        column.name: column.max_length for column in spec.columns if column.max_length
    }
    properties = {
        REQUIRED_PROPERTY: ",".join(
            column.name for column in spec.columns if column.required
        ),
        LENGTH_PROPERTY: json.dumps(max_lengths),
        CLUSTER_PROPERTY: ",".join(spec.cluster_by),
    }
    open_or_create_table(
        spark,
        table,
        TableDefinition(", ".join(columns), spec.month_partition, properties),
    )


def open_or_create_table(
    spark: SparkSession, table: str, definition: TableDefinition
) -> TableVersion:
    """Return the table's current version, creating an empty table if none exists."""
    return _opened(spark, table) or _publish_version(spark, table, definition, None)


def open_table(spark: SparkSession, table: str) -> TableVersion:
    """Return the current version of a table created by this or an earlier session."""
    if content := _opened(spark, table):
        return content
    raise MissingTableError(
        f"there is no table {table}; create the warehouse tables first"
    )


def resolve_table_root(spark: SparkSession, table: str) -> str:
    """Return the table's root folder. Raise if the folder or table name has another owner."""
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    table_root = f"{database_uri}/{name.lower()}"
    entries = filesystem.list_names(spark, table_root)
    if entries and _OWNERSHIP_RECORD not in entries:
        raise TableOwnershipError(
            f"{table_root} holds files that are not a warehouse table"
        )
    if not entries and spark.catalog.tableExists(table):
        raise TableOwnershipError(f"{table} exists, but is not a warehouse table")
    return table_root


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read any catalog table, or a warehouse table written by an earlier session."""
    if not spark.catalog.tableExists(table):
        open_table(spark, table)
    return spark.table(table)


def first_constraint_violation(spec: TableSpec) -> Column:
    """Return each row's first NOT NULL or maximum length violation, or null if there is none."""
    checks = []
    for column in spec.columns:
        value = F.col(column.name)
        if column.required:
            checks.append((value.isNotNull(), f"Missing {column.name}"))
        if column.max_length:
            is_valid_length = value.isNull() | (F.length(value) <= column.max_length)
            checks.append((is_valid_length, f"Too long {column.name}"))
    return first_failure(checks)


def apply_table_layout(rows: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Select the spec's columns and ``extra_cols``, add any month partition, and cluster."""
    rows = rows.select(*spec.names, *extra_cols)
    if not spec.month_partition:
        return clustered(rows, spec.cluster_by)
    with_month_df = rows.withColumn(spec.month_partition, utc_month(spec.cluster_by[0]))
    return clustered(with_month_df, [spec.month_partition, *spec.cluster_by])


def clustered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys`` into balanced ranges that overlap only at boundaries.

    Ties are broken by row hash and then by source partition ID, so null keys and even duplicate
    rows can be spread across tasks. Unlike a random salt, both tiebreakers are deterministic
    across task retries.
    """
    # By default, Spark would size partitions by compressed bytes and coalesce those of duplicates.
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        row_count // _MOST_ROWS_PER_FILE + 1,
        min(parallelism, row_count // _FEWEST_ROWS_PER_TASK),
    )
    tiebreakers = {
        "_content": F.hash(*rows.columns),
        "_partition": F.spark_partition_id(),
    }
    return (
        rows.withColumns(tiebreakers)
        .repartitionByRange(num_partitions, *keys, *tiebreakers)
        .drop(*tiebreakers)
        .sortWithinPartitions(*keys)
    )


def overwrite_table(table: str, rows: DataFrame, spec: TableSpec) -> None:
    """Overwrite an existing table, applying the layout defined by ``spec``."""
    overwrite_table_content(table, apply_table_layout(rows, spec))


def overwrite_table_content(table: str, rows: DataFrame) -> None:
    """Overwrite an existing table with rows that already have the target layout."""
    _publish_version(
        rows.sparkSession, table, open_table(rows.sparkSession, table).definition, rows
    )


def create_or_replace(
    table: str, rows: DataFrame, partition_by: str | None = None
) -> None:
    """Create or replace a table from ``rows``, overwriting any existing schema."""
    definition = TableDefinition(rows.schema.toNullable().toDDL(), partition_by)
    _publish_version(rows.sparkSession, table, definition, rows)


def write_clustered(table: str, rows: DataFrame, spec: TableSpec) -> None:
    """Create or replace a table from all of ``rows``, applying the layout defined by ``spec``."""
    create_or_replace(table, apply_table_layout(rows, spec), spec.month_partition)


def describe_columns(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """Return the catalog metadata and non-null count of each column in ``spec``."""
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(table)}").collect()
    )
    required_cols = properties[REQUIRED_PROPERTY].split(",")
    max_lengths = json.loads(properties[LENGTH_PROPERTY])
    cluster_by = properties[CLUSTER_PROPERTY].split(",")
    column_metadata = {
        row.col_name: row
        for row in spark.sql(f"DESCRIBE {quote_table_name(table)}").collect()
    }
    df = spark.table(table)

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name),
            F.lit(df.columns.index(name) + 1),
            F.lit(name in required_cols),
            F.lit(max_lengths.get(name)),
            F.lit(cluster_by.index(name) + 1 if name in cluster_by else None),
            F.count(name),
            F.lit(column_metadata[name].comment),
        ).cast(f"struct<{_COLUMN_REPORT_SCHEMA}>")

    return df.agg(F.array(*map(summarize_column, spec.names)).alias("facts")).select(
        F.inline("facts")
    )


def _publish_version(
    spark: SparkSession, table: str, definition: TableDefinition, rows: DataFrame | None
) -> TableVersion:
    table_root = resolve_table_root(spark, table)
    previous_version = _get_latest_version(spark, table, table_root)
    if not previous_version:
        filesystem.make_marker(spark, f"{table_root}/{_OWNERSHIP_RECORD}")
    version_number = (
        int(previous_version.name.split("-")[1]) + 1 if previous_version else 0
    )
    folder = filesystem.ManagedFolder(spark, table_root, f"content-{version_number:09}")
    with folder.removed_on_failure():
        if rows is None:
            filesystem.make_folder(spark, folder.path)
        else:
            write_parquet(rows, folder.path, definition.partition_by)
    content = TableVersion(table, table_root, folder.name, definition)
    commit_record = json.dumps(asdict(definition)).encode()
    filesystem.write_file(
        spark, f"{table_root}/{_COMPLETE}/{content.name}", commit_record
    )
    _register_version(spark, content)
    return content


def _opened(spark: SparkSession, table: str) -> TableVersion | None:
    if content := _get_latest_version(spark, table, resolve_table_root(spark, table)):
        _register_version(spark, content)
    return content


def _get_latest_version(
    spark: SparkSession, table: str, home: str
) -> TableVersion | None:
    name = max(filesystem.list_names(spark, f"{home}/{_COMPLETE}"), default="")
    is_version = name.startswith("content-")
    return (
        TableVersion(table, home, name, _read_definition(spark, home, name))
        if is_version
        else None
    )


def _read_definition(spark: SparkSession, home: str, name: str) -> TableDefinition:
    return TableDefinition(
        **json.loads(filesystem.read_file(spark, f"{home}/{_COMPLETE}/{name}"))
    )


def _register_version(spark: SparkSession, content: TableVersion) -> None:
    table = content.table
    definition = content.definition
    if (location := catalog.get_table_location(spark, table)) is not None:
        registered_version = location.rpartition("/")[2]
        if registered_version == content.name:
            return
        if registered_version not in filesystem.list_names(
            spark, f"{content.home}/{_COMPLETE}"
        ):
            raise TableOwnershipError(
                f"{table} exists, but is not the table in {content.home}"
            )
        if _read_definition(spark, content.home, registered_version) == definition:
            spark.sql(
                f"ALTER TABLE {quote_table_name(table)} SET LOCATION {sql_text(content.folder)}"
            )
            return
        spark.sql(f"DROP TABLE {quote_table_name(table)}")
    clauses = (
        [f"PARTITIONED BY ({content.partition_by})"] if content.partition_by else []
    )
    if assignments := [
        " = ".join(map(sql_text, pair)) for pair in definition.properties.items()
    ]:
        clauses.append(f"TBLPROPERTIES ({', '.join(assignments)})")
    catalog.register_table(spark, table, definition.columns, content.folder, *clauses)


def _column_definition(column: ColumnSpec) -> str:
    data_type = (
        f"varchar({column.max_length})" if column.max_length else column.data_type
    )
    return f"{column.name} {data_type} COMMENT {sql_text(column.description)}"
