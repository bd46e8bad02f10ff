"""Incremental writes to warehouse tables: batch appends and month partition overwrites.

Each change is fully staged next to the table before it is applied. If a run is interrupted while
applying it, the next change to the table completes it, so rows are never lost or duplicated.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paxledger.schemas import LINEAGE_SCHEMA
from paxledger.sources import filesystem, warehouse
from paxledger.sources.files import (
    partition_folder,
    parse_partition_values,
    write_parquet,
)
from paxledger.sources.warehouse import TableVersion

_PLAN = "_PLAN"
_APPLIED = "_APPLIED"


def settled(spark: SparkSession, table: str) -> TableVersion:
    """Finish applying any interrupted changes and return the table's current version."""
    content = warehouse.open_table(spark, table)
    for name in filesystem.list_names(spark, _staging_root(content)):
        _apply_staged_change(spark, content, f"{_staging_root(content)}/{name}")
    return content


def read_content_with_lineage(spark: SparkSession, content: TableVersion) -> DataFrame:
    """Read a version, including the ``line_id`` and ``file_name`` stored with appended rows."""
    schema = spark.table(content.table).schema
    lineage_fields = [
        field
        for field in StructType.fromDDL(LINEAGE_SCHEMA)
        if field.name not in schema.names
    ]
    return spark.read.schema(StructType([*lineage_fields, *schema])).parquet(
        content.folder
    )


def list_month_partitions(
    spark: SparkSession, content: TableVersion
) -> list[dt.date | None]:
    return parse_partition_values(
        filesystem.list_names(spark, content.folder), content.partition_by
    )


def append_once(table: str, df: DataFrame, batch: str) -> None:
    """Append ``df`` idempotently, skipping it if a batch with this name is already committed."""
    spark = df.sparkSession
    content = settled(spark, table)
    if not filesystem.exists(spark, _batch_marker_path(content, batch)):
        _stage_and_apply_change(content, df, {"batch": batch})


def overwrite_month_partitions(
    content: TableVersion,
    df: DataFrame,
    months: Collection[dt.date | None],
    order: Sequence[str] = (),
    recluster: bool = True,
) -> None:
    """Overwrite the month partitions present in ``df`` and truncate any others in ``months``.

    ``df`` may be read from the target table. An unpartitioned table is overwritten entirely.
    Unlike a full load, this does not retain a copy of the replaced rows.

    Rows read from the table's files without a shuffle are still clustered. Pass
    ``recluster=False`` in that case to only sort them within partitions.
    """
    covered_partitions = [
        partition_folder(content.partition_by, month) for month in months
    ]
    layout = {"order": order, "recluster": recluster}
    _stage_and_apply_change(
        content,
        df,
        {"covered": covered_partitions, "schema": df.schema.toDDL(), **layout},
    )


def list_stale_folders(spark: SparkSession, table: str) -> list[str]:
    """List old versions and staging folders left by earlier runs. No job needs or deletes them."""
    content = settled(spark, table)
    staging_roots = filesystem.list_paths(spark, f"{content.home}/_staging")
    staging_folders = [
        folder
        for root in staging_roots
        for folder in filesystem.list_paths(spark, root)
    ]
    names = filesystem.list_names(spark, content.folder)
    temp_names = [
        name for name in names if name.startswith((".spark-staging", "_temporary"))
    ]
    return [
        *content.earlier(spark),
        *staging_folders,
        *(f"{content.folder}/{name}" for name in temp_names),
    ]


def _staging_root(content: TableVersion) -> str:
    """Return the staging root. It is per version, so a full load invalidates pending changes."""
    return f"{content.home}/_staging/{content.name}"


def _batch_marker_path(content: TableVersion, batch: str) -> str:
    return f"{content.home}/_batches/{batch}"


def _stage_and_apply_change(content: TableVersion, df: DataFrame, plan: dict) -> None:
    spark = df.sparkSession
    staging = filesystem.ManagedFolder(spark, _staging_root(content), "change")
    with staging.removed_on_failure():
        write_parquet(df, staging.path, content.partition_by)
    filesystem.write_file(spark, f"{staging.path}/{_PLAN}", json.dumps(plan).encode())
    _apply_staged_change(spark, content, staging.path)
    staging.remove()


def _apply_staged_change(
    spark: SparkSession, content: TableVersion, staging: str
) -> None:
    names = filesystem.list_names(spark, staging)
    if _PLAN not in names or _APPLIED in names:
        return
    plan = json.loads(filesystem.read_file(spark, f"{staging}/{_PLAN}"))
    if "batch" in plan:
        _move_staged_files(spark, staging, content.folder)
        filesystem.make_marker(spark, _batch_marker_path(content, plan["batch"]))
    else:
        staged_df = spark.read.schema(plan["schema"]).parquet(staging)
        partitions_to_truncate = set(plan["covered"]) - set(names)
        _overwrite(
            content,
            staged_df,
            partitions_to_truncate,
            plan["order"],
            plan.get("recluster", True),
        )
    filesystem.make_marker(spark, f"{staging}/{_APPLIED}")
    spark.catalog.refreshTable(content.table)


def _move_staged_files(spark: SparkSession, staged: str, folder: str) -> None:
    filesystem.make_folder(spark, folder)
    for name in filesystem.list_names(spark, staged):
        if name.startswith("part-"):
            filesystem.move(spark, f"{staged}/{name}", f"{folder}/{name}")
        elif "=" in name:
            _move_staged_files(spark, f"{staged}/{name}", f"{folder}/{name}")


def _overwrite(
    content: TableVersion,
    df: DataFrame,
    emptied: set[str],
    order: list[str],
    recluster: bool,
) -> None:
    if content.partition_by:
        sort_keys = [content.partition_by, *order]
        df = (
            warehouse.clustered(df, sort_keys)
            if recluster
            else df.sortWithinPartitions(*sort_keys)
        )
    write_parquet(df, content.folder, content.partition_by, overwrite_partitions=True)
    for name in emptied:
        empty_df = df.drop(content.partition_by).limit(0)
        write_parquet(empty_df, f"{content.folder}/{name}", overwrite_partitions=True)
