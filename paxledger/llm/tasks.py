"""Helpers for running NumPy code on Arrow batches inside Spark tasks.

Each helper adds one Python step to a stage and feeds it slices of a few megabytes, so worker
memory usage is independent of partition size.
"""

from __future__ import annotations

import functools
import io
import math
import pickle
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxledger.sources import filesystem
from paxledger.sources.scratch import create_scratch_folder

# One Arrow array, NumPy array or list for each column of a batch.
Columns = Sequence[Any]
Summary = TypeVar("Summary")

_SLICE_BYTES = 2 * 1024 * 1024
_PARTITIONS_PER_SUMMARY = 8
_SUMMARIES_PER_MERGE = 32
_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make the package importable on executors, so workers keep their caches between tasks."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    scratch_dir = create_scratch_folder(spark, _PACKAGE)
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    filesystem.write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batch slices."""
    ship_package_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice."""
    return map_partitions(df, functools.partial(map, func), schema)


def add_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], added_schema: str
) -> DataFrame:
    """Append the columns computed by ``func``, replacing existing columns of the same name."""
    ship_package_to_executors(df.sparkSession)
    fields = StructType.fromDDL(added_schema)
    arrow_schema = to_arrow_schema(fields)
    passthrough_cols = [name for name in df.columns if name not in arrow_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            computed = pa.RecordBatch.from_arrays(
                list(func(batch)), schema=arrow_schema
            )
            columns = [*batch.select(passthrough_cols).columns, *computed.columns]
            yield pa.RecordBatch.from_arrays(
                columns, names=[*passthrough_cols, *arrow_schema.names]
            )

    return df.mapInArrow(
        process_partition, StructType([*df.select(*passthrough_cols).schema, *fields])
    )


def map_shards(
    df: DataFrame,
    tasks: int,
    order: Sequence[Column | str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by ``shard``, sort each partition by ``order`` and stream it through ``func``."""
    partitioned_df = df.repartitionById(tasks, (F.col("shard") % tasks).cast("int"))
    return map_partitions(partitioned_df.sortWithinPartitions(*order), func, schema)


def tree_aggregate(
    df: DataFrame,
    summarise_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    empty: Summary,
) -> Summary:
    """Reduce all rows to one summary of bounded size.

    Each task aggregates only a few partitions, which keeps retries cheap. Partial summaries are
    merged in a tree, so no process receives more than a few dozen of them.
    """

    def merge_summaries(summaries: Iterable[Summary]) -> Iterator[Columns]:
        yield [[pickle.dumps(functools.reduce(merge, summaries, empty))]]

    def merge_pickled_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return merge_summaries(
            pickle.loads(blob) for batch in batches for blob in batch[0].to_pylist()
        )

    num_partitions = df.rdd.getNumPartitions() or 1
    schema = "summary binary"
    num_tasks = max(
        min(core_count(df), num_partitions),
        math.ceil(num_partitions / _PARTITIONS_PER_SUMMARY),
    )
    partial_df = map_partitions(
        df.coalesce(num_tasks),
        lambda it: merge_summaries(map(summarise_batch, it)),
        schema,
    )
    while num_tasks > _SUMMARIES_PER_MERGE:
        num_tasks = math.ceil(num_tasks / _SUMMARIES_PER_MERGE)
        partial_df = map_partitions(
            partial_df.repartition(num_tasks), merge_pickled_summaries, schema
        )
    return functools.reduce(
        merge, (pickle.loads(row[0]) for row in partial_df.collect()), empty
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts = np.unique(np.cumsum(row_sizes) // _SLICE_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
