"""Scratch storage under ``spark.checkpoint.dir`` that survives executor loss."""

from __future__ import annotations

import contextlib
import tempfile
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paxledger.session import setting
from paxledger.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[contextlib.ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paxledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new shared folder that is removed when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return folder.path


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextlib.contextmanager
def releasing_stored() -> Iterator[None]:
    """Release all results materialized within this context when it exits.

    Streaming jobs need this because they cannot defer cleanup until the application exits.
    """
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


class MaterializedResult:
    """An intermediate result, written to the shared folder to truncate its lineage.

    ``rows`` reads it back. Unlike ``checkpoint()``, files give the planner accurate size
    statistics, so it broadcasts the result only when it is small and can split skewed joins
    against it. Upstream shuffle files are freed immediately, not at the next garbage collection.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "stored")
        self._folder.remove_at_exit()
        if cleanup := _cleanup.get():
            cleanup.callback(self.release)
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(self._folder.path, mode="append")
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the files. DataFrames derived from ``rows`` can no longer be evaluated."""
        self._folder.remove()

    def replaced_by(self, rows: DataFrame) -> MaterializedResult:
        """Materialize the next iteration's result, then release this one."""
        next_result = MaterializedResult(rows)
        self.release()
        return next_result
