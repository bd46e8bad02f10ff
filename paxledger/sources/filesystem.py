"""File operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_paths(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in list_names(spark, folder)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically."""
    with _open_atomic_write(spark, path) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target`` atomically."""
    fs, source_path = _get_fs_and_path(spark, source)
    with (
        contextlib.closing(fs.open(source_path)) as input_stream,
        _open_atomic_write(spark, target) as output_stream,
    ):
        input_stream.transferTo(output_stream)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@contextlib.contextmanager
def _open_atomic_write(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield an output stream to a hidden temporary file that replaces ``path`` on success."""
    fs, target = _get_fs_and_path(spark, qualify_path(spark, path))
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{target.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    # Skip the local checksum sidecar file, which cannot be renamed atomically with the data file.
    write_fs = fs.getRawFileSystem() if target.toUri().getScheme() == "file" else fs
    try:
        with contextlib.closing(write_fs.create(temp_path)) as stream:
            yield stream
        if not fs.rename(temp_path, target):
            _rename_with_overwrite(spark, temp_path, target)
    finally:
        fs.delete(temp_path, False)


def _rename_with_overwrite(
    spark: SparkSession, source: JavaObject, target: JavaObject
) -> None:
    """Rename through ``FileContext``, which HDFS requires for an atomic overwrite."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


class ManagedFolder:
    """A uniquely named folder owned by this run. A run may only delete folders that it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._located = _get_fs_and_path(spark, self.path)

    @contextlib.contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        with contextlib.ExitStack() as cleanup:
            cleanup.callback(self.remove)
            yield
            cleanup.pop_all()

    def remove(self) -> None:
        self._filesystem.delete(self._located, True)
        self._filesystem.cancelDeleteOnExit(self._located)

    def remove_at_exit(self) -> None:
        self._filesystem.mkdirs(self._located)
        self._filesystem.deleteOnExit(self._located)
