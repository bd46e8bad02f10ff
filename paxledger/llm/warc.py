"""Write pages to WARC archives, and read archives with recovery from corruption.

Tasks stream files through PyArrow's file systems, so an archive is never loaded fully into memory.
Shared local directories, HDFS, S3, GCS and Azure are supported.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.llm.records import KEY, LONG_MIN, Records, original_id
from paxledger.llm.tasks import Columns, map_partitions
from paxledger.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    format_sha1_digest,
    scan_records,
)
from paxledger.operators.joins import join_group_aggregates
from paxledger.sources import filesystem
from paxledger.sources.scratch import MaterializedResult

PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_HEADER = "Refers-To-Page-ID"

_ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, problem string, record_type string,"
    " target_uri string, headers map<string, string>, payload binary, payload_bytes bigint,"
    " payload_digest string"
)
# The standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 10**9,
    gzip_level: int | None = 1,
    captured_at: dt.datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new or empty folder.

    Returns each archive's ``path`` and its number of ``records``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits that refer to it. Duplicate rows produce identical records with the
    same record id. Page ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers, which
    are omitted for null ids. A missing URL is written as ``about:blank``, and characters not
    allowed in a URI are percent-encoded.

    Output rolls over to a new archive after ``archive_bytes``. Each archive gets its final name
    only once complete, and retried tasks reuse the same names, so readers never see partial or
    duplicate archives.

    Each page is a single record regardless of size. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    records = Records(pages, id_col, html_col, null_id=LONG_MIN)
    url = records.column(url_col).cast("string")
    payloads_df = records.rows.select(
        "id",
        records.variant_by("variant", url).alias("variant"),
        original_id(null_id=LONG_MIN).alias("page_id"),
        url.cast("binary").alias("url"),
        F.coalesce("body", F.lit("")).cast("binary").alias("payload"),
    )
    output_df = (
        payloads_df.join(_find_revisits(payloads_df, min_revisit_bytes), KEY, "left")
        .withColumns(
            {"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")}
        )
        .withColumn("refers_to", original_id(F.col("response"), LONG_MIN))
        .sortWithinPartitions(*KEY)
    )
    date = f"{(captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write, filesystem.qualify_path(spark, folder), date, gzip_level, archive_bytes
    )
    return MaterializedResult(
        map_partitions(output_df, write_partition, "path string, records bigint")
    ).rows


def read_archives(
    spark: SparkSession, path: str | list[str], *, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read a file, folder or glob, returning one row per valid record or corrupt byte range.

    Each record's gzip checksum, version line, header syntax, length and block digest are validated.
    On failure, the reader scans ahead to the next valid gzip member or record, so records after the
    corruption are recovered. The skipped bytes are quarantined as a row with their ``path``,
    ``offset``, ``length`` and ``problem``; see ``select_valid_records`` and
    ``select_corrupt_ranges``.

    Header names are lowercased. A revisit has no ``payload`` but carries the size and SHA-1 of the
    payload it refers to. A record or gzip member whose uncompressed size exceeds
    ``max_record_bytes`` is quarantined. Empty files produce no rows. Each archive is read by a
    single task.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path")
    )
    return map_partitions(
        files, partial(_read_archive_files, max_record_bytes), _ENTRY_SCHEMA
    )


def select_valid_records(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("problem").isNull()).drop("problem")


def select_corrupt_ranges(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("problem").isNotNull()).select(
        "path", "offset", "length", "problem"
    )


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the key of each revisit record and the key of the ``response`` it refers to."""
    payload_hashes = MaterializedResult(
        df.filter(F.octet_length("payload") >= min_bytes).select(
            F.struct(*KEY).alias("record"),
            F.unhex(F.sha2("payload", 256)).alias("content"),
        )
    )
    duplicate_groups = MaterializedResult(
        payload_hashes.rows.groupBy("content")
        .agg(F.max("record").alias("response"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    revisits = payload_hashes.replaced_by(
        join_group_aggregates(
            payload_hashes.rows, duplicate_groups.rows, "content", "copies"
        )
        .filter(F.col("record") != F.col("response"))
        .select("record.*", "response")
        .distinct()
    )
    duplicate_groups.release()
    return revisits.rows


def _located(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _make_record_id(key: dict) -> str:
    name = f"page:{key['id']}:{key['variant']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page(page: dict, date: str, gzip_level: int | None) -> bytes:
    response_key = page["response"]
    headers = {
        "WARC-Type": "revisit" if response_key else "response",
        "WARC-Record-ID": _make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(page["sha1"]),
        "WARC-Profile": response_key and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": response_key and _make_record_id(response_key),
        PAGE_ID_HEADER: page["page_id"],
        REFERS_TO_PAGE_HEADER: page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % page["size"] + (b"" if response_key else page["payload"])
    return format_record(headers, block, gzip_level)


def _write(
    folder: str,
    date: str,
    gzip_level: int | None,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, root = _located(folder)
    pages = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    records = (_format_page(page, date, gzip_level) for page in pages)
    suffix = "warc" if gzip_level is None else "warc.gz"
    for archive_index, first_record in enumerate(records):
        name = f"pages-{TaskContext.get().partitionId():06}-{archive_index:04}.{suffix}"
        # Readers skip files whose names start with a dot.
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        count = size = 0
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(record)
                count, size = count + 1, size + len(record)
                if size >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield [[f"{folder}/{name}"], [count]]


def _read_archive_files(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for path in itertools.chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        fs, fs_path = _located(path)
        rows, buffered_bytes = [], 0
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as archive:
            for entry in scan_records(archive, max_bytes):
                rows.append(
                    (path, entry.offset, entry.length, *_extract_entry_fields(entry))
                )
                buffered_bytes += entry.length + (
                    len(entry.block) if isinstance(entry, Record) else 0
                )
                if buffered_bytes >= _BUFFER_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows, strict=True))


def _extract_entry_fields(entry: Record | CorruptRange) -> tuple:
    if isinstance(entry, CorruptRange):
        return entry.problem, None, None, None, None, None, None
    headers = entry.headers
    return (
        None,
        headers["warc-type"],
        headers.get("warc-target-uri"),
        headers,
        *entry.content(),
    )
