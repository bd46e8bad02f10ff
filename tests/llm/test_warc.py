"""Tests for WARC reading and writing, using synthetic archives and corruption."""

import gzip
import hashlib
import io
import itertools
import random

import pytest

from paxledger.llm.warc import (
    select_corrupt_ranges,
    read_archives,
    select_valid_records,
    write_archives,
)
from paxledger.llm.warc_format import CorruptRange, Record, format_record, scan_records
from tests.compare import assert_same_rows
from tests.llm.samples import random_text, with_conflicting_columns

PLAIN_AND_GZIPPED = pytest.mark.parametrize("gzip_level", [None, 1])


def record(block, gzip_level=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01",
    }
    return format_record(headers, block, gzip_level)


def read_entries(content, max_bytes=10**6):
    return list(scan_records(io.BytesIO(content), max_bytes))


def get_record_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@PLAIN_AND_GZIPPED
def test_random_corruption_preserves_unaffected_records(gzip_level):
    rng = random.Random(0)
    blocks = [
        f"{random_text(rng, 60)}\r\n\r\nWARC/1.1\r\n\x1f{n}".encode() for n in range(8)
    ]
    for _ in range(400):
        parts, corrupt_indices = [
            record(block, gzip_level) for block in blocks
        ], rng.sample(range(8), 2)
        for index in corrupt_indices:
            offset = rng.randrange(len(parts[index]))
            num_deleted = rng.choice([0, 1, 30, 9999])
            junk = rng.randbytes(rng.choice([0, 1, 40, 20_000]))
            parts[index] = (
                parts[index][:offset] + junk + parts[index][offset + num_deleted :]
            )
        entries = read_entries(b"".join(parts))
        intact = {
            block for index, block in enumerate(blocks) if index not in corrupt_indices
        }
        assert intact <= set(get_record_blocks(entries)) <= set(blocks)
        end_offsets = list(itertools.accumulate(entry.length for entry in entries))
        assert [entry.offset for entry in entries] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == sum(map(len, parts))


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "block digest differs"),
        (
            record(b"abc").replace(b"th: 3", b"th: 5"),
            "record does not end at its content length",
        ),
        (record(b"abc").replace(b"th: 3", b"th: 99999"), "record is cut short"),
        (record(b"abc").replace(b"th: 3", b"th: -3"), "content length is not a number"),
        (record(b"abc").replace(b"WARC-Date", b"Other"), "header lacks warc-date"),
        (record(b"abc", 1)[:-8] + bytes(8), "gzip member is corrupt"),
        (record(bytes(2 * 10**6), 1), "gzip member inflates to over 1000000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_offset_length_and_reason(damaged, problem):
    first, corrupt_range, last = read_entries(
        record(b"first") + damaged + record(b"last", 1)
    )
    assert (first.block, corrupt_range, last.block) == (
        b"first",
        CorruptRange(first.length, len(damaged), problem),
        b"last",
    )


def test_recovers_from_corruption_in_single_member_gzip_file():
    entries = read_entries(gzip.compress(record(b"a") + b"junk" + record(b"b")))
    assert get_record_blocks(entries) == [b"a", b"b"]
    assert entries[1].problem.startswith("no version line, in inflated bytes")


@PLAIN_AND_GZIPPED
def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path, gzip_level):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>WARC/1.1\r\n\r\n</p>" * 1_000_000
    rows = [
        *[
            (1, "http://a/\r\nWARC-Type: x", large_html),
            (None, "", large_html),
            *[(3, None, large_html)] * 2,
        ],
        *[
            (4, "http://é", small_html),
            (5, "u", small_html),
            (6, "u", None),
            (7, "u", ""),
            (8, "u", huge_html),
        ],
    ]
    output_dir = str(tmp_path / "100% new")
    input_df = with_conflicting_columns(pages(spark, rows), "payload", "response")
    archives = write_archives(
        input_df, output_dir, gzip_level=gzip_level, archive_bytes=700
    ).collect()
    assert len(archives) > 3 and sum(row.records for row in archives) == len(rows)

    actual = read_archives(spark, output_dir).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", None, "3")
            if page_id in (1, None)
            else ("response", payload, None)
        )
        sha1 = hashlib.sha1(payload).hexdigest()
        expected.append((page_id and str(page_id), len(payload), sha1, *record_fields))
    assert_same_rows(
        [
            (
                row.headers.get("page-id"),
                row.payload_bytes,
                row.payload_digest,
                row.record_type,
            )
            + (row.payload, row.headers.get("refers-to-page-id"))
            for row in actual
        ],
        expected,
    )
    by_page_id = {row.headers.get("page-id"): row for row in actual}
    assert (
        by_page_id["1"].headers["warc-refers-to"]
        == by_page_id["3"].headers["warc-record-id"]
    )
    assert by_page_id["1"].target_uri == "http://a/%0D%0AWARC-Type:%20x"


def test_read_archives_recovers_later_records_and_reports_corrupt_ranges(
    spark, tmp_path
):
    valid_record = record(b"good", 1)
    (tmp_path / "damaged.warc.gz").write_bytes(
        valid_record + valid_record[5:] + valid_record + valid_record[:-3]
    )
    (tmp_path / "empty.warc").touch()
    entries_df = read_archives(spark, str(tmp_path))
    size = len(valid_record)
    assert_same_rows(
        select_valid_records(entries_df).select("offset", "payload"),
        [(0, b"good"), (2 * size - 5, b"good")],
    )
    assert_same_rows(
        select_corrupt_ranges(entries_df).drop("path"),
        [
            (size, size - 5, "no version line"),
            (3 * size - 5, size - 3, "gzip member is cut short"),
        ],
    )


def test_accepts_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))
