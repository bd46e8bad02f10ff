"""Tests for erasing passengers from warehouse tables, using synthetic data."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from paxledger.jobs import erasure, loads
from paxledger.operators.joins import BROADCAST_BYTES_SETTING
from paxledger.schemas import BOOKINGS
from paxledger.sources import table_changes, warehouse
from tests.builders import at, booking, make_df, make_raw_lines_df, version
from tests.compare import assert_same_rows
from tests.failures import stopped_at

REQUESTS = [
    (1, "gone", "2019-05-01 09:00", "Pseudonymise"),
    (2, "masked", "2019-04-01", "pseudonymise"),
    (3, "masked", None, "pseudonymise"),
    (4, "masked", "2019-01-01", "remove"),
    (5, "", None, "remove"),
    (6, "later", "2019-05-01 08:59:59", "remove"),
]


@pytest.fixture
def tables(spark, database):
    table_names = erasure.PassengerTables(
        *(f"{database}.{name}" for name in ("b", "events", "b_error"))
    )
    bookings = [
        *(booking(uci=uci, arrival_date="2019-01-15") for uci in ("later", "")),
        *[booking(uci="gone", arrival_date=None), booking(uci="other")],
        *(booking(uci="masked", event_time=f"2019-0{month}-01") for month in (1, 3, 5)),
    ]
    warehouse.write_clustered(
        table_names.bookings, make_df(spark, "bookings", bookings), BOOKINGS
    )
    group_event = version(1, 1, 1, ["other", "gone", None, "masked"])
    events = [group_event, group_event, version(2, 2, 1, ["gone"])]
    events.append(version(3, 3, 1) | {"passengers": None})
    erasure.store_events(table_names.events, make_df(spark, "booking_events", events))
    lines_df = make_raw_lines_df(
        spark, ["{'uci': 'gone'", '{"uci": "masked', '{"uci": "other", ""']
    )
    loads.quarantine(loads.booking_feed().check(lines_df), table_names.bookings)
    return table_names


def erase(spark, tables):
    columns = "erasure_id", "uci", "requested_at", "action"
    rows = [
        dict(zip(columns, (erasure_id, uci, at(time), action)))
        for erasure_id, uci, time, action in REQUESTS
    ]
    return erasure.erase(tables, make_df(spark, "erasure_requests", rows))


def assert_erased(spark, tables):
    assert_same_rows(
        spark.table(tables.bookings).select("uci"),
        [("later",), ("",), ("other",), ("ERASED-2",), ("ERASED-3",)],
    )
    assert_same_rows(
        spark.table(tables.events).select("event_id", "passengers.uci"),
        [*[(1, ["other", None, "ERASED-3"])] * 2, (2, []), (3, None)],
    )
    assert_same_rows(
        spark.table(tables.rejects), [('{"uci": "other", ""', "Invalid json")]
    )


def test_rewrites_only_affected_partitions_and_purges_ids_from_all_files(spark, tables):
    january_files = {
        path for path in spark.table(tables.bookings).inputFiles() if "2019-01" in path
    }
    assert erase(spark, tables) == []
    assert_erased(spark, tables)
    assert january_files and january_files < set(
        spark.table(tables.bookings).inputFiles()
    )
    database_dir = Path(
        urlparse(warehouse.resolve_table_root(spark, tables.bookings)).path
    ).parent
    contents = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in database_dir.rglob("*.parquet")
        ]
    )
    assert "other" in contents and "gone" not in contents and "masked" not in contents


def test_rerun_completes_interrupted_erasure_and_reports_stale_directories(
    spark, tables
):
    old_version_dir = warehouse.open_table(spark, tables.bookings).folder
    warehouse.write_clustered(tables.bookings, spark.table(tables.bookings), BOOKINGS)
    with stopped_at(table_changes, "_overwrite", call=2):
        erase(spark, tables)
    stale_dirs = erase(spark, tables)
    assert_erased(spark, tables)
    assert (
        len(stale_dirs) == 2
        and stale_dirs[0] == old_version_dir
        and "/events/_staging/" in stale_dirs[1]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_reclusters_partitions_only_after_shuffle(spark, set_conf, tables, shuffled):
    if shuffled:
        set_conf(BROADCAST_BYTES_SETTING, 0)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    with mock.patch.object(
        warehouse, "clustered", wraps=warehouse.clustered
    ) as clustered_spy:
        erase(spark, tables)
    assert_erased(spark, tables)
    assert clustered_spy.call_count == (2 if shuffled else 0)


def test_rewrite_preserves_sort_order_and_empties_fully_erased_partition(spark, tables):
    retained_rows = [
        booking(uci=f"P{n}", arrival_date=f"2019-05-{n * 11 % 28 + 1:02}")
        for n in range(50)
    ]
    retained_rows += [
        retained_rows[0],
        booking(uci=None),
        booking(destination_airport=None),
    ]
    erased_rows = [booking(uci="gone"), booking(uci="gone", arrival_date="2019-07-01")]
    warehouse.write_clustered(
        tables.bookings,
        make_df(spark, "bookings", retained_rows + erased_rows),
        BOOKINGS,
    )
    erase(spark, tables)

    bookings_df = spark.table(tables.bookings)
    assert_same_rows(
        bookings_df.select(*BOOKINGS.names),
        [tuple(row.values()) for row in retained_rows],
    )
    (may_file,) = (path for path in bookings_df.inputFiles() if "2019-05" in path)
    cluster_keys = pq.ParquetFile(urlparse(may_file).path).read(
        list(BOOKINGS.cluster_by)
    )
    sort_order = [(name, "ascending") for name in BOOKINGS.cluster_by]
    assert cluster_keys == cluster_keys.sort_by(sort_order, null_placement="at_start")
