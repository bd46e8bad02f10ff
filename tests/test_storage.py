"""Tests for versioned tables, scratch storage, and the merge jobs built on them."""

import contextlib
import datetime as dt
import types
from pathlib import Path

import pytest

from paxledger.jobs.daily_arrivals import DailyArrivals
from paxledger.jobs.merges import AirportDimension, LatestLegs
from paxledger.schemas import BOOKINGS
from paxledger.session import setting
from paxledger.sources import filesystem
from paxledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    MaterializedResult,
    releasing_stored,
    get_shared_folder,
)
from paxledger.sources.versioned import (
    BUCKET_BYTES_SETTING,
    AppendOnlyTable,
    PeriodPartitioning,
    SnapshotTable,
)
from tests.builders import (
    AIRPORTS,
    airport,
    airport_line,
    booking,
    make_df,
    make_raw_lines_df,
)
from tests.compare import assert_same_rows, to_tuples
from tests.failures import stopped_at


def ids(df):
    return sorted(row.uci for row in df.collect())


def test_append_only_table_ignores_uncommitted_and_duplicate_versions(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(0, spark.range(1))
    with stopped_at(filesystem, "make_marker"):
        table.append(1, spark.range(1, 2))
    assert to_tuples(table.read()) == [(0,)]
    table.append(1, spark.range(1, 2))
    table.append(1, spark.range(5))
    assert_same_rows(
        AppendOnlyTable(spark, str(tmp_path), "id bigint").read(), [(0,), (1,)]
    )
    assert (to_tuples(table.read(before=1)), to_tuples(table.read_since(1))) == (
        [(0,)],
        [(1,)],
    )


def test_compaction_limits_directory_count(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", keys=["id"])
    for version in range(60):
        table.append(version, spark.range(version, version + 1, numPartitions=1))
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 10
    assert_same_rows(table.read(), [(number,) for number in range(60)])
    assert len(list(tmp_path.iterdir())) <= 20


@pytest.mark.parametrize("bucket_bytes", [1000, 10**9])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, set_conf, tmp_path, bucket_bytes
):
    def open_table():
        return AppendOnlyTable(spark, str(tmp_path), "id bigint", keys=["id"])

    for version in range(8):
        open_table().append(version, spark.range(version, version + 1, numPartitions=1))
    set_conf(BUCKET_BYTES_SETTING, bucket_bytes)
    with stopped_at(filesystem, "make_marker"):
        open_table().append(8, spark.range(8, 9))
    assert_same_rows(open_table().read(), [(number,) for number in range(8)])
    open_table().append(8, spark.range(8, 9))
    assert_same_rows(open_table().read(), [(number,) for number in range(9)])
    assert_same_rows(open_table().matching(spark.range(6, 20), before=8), [(6,), (7,)])
    assert len(open_table().superseded()) == 9


def test_snapshot_overwrites_and_clears_individual_partitions(spark, tmp_path):
    table = SnapshotTable(
        spark, str(tmp_path), BOOKINGS.schema, PeriodPartitioning("arrival_date", "day")
    )
    arrivals = {"kept": None, "replaced": "2019-05-01", "emptied": "2019-05-02"}
    rows = [booking(uci=uci, arrival_date=day) for uci, day in arrivals.items()]
    table.publish(0, make_df(spark, "bookings", rows))
    update_df = make_df(
        spark, "bookings", [booking(uci="new", arrival_date="2019-05-01 23:00")]
    )
    table.publish(1, update_df, covered=[dt.date(2019, 5, 2)])
    assert ids(table.read()) == ["kept", "new"]
    assert ids(table.read(before=1, periods=table.periods() - {None})) == [
        "emptied",
        "replaced",
    ]


def test_snapshot_cleanup_removes_only_old_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(0, spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 7):
        table.publish(version, spark.range(version, version + 1))
    assert table.versions() == [0, 3, 4, 5, 6]
    assert table.superseded()[0].startswith(f"{tmp_path}/version-0-0-")
    assert to_tuples(table.read()) == [(6,)]


def test_removing_managed_folder_preserves_siblings(spark, tmp_path):
    folders = [filesystem.ManagedFolder(spark, str(tmp_path), "same") for _ in range(2)]
    for folder in folders:
        filesystem.make_marker(spark, f"{folder.path}/file")
    folders[0].remove()
    assert [filesystem.exists(spark, folder.path) for folder in folders] == [
        False,
        True,
    ]


def test_materialized_result_stays_in_shared_folder_until_released(spark):
    outer_result = MaterializedResult(spark.range(2))
    with releasing_stored():
        scoped_result = MaterializedResult(spark.range(3))
        paths = [
            filesystem.qualify_path(spark, uri)
            for uri in scoped_result.rows.inputFiles()
        ]
        assert scoped_result.rows.count() == 3
    assert all(
        path.startswith(filesystem.qualify_path(spark, get_shared_folder(spark)))
        for path in paths
    )
    assert not any(filesystem.exists(spark, path) for path in paths)
    assert outer_result.rows.count() == 2


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(key)
    with contextlib.ExitStack() as first, contextlib.ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(setting(spark, key, "TIMESTAMP_MILLIS"))
        first.close()
        assert spark.conf.get(key) == "TIMESTAMP_MILLIS"
    assert spark.conf.get(key) == original_value


def test_cluster_requires_configured_shared_folder():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)
    session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("method", [LatestLegs.merge, LatestLegs.merge_with_changes])
def test_leg_merges_are_atomic_idempotent_and_order_independent(
    spark, tmp_path, method
):
    undated = booking(uci="undated", departure_date=None)
    cancelled = booking(booking_status="CANCELLED", event_time="2019-05-02")

    def merge_batch(batch_no, *rows):
        batch_df = make_df(
            spark, "booking_updates", [row | {"batch_no": batch_no} for row in rows]
        )
        return method(LatestLegs(spark, str(tmp_path)), batch_df)

    legs = LatestLegs(spark, str(tmp_path))
    merge_batch(0, booking(), booking(age=None), undated)
    with stopped_at(filesystem, "make_marker"):
        merge_batch(2, cancelled)
    assert_same_rows(legs.read(), [(*booking().values(), 0), (*undated.values(), 0)])

    for batch_no in (2, 1, 2):
        version = merge_batch(batch_no, cancelled, booking())
    assert_same_rows(legs.read(), [(*cancelled.values(), 1), (*undated.values(), 0)])
    if method is LatestLegs.merge_with_changes:
        assert legs.changes.read_since(version).isEmpty()


def test_airport_merge_is_atomic_and_idempotent(spark, tmp_path):
    updated_airport = AIRPORTS[0] | {"city": "Haarlemmermeer", "timezone_string": None}
    rows = [AIRPORTS[0], updated_airport, AIRPORTS[1], airport(9, "NEW", "Peru", None)]
    lines_df = make_raw_lines_df(spark, [*map(airport_line, rows), "3,cut short"])
    dimension = AirportDimension(spark, str(tmp_path))
    dimension.merge(make_df(spark, "airports", AIRPORTS[:3] * 2))

    with stopped_at(SnapshotTable, "publish"):
        dimension.merge_lines(lines_df)
    assert_same_rows(dimension.read(), [tuple(row.values()) for row in AIRPORTS[:3]])

    dimension.merge_lines(lines_df)
    assert_same_rows(
        dimension.last_changes().select("airport_id", "change_type", "changed_columns"),
        [
            (1, "updated", "city,timezone_string"),
            (2, "unchanged", None),
            (3, "retained", None),
            (9, "inserted", None),
        ],
    )
    assert to_tuples(dimension.last_rejects()) == [
        (4, "3,cut short", "city is not a string")
    ]
    merged_rows = to_tuples(dimension.read())
    dimension.merge_lines(lines_df)
    assert_same_rows(dimension.read(), merged_rows)


def test_daily_arrivals_apply_reschedules_and_cancellations_after_failure(
    spark, tmp_path: Path
):
    def apply_batch(*rows):
        arrivals = DailyArrivals(
            spark, str(tmp_path), make_df(spark, "airports", AIRPORTS)
        )
        arrivals.apply(make_df(spark, "bookings", rows))
        return to_tuples(arrivals.read())

    assert apply_batch(booking(), booking(), booking(uci="P2")) == [
        (dt.date(2019, 6, 1), "Japan", 2)
    ]
    with stopped_at(SnapshotTable, "publish"):
        apply_batch(booking(booking_status="CANCELLED", event_time="2019-05-02"))
    rescheduled = booking(
        uci="P2", event_time="2019-05-02", arrival_date="2019-05-31 12:00"
    )
    for _ in range(2):
        assert apply_batch(rescheduled, booking()) == [
            (dt.date(2019, 5, 31), "Japan", 1)
        ]
