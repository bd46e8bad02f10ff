"""Tests for streaming jobs with late, duplicate and out-of-order rows and mid-batch failures."""

import datetime as dt
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from paxledger import schemas
from paxledger.functions.times import DateRange
from paxledger.jobs import loads, reporting
from paxledger.jobs.backfill import backfill
from paxledger.schemas import BOOKINGS
from paxledger.sources import filesystem, table_changes, warehouse
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.replay import create_stream_source
from paxledger.sources.versioned import PeriodPartitioning
from paxledger.streaming import events, monitors, reports
from paxledger.streaming.ingest import load_new_files, summarize_loaded_files
from tests.builders import (
    AIRPORTS,
    at,
    booking,
    write_stream_file,
    event_line,
    make_df,
    product,
    write_lines,
)
from tests.compare import assert_same_rows, to_tuples
from tests.failures import stopped_at

JUNE_1 = dt.date(2019, 6, 1)


@pytest.fixture
def run_in_turn(spark, tmp_path):
    """Return a runner that restarts a streaming job for each input batch.

    The last batch fails once, before write number ``fail_on_write`` commits, and is then retried.
    """

    def run(job, table, batches, *lookups, fail_on_write=1):
        def run_to_completion():
            source = FileStreamSource(str(tmp_path / "inbox"))
            return job(spark, source, str(tmp_path / "job"), *lookups).when_finished()

        for rows in batches[:-1]:
            write_stream_file(tmp_path / "inbox", table, rows)
            run_to_completion()
        write_stream_file(tmp_path / "inbox", table, batches[-1])
        with stopped_at(filesystem, "make_marker", call=fail_on_write):
            run_to_completion()
        return run_to_completion()

    return run


def line(line_id, text, received_at="2019-05-01 10:00"):
    return {
        "line_id": line_id,
        "file_name": "f",
        "received_at": at(received_at),
        "raw_line": text,
    }


def event(event_id, event_time, **overrides):
    return {
        "event_id": event_id,
        "record_id": 1,
        "event_time": at(event_time),
    } | overrides


def test_each_file_is_loaded_exactly_once(spark, database, tmp_path):
    table = f"{database}.bookings"
    input_dir = tmp_path / "inbox"
    warehouse.create_table(spark, table, BOOKINGS)

    def load():
        load_new_files(spark, str(input_dir), table, str(tmp_path / "checkpoint"))

    write_lines(input_dir / "a 1+1.json", [event_line(), event_line(), ""])
    load()
    os.utime(
        write_lines(input_dir / "years-late.json", [event_line(), "{"]), (10**9, 10**9)
    )
    with stopped_at(table_changes, "append_once", call=2):
        load()
    write_lines(input_dir / "rejects.json", ["{"])
    load()
    files = set(spark.table(table).inputFiles())
    load()

    event_time = booking()["event_time"]
    assert set(spark.table(table).inputFiles()) == files
    assert_same_rows(
        summarize_loaded_files(spark, table),
        [
            ("a 1+1.json", 3, 1, 2, event_time, event_time),
            ("years-late.json", 2, 1, 1, event_time, event_time),
            ("rejects.json", 1, 1, 0, None, None),
        ],
    )


def test_batch_load_stream_backfill_and_report_share_one_table(
    spark, database, tmp_path
):
    def make_arrivals_line(*days):
        return event_line(
            productsList=[product(arrivalDate=f"2019-{day}T00:00:00Z") for day in days]
        )

    def count_passengers(start, end):
        return sum(
            row[3]
            for row in to_tuples(reporting.run_report(spark, *tables, start, end))
        )

    table, _ = tables = f"{database}.bookings", f"{database}.airports"
    loads.set_up_warehouse(spark, *tables)
    warehouse.overwrite_table(
        tables[1], make_df(spark, "airports", AIRPORTS), schemas.AIRPORTS
    )
    history_path = write_lines(
        tmp_path / "history", [make_arrivals_line("04-15", "05-15"), "old"]
    )
    loads.load_table(spark, loads.booking_feed(), history_path, table)

    write_lines(
        tmp_path / "inbox" / "live",
        [make_arrivals_line("04-15", "05-15", "05-25", "06-15"), "new"],
    )
    ingest_args = spark, str(tmp_path / "inbox"), table, str(tmp_path / "checkpoint")
    with stopped_at(filesystem, "move", call=2):
        load_new_files(*ingest_args)
    with stopped_at(table_changes, "append_once", call=2):
        load_new_files(*ingest_args)
    load_new_files(*ingest_args)
    assert (
        count_passengers("20190101", "20191231"),
        count_passengers("20190501", "20190531"),
    ) == (6, 3)
    assert_same_rows(
        spark.table(f"{table}_error").select("raw_line"), [("old",), ("new",)]
    )

    backfill(spark, table, history_path, DateRange.parse("20190510", "20190520"))
    assert (
        count_passengers("20190101", "20191231"),
        count_passengers("20190501", "20190531"),
    ) == (5, 2)
    assert to_tuples(summarize_loaded_files(spark, table))[0][:4] == ("live", 2, 1, 3)
    # Corrupt the other months' files to verify partition pruning: reading them would now fail.
    for path in spark.table(table).inputFiles():
        if "2019-05" not in path:
            Path(urlparse(path).path).write_bytes(b"not Parquet")
    assert count_passengers("20190501", "20190531") == 2


@pytest.mark.parametrize("files", [1, 12])
def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path, files):
    for _ in range(files):
        write_stream_file(
            tmp_path / "bookings.parquet", "bookings", [booking()] * (120 // files)
        )
    source = create_stream_source(spark, str(tmp_path), "bookings")
    batch_sizes = []
    query = source.start(
        source.rows(spark, BOOKINGS.schema),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "checkpoint"),
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 120)


def test_polling_job_publishes_while_running(spark, tmp_path):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_lines(tmp_path / "inbox" / "first.json", ["{"])
    source = FileStreamSource(str(tmp_path / "inbox"), "text", poll_every="1 second")
    job = monitors.live_line_outcomes(spark, source, str(tmp_path / "job"))
    try:
        job.query.processAllAvailable()
        assert_same_rows(
            job.read().select("outcome", "line_count"), [("Invalid json", 1)]
        )
        assert job.query.isActive
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    finally:
        job.query.stop()


def test_destination_report(spark, run_in_turn, tmp_path):
    batches = [[line(1, event_line())], [line(2, event_line()), line(3, "{")]]
    airports_df = make_df(spark, "airports", AIRPORTS)
    report_df = run_in_turn(
        reports.live_destination_report,
        "booking_lines",
        batches,
        airports_df,
        fail_on_write=2,
    )
    assert_same_rows(report_df, [("Summer", "Saturday", "Japan", 2)])
    rejects_df = reports.open_report_rejects(spark, str(tmp_path / "job")).read()
    assert_same_rows(rejects_df, [(3, "f", "{", "Invalid json")])


def test_daily_board(spark, run_in_turn):
    to_peru = booking(destination_airport="LIM", arrival_date="2019-06-01 12:00")
    airports_df = make_df(spark, "airports", AIRPORTS)
    batches = [[booking()], [to_peru] * 2]
    board_df = run_in_turn(reports.live_daily_board, "bookings", batches, airports_df)
    assert_same_rows(board_df, [(JUNE_1, "Peru", 2, "Japan", 1)])


def test_daily_arrivals(spark, run_in_turn):
    cancelled = {"booking_status": "CANCELLED", "event_time": "2019-05-02"}
    batches = [
        [booking(**cancelled), booking(uci="P2"), booking(uci="P3")],
        [booking(), booking(uci="P2", **cancelled), booking(uci="P3")],
    ]
    airports_df = make_df(spark, "airports", AIRPORTS)
    counts_df = run_in_turn(
        reports.live_daily_arrivals, "bookings", batches, airports_df, fail_on_write=2
    )
    assert_same_rows(counts_df, [(JUNE_1, "Japan", 1)])


def test_line_outcomes(run_in_turn):
    batches = [[line(5, event_line()), line(9, "", "2020-01-01")], [line(2, "")]]
    assert_same_rows(
        run_in_turn(monitors.live_line_outcomes, "booking_lines", batches),
        [
            (dt.date(2019, 5, 1), "accepted", 1, 0.5, 5),
            (dt.date(2019, 5, 1), "Invalid json", 1, 0.5, 2),
            (dt.date(2020, 1, 1), "Invalid json", 1, 1.0, 9),
        ],
    )


def test_activity(run_in_turn):
    batches = [
        [booking(event_time="2020-01-01 06:00")],
        [booking(event_time="2020-01-01 05:59:59.999999", booking_status="cancelled")],
    ]
    assert_same_rows(
        run_in_turn(monitors.live_activity, "bookings", batches),
        [
            (at("2019-12-31 06:00"), "KL", 1, 0, 1),
            (at("2019-12-31 12:00"), "KL", 2, 1, 1),
            (at("2019-12-31 18:00"), "KL", 2, 1, 1),
            (at("2020-01-01 00:00"), "KL", 2, 1, 1),
            (at("2020-01-01 06:00"), "KL", 1, 1, 0),
        ],
    )


def test_event_deduplication_preserves_array_columns(run_in_turn):
    first = event(1, "2018-01-01", passengers=[None, {"uci": "P1"}])
    batches = [
        [first, first, event(2, None)],
        [event(3, "2020-01-01"), first, event(2, None)],
    ]
    distinct_df = run_in_turn(events.live_distinct_events, "booking_events", batches)
    assert_same_rows(
        distinct_df.select("event_id", "passengers.uci"),
        [(1, [None, "P1"]), (2, None), (3, None)],
    )


def test_quick_cancellations_handle_out_of_order_events(run_in_turn):
    cancelled = booking(booking_status="Cancelled", event_time="2019-05-01 09:00")
    times = [
        "2019-04-30 08:59:59.999999",
        "2019-04-30 09:00",
        "2019-05-01",
        "2019-05-01 09:00",
    ]
    confirmed = [booking(event_time=time) for time in times]
    batches = [[cancelled, confirmed[2]], [*confirmed, cancelled]]
    alerts_df = run_in_turn(
        events.live_quick_cancellations, "bookings", batches, fail_on_write=2
    )
    assert_same_rows(
        alerts_df.select("confirmed_at"), [(at(times[1]),), (at(times[2]),)]
    )


@pytest.mark.parametrize("grain", ["month", "day"])
def test_history_lookup_scans_only_boundary_partitions_of_batch(
    spark, monkeypatch, tmp_path, grain
):
    def process_batch(rows):
        write_stream_file(tmp_path / "inbox", "bookings", rows)
        source = FileStreamSource(str(tmp_path / "inbox"))
        return events.live_quick_cancellations(
            spark, source, str(tmp_path), grain
        ).when_finished()

    def make_cancellation(event_time, **overrides):
        return booking(booking_status="CANCELLED", event_time=event_time, **overrides)

    def spy_touched_by(partitioning, df, *timestamps):
        row_counts.append(df.count())
        return original_touched_by(partitioning, df, *timestamps)

    row_counts = []
    original_touched_by = PeriodPartitioning.touched_by
    monkeypatch.setattr(PeriodPartitioning, "touched_by", spy_touched_by)
    rows_with_nulls = [
        make_cancellation(None),
        booking(uci=None),
        make_cancellation("2019-05-01 10:00", uci=None),
    ]
    history_rows = [
        booking(event_time="2019-02-28 09:00"),
        booking(),
        make_cancellation("2019-08-01 08:00"),
    ]
    interior_rows = [booking(), *[make_cancellation("2019-05-01 10:00")] * 2]
    boundary_rows = [
        make_cancellation("2019-03-01 09:00"),
        booking(event_time="2019-07-31 09:00"),
    ]
    process_batch([booking(departure_date=None)])
    process_batch(history_rows + rows_with_nulls)
    alerts_df = process_batch(interior_rows + boundary_rows + rows_with_nulls)

    assert_same_rows(
        alerts_df.select("uci", "confirmed_at", "cancelled_at"),
        [
            ("P1", at("2019-02-28 09:00"), at("2019-03-01 09:00")),
            ("P1", at("2019-05-01 09:00"), at("2019-05-01 10:00")),
            ("P1", at("2019-07-31 09:00"), at("2019-08-01 08:00")),
        ],
    )
    assert row_counts == [0, 0, len(boundary_rows)]


def test_late_event_merges_sessions_across_month_boundary(run_in_turn):
    batches = [
        [
            event(1, "2019-04-30 23:30"),
            event(2, "2019-05-01 00:30"),
            event(3, "2019-05-01 01:01"),
        ],
        [event(4, "2019-05-01 00:00"), event(2, "2019-05-01 00:30"), event(5, None)],
    ]
    assert_same_rows(
        run_in_turn(
            events.live_edit_sessions, "booking_events", batches, fail_on_write=2
        ),
        [
            (1, at("2019-04-30 23:30"), at("2019-05-01 00:30"), 3, 2),
            (1, at("2019-05-01 01:01"), at("2019-05-01 01:01"), 1, 3),
        ],
    )
