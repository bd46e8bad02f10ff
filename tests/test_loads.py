"""Tests for table setup, full loads, exports, daily runs and backfills. Bad input is synthetic."""

import gzip
import itertools
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paxledger.cleaning.bookings import booking_issues
from paxledger.functions.times import DateRange
from paxledger.jobs import loads, reporting
from paxledger.jobs.backfill import backfill
from paxledger.jobs.daily_run import run_daily
from paxledger.jobs.issues import log_issues
from paxledger.plans.loading import create_warehouse_tables
from paxledger.schemas import BOOKINGS
from paxledger.sources import files, table_changes, warehouse
from paxledger.sources.dataset import read_table
from paxledger.sources.scratch import MaterializedResult
from tests.builders import (
    AIRPORTS,
    airport_line,
    booking,
    event_line,
    make_df,
    passenger,
    product,
    make_raw_lines_df,
    write_dataset,
    write_lines,
)
from tests.compare import assert_same_rows, to_tuples
from tests.failures import stopped_at


@pytest.fixture
def table(spark, database):
    loads.set_up_warehouse(spark, f"{database}.bookings", f"{database}.airports")
    return f"{database}.bookings"


def list_table_files(spark, table):
    return sorted(urlparse(uri).path for uri in spark.table(table).inputFiles())


def test_setup_records_constraints_and_rejects_invalid_rows(spark, tmp_path):
    bookings = [booking(), booking(), booking(age=None), booking(origin_airport="AMS ")]
    bookings.append(booking(uci=None))
    data_dir = write_dataset(tmp_path, bookings=bookings, airports=AIRPORTS)
    columns = {
        row[:2]: row[2:] for row in to_tuples(create_warehouse_tables(spark, data_dir))
    }
    assert len(columns) == 24
    assert all(description for *_, description in columns.values())
    assert columns["bookings", "age"][:-1] == (3, False, None, None, 2)
    assert columns["bookings", "operating_airline"][:-1] == (6, True, 2, None, 3)
    assert columns["bookings", "destination_airport"][:-1] == (8, False, 3, 2, 3)
    assert columns["airports", "iata"][:-1] == (5, False, 3, 1, 4)
    assert sum(required for _, required, *_ in columns.values()) == 12


def test_load_fails_when_table_is_missing(spark, database, tmp_path):
    path = write_lines(tmp_path / "feed.json", [event_line()])
    with pytest.raises(warehouse.MissingTableError):
        loads.load_table(spark, loads.booking_feed(), path, f"{database}.bookings")
    assert not spark.catalog.tableExists(f"{database}.bookings_error")


@pytest.mark.parametrize("name", ["bookings", "airports", "bookings_error"])
def test_jobs_reject_table_directory_with_unrelated_files(spark, tmp_path, name):
    database = warehouse.database_for_folder(spark, str(tmp_path))
    tables = f"{database}.bookings", f"{database}.airports"
    raw_path = write_lines(tmp_path / name / "raw.json", [event_line()])
    write_lines(tmp_path / name / "NOTES.md", ["keep me"])
    feed = loads.airport_feed() if name == "airports" else loads.booking_feed()
    before = {
        path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
    }
    for job in (
        lambda: loads.set_up_warehouse(spark, *tables),
        lambda: loads.load_table(spark, feed, raw_path, f"{database}.{feed.name}"),
        lambda: run_daily(
            spark, raw_path, raw_path, "20190501", "20190531", str(tmp_path), *tables
        ),
        lambda: warehouse.create_or_replace(f"{database}.{name}", spark.range(1)),
    ):
        with pytest.raises(warehouse.TableOwnershipError):
            job()
    assert {
        path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
    } == before


def test_load_rejects_unowned_table_and_input_inside_target(spark, database, table):
    spark.range(1).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(warehouse.TableOwnershipError):
        loads.load_table(spark, loads.booking_feed(), "anywhere", f"{database}.theirs")
    with pytest.raises(ValueError, match="own output"):
        loads.load_table(
            spark,
            loads.booking_feed(),
            f"{warehouse.resolve_table_root(spark, table)}/*",
            table,
        )


def test_readers_keep_snapshot_across_failed_and_successful_writes(spark, database):
    table = f"{database}.numbers"
    failing_filter = F.assert_true(F.col("id") != 900, "on purpose").isNull()
    warehouse.create_or_replace(table, spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.overwrite_table_content(
            table, spark.range(1000, numPartitions=4).filter(failing_filter)
        )
    assert spark.table(table).count() == 3 and not table_changes.list_stale_folders(
        spark, table
    )

    spark.sql(f"DROP TABLE {table}")
    snapshot_df = warehouse.read_rows(spark, table)
    warehouse.overwrite_table_content(table, spark.range(5))
    assert (snapshot_df.count(), spark.table(table).count()) == (3, 5)


def test_report_file_is_replaced_atomically(spark, tmp_path):
    path = tmp_path / "report.csv"
    numbers_df = spark.range(2).selectExpr("id", "id AS row_no")
    reporting.write_report(numbers_df, str(path))
    with pytest.raises(Exception, match="on purpose"):
        reporting.write_report(
            numbers_df.filter("assert_true(id = 0, 'on purpose') IS NULL"), str(path)
        )
    with path.open() as reader:
        reporting.write_report(numbers_df, str(path), limit=0)
        assert (reader.read(), path.read_text()) == ("id\n0\n1\n", "id\n0\n")
    assert list(tmp_path.iterdir()) == [path]


def test_byte_order_mark_is_accepted_only_at_start_of_file(spark, table, tmp_path):
    bom_line = f"\ufeff{event_line()}"
    loads.load_table(
        spark,
        loads.booking_feed(),
        write_lines(tmp_path / "feed", [bom_line] * 2),
        table,
    )
    assert spark.table(table).count() == 1
    assert to_tuples(spark.table(f"{table}_error")) == [(bom_line, "Invalid json")]


def test_load_overwrites_target_and_error_tables_after_interruption(
    spark, set_conf, table, tmp_path
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    feed = loads.booking_feed()
    june_line = event_line(productsList=[product(arrivalDate="2019-06-01T00:00:00Z")])
    loads.load_table(
        spark, feed, write_lines(tmp_path / "old.json", [june_line, "old"]), table
    )

    write_lines(tmp_path / "new" / "nested" / "a.json", [event_line(), ""])
    (tmp_path / "new" / "b.json.gz").write_bytes(gzip.compress(event_line().encode()))
    with stopped_at(loads, "quarantine"):
        loads.load_table(spark, feed, (tmp_path / "new").as_uri(), table)
    loads.load_table(spark, feed, (tmp_path / "new").as_uri(), table)

    assert (
        to_tuples(spark.table(table).select(*BOOKINGS.names))
        == [tuple(booking().values())] * 2
    )
    assert to_tuples(spark.table(f"{table}_error")) == [("", "Invalid json")]


@pytest.mark.parametrize("enriched", [False, True])
def test_files_are_sorted_and_disjoint_for_data_skipping(
    spark, monkeypatch, data_root, table, enriched
):
    monkeypatch.setattr(warehouse, "_MOST_ROWS_PER_FILE", 800)
    duplicates_df = make_df(spark, "bookings", [booking()] * 3000).repartition(10)
    bookings_df = read_table(spark, f"{data_root}/sf0.001", "bookings").union(
        duplicates_df
    )
    if enriched:
        table = f"{table}_enriched"
        reporting.publish_enriched_bookings(
            bookings_df, make_df(spark, "airports", AIRPORTS), table
        )
    else:
        warehouse.overwrite_table(table, bookings_df, BOOKINGS)

    ranges, row_counts = [], []
    for path in list_table_files(spark, table):
        parquet_file = pq.ParquetFile(path)
        cluster_keys = parquet_file.read(list(BOOKINGS.cluster_by))
        sort_order = [(name, "ascending") for name in BOOKINGS.cluster_by]
        assert cluster_keys == cluster_keys.sort_by(
            sort_order, null_placement="at_start"
        )
        arrivals = parquet_file.metadata.row_group(0).column(
            BOOKINGS.names.index("arrival_date")
        )
        row_counts.append(cluster_keys.num_rows)
        if arrivals.statistics.null_count < cluster_keys.num_rows:
            ranges.append((arrivals.statistics.min, arrivals.statistics.max))
    assert all(
        first[1] <= second[0] for first, second in itertools.pairwise(sorted(ranges))
    )
    assert sum(row_counts) == bookings_df.count()
    assert max(row_counts) < 1500


def test_exports_round_trip_and_overwrite_only_their_own_output(spark, tmp_path):
    output_dirs = str(tmp_path / "clean"), str(tmp_path / "rejected")
    unrelated_file = Path(write_lines(tmp_path / "clean" / "notes.txt", ["keep me"]))
    edge_case = passenger(uci=' "é\\𝐋 ', passengerType="", age=None)
    lines = [
        event_line("0001-01-01T00:00:00.000001Z", passengersList=[edge_case]),
        "",
        ' "x" ',
    ]
    for feed, input_lines in (
        (loads.booking_feed(), [event_line(), "replaced"]),
        (loads.booking_feed(), lines),
        (loads.airport_feed(), [airport_line(AIRPORTS[0])]),
    ):
        loads.export_files(
            spark, feed, write_lines(tmp_path / "input", input_lines), *output_dirs
        )

    clean_df, rejected_df = loads.read_export(spark, loads.booking_feed(), *output_dirs)
    expected_row = booking(
        event_time="0001-01-01 00:00:00.000001",
        uci=edge_case["uci"],
        passenger_type="",
        age=None,
    )
    assert to_tuples(clean_df) == [tuple(expected_row.values())]
    assert_same_rows(rejected_df, [("", "Invalid json"), (' "x" ', "Invalid json")])
    clean_df, rejected_df = loads.read_export(spark, loads.airport_feed(), *output_dirs)
    assert (to_tuples(clean_df), to_tuples(rejected_df)) == (
        [tuple(AIRPORTS[0].values())],
        [],
    )
    assert unrelated_file.exists()


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    notes_path = Path(write_lines(tmp_path / "export=bookings" / "NOTES.md", ["mine"]))
    feed_path = write_lines(tmp_path / "feed.json", [event_line()])
    with pytest.raises(FileExistsError):
        loads.export_files(
            spark, loads.booking_feed(), feed_path, str(tmp_path), str(tmp_path)
        )
    assert notes_path.read_text() == "mine\n"


def test_issues_are_logged_with_their_counts(spark, database):
    lines_df = make_raw_lines_df(
        spark, [event_line(passengersList=[passenger(age=200)] * 2)] * 2
    )
    for _ in range(2):
        log_issues(booking_issues(lines_df, "line_id"), f"{database}.issues")
    assert spark.table(f"{database}.issues").count() == 4
    assert to_tuples(spark.table(f"{database}.issues_counts")) == [
        ("age", "invalid", "kept", 4)
    ]


def test_daily_run_resumes_after_last_completed_load(spark, database, tmp_path):
    def run():
        return run_daily(
            spark,
            write_lines(tmp_path / "bookings.json", [event_line(), event_line(), "{"]),
            str(tmp_path / "airports.dat"),
            "20190501",
            "20190531",
            str(tmp_path / "output"),
            f"{database}.bookings",
            f"{database}.airports",
            run_id="first",
        )

    write_lines(tmp_path / "airports.dat", map(airport_line, AIRPORTS))
    with stopped_at(loads, "quarantine", call=2):
        run()
    write_lines(
        tmp_path / "airports.dat", ["would empty the table if it were loaded again"]
    )
    assert Path(run()).read_text().splitlines()[1:] == ["Summer,Saturday,Japan,2"]


def test_daily_run_retries_reuse_parsed_input(spark, database, tmp_path):
    feed = loads.booking_feed()
    tables = (f"{database}.bookings", f"{database}.airports")
    null_uci_line = event_line(passengersList=[passenger(uci=None)])
    bookings_path = write_lines(
        tmp_path / "feed", [event_line(), event_line(), null_uci_line, "", "{"]
    )
    airports_path = write_lines(tmp_path / "airports.dat", map(airport_line, AIRPORTS))
    parsed = {
        feed.name: MaterializedResult(
            feed.outcomes(feed.check(files.read_lines(spark, bookings_path)))
        ).rows
    }
    write_lines(tmp_path / "feed", ["would empty the table if it were parsed again"])
    args = (
        bookings_path,
        airports_path,
        "20190501",
        "20190531",
        str(tmp_path / "output"),
        *tables,
    )

    with stopped_at(loads, "quarantine", call=2):
        run_daily(spark, *args, parsed=parsed)
    report_path = Path(run_daily(spark, *args, parsed=parsed))

    assert report_path.read_text().splitlines()[1:] == ["Summer,Saturday,Japan,2"]
    rejected_df = spark.table(f"{database}.bookings_error").select("raw_line")
    assert_same_rows(rejected_df, [(null_uci_line,), ("",), ("{",)])


def test_backfill_overwrites_only_its_range_and_recovers_from_interruption(
    spark, table, tmp_path
):
    arrival_by_uci = {
        "march": "2019-03-31 23:59",
        "before": "2019-04-09 23:59:59.999999",
        "first": "2019-04-10 00:00",
        "may": "2019-05-15 00:00",
        "last": "2019-06-20 23:59:59.999999",
        "after": "2019-06-21 00:00",
        "undated": None,
    }
    rows = [booking(uci=uci, arrival_date=time) for uci, time in arrival_by_uci.items()]
    warehouse.overwrite_table(table, make_df(spark, "bookings", rows), BOOKINGS)
    unaffected_files = [
        path
        for path in list_table_files(spark, table)
        if "2019-03" in path or "HIVE" in path
    ]
    arrivals = ["2019-04-20T00:00:00Z", "2019-04-20T00:00:00Z", "2019-04-01T00:00:00Z"]
    line = event_line(
        productsList=[product(arrivalDate=arrival) for arrival in arrivals]
    )
    date_range = DateRange.parse("20190410", "20190620")
    args = table, write_lines(tmp_path / "feed", [line]), date_range

    with stopped_at(table_changes, "_overwrite"):
        backfill(spark, *args)
    # Simulate the worst-case failure: the April partition is truncated but not yet rewritten.
    april_dir = f"{warehouse.open_table(spark, table).folder}/arrival_month=2019-04-01"
    files.write_parquet(
        make_df(spark, "bookings", []), april_dir, overwrite_partitions=True
    )
    for _ in range(2):
        backfill(spark, *args)
        actual_ucis = sorted(row.uci for row in spark.table(table).collect())
        assert actual_ucis == ["P1", "P1", "after", "before", "march", "undated"]
    assert len(unaffected_files) == 2 and set(unaffected_files) <= set(
        list_table_files(spark, table)
    )


def test_full_load_discards_interrupted_backfill(spark, table, tmp_path):
    feed_path = write_lines(tmp_path / "feed", [event_line()])
    with stopped_at(table_changes, "_overwrite"):
        backfill(spark, table, feed_path, DateRange.parse("20190501", "20190531"))
    warehouse.overwrite_table(
        table, make_df(spark, "bookings", [booking(uci="reloaded")]), BOOKINGS
    )
    backfill(spark, table, feed_path, DateRange.parse("20190101", "20190131"))
    assert [row.uci for row in spark.table(table).collect()] == ["reloaded"]


def test_error_table_uses_schema_of_latest_run(spark, table):
    checked_df = loads.booking_feed().check(
        make_raw_lines_df(spark, [event_line(), "{"])
    )
    loads.quarantine(checked_df, table)
    loads.quarantine(checked_df, table, "line_id")
    assert to_tuples(spark.table(f"{table}_error")) == [(1, "{", "Invalid json")]
