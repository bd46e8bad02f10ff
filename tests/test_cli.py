"""End-to-end CLI tests, from loading raw files to generating the report."""

import pyarrow.parquet as pq
import pytest

from paxledger import cli
from paxledger.sources.warehouse import database_for_folder
from tests.builders import (
    AIRPORTS,
    airport_line,
    write_stream_file,
    event_line,
    passenger,
    write_lines,
)


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


@pytest.fixture
def run_in_new_session(spark, run, tmp_path):
    """Simulate separate sessions by dropping the tables after each command, keeping their files."""

    def run_and_drop_tables(*args):
        database = database_for_folder(spark, str(tmp_path / "warehouse"))
        run(*args, "--warehouse", tmp_path / "warehouse")
        for table in (
            spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
        ):
            spark.sql(f"DROP TABLE {database}.{table.tableName}")

    return run_and_drop_tables


def test_separate_sessions_share_a_warehouse_folder(
    run_in_new_session, tmp_path, capsys
):
    run = run_in_new_session
    date_args = ("--start", "20190501", "--end", "20190531")

    def run_report(*options):
        run("report", *date_args, "--output", tmp_path / "report.csv", *options)
        return (tmp_path / "report.csv").read_text().splitlines()[1:]

    bookings_path = write_lines(tmp_path / "feed" / "bookings.json", [event_line()] * 2)
    airports_path = write_lines(tmp_path / "airports.dat", map(airport_line, AIRPORTS))
    run("create-tables")
    run("load-airports", airports_path, "--table", "airports")
    assert run_report() == []
    run("load-bookings", bookings_path, "--table", "bookings")
    assert run_report("--latest-status") == ["Summer,Saturday,Japan,1"]
    run(
        "backfill",
        write_lines(tmp_path / "resent.json", [event_line()] * 3),
        *date_args,
    )
    assert run_report() == ["Summer,Saturday,Japan,3"]

    ingest_args = "ingest", tmp_path / "feed", "--checkpoint", tmp_path / "progress"
    for _ in range(2):
        run(*ingest_args)
    run("compact")
    assert run_report() == ["Summer,Saturday,Japan,5"]
    run("leftovers")
    assert capsys.readouterr().out.count("/warehouse/bookings/content-") == 2


def test_erase_fails_when_old_table_version_may_contain_passenger(
    run_in_new_session, tmp_path
):
    run = run_in_new_session
    bookings_path = write_lines(tmp_path / "bookings.json", [event_line()])
    write_stream_file(
        tmp_path / "requests", "erasure_requests", [{"erasure_id": 1, "uci": "P1"}]
    )
    run("create-tables")
    run("load-bookings", bookings_path, "--table", "bookings")
    run("erase", tmp_path / "requests")
    parquet_files = (tmp_path / "warehouse").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in parquet_files) == 0

    for _ in range(2):
        run("load-bookings", bookings_path, "--table", "bookings")
    with pytest.raises(SystemExit, match="/bookings/content-000000002"):
        run("erase", tmp_path / "requests")


def test_load_defaults_to_file_sink_with_optional_strict_mode(spark, run, tmp_path):
    line = event_line(passengersList=[passenger(age=999)])
    bookings_path = write_lines(tmp_path / "bookings.json", [line])
    output_args = (
        "--clean-folder",
        tmp_path / "clean",
        "--reject-folder",
        tmp_path / "rejected",
    )
    for options, expected_age in (([], 999), (["--strict"], None)):
        run("load-bookings", bookings_path, *output_args, *options)
        assert (
            spark.read.schema("age int").json(str(tmp_path / "clean")).first().age
            == expected_age
        )


def test_query_prints_results(run, data_root, capsys):
    run("query", "report_exclusion_funnel", f"{data_root}/sf0.001")
    assert "other_airline" in capsys.readouterr().out


def test_rejects_malformed_date_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--start", "2019-05-01", "--end", "20190531"])
    assert "YYYYMMDD" in capsys.readouterr().err
