"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from paxledger.cleaning.bookings import (
    booking_issues,
    booking_rows,
    check_booking_lines,
)
from paxledger.cleaning.rejects import rejected_lines
from paxledger.jobs import loads, reporting
from paxledger.jobs.merges import LatestLegs
from paxledger.operators.joins import BROADCAST_BYTES_SETTING
from paxledger.plans import reports, travel
from paxledger.sources.dataset import read_table
from paxledger.sources.versioned import BUCKET_BYTES_SETTING


@pytest.fixture(autouse=True)
def full_plan_text(set_conf):
    set_conf("spark.sql.maxPlanStringLength", 10**7)
    set_conf("spark.sql.maxMetadataStringLength", 2000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_uses_column_pruning_predicate_pushdown_and_broadcast_joins(
    spark, data_root
):
    plan = get_executed_plan(
        reports.top_destinations_report(spark, f"{data_root}/sf0.01")
    )
    (scan,) = re.findall(r"FileScan parquet .*bookings\.parquet.*", plan)
    assert plan.count("BroadcastHashJoin") == 2 and "partial_count" in plan
    assert "uci" not in scan and "event_time" not in scan
    for predicate in (
        "EqualTo(operating_airline,KL)",
        "GreaterThanOrEqual(arrival_date",
        "LessThan(",
    ):
        assert predicate in scan


def test_large_dimension_is_not_broadcast(spark, set_conf, data_root):
    set_conf(BROADCAST_BYTES_SETTING, 100)
    assert "Broadcast" not in get_executed_plan(
        reports.top_destinations_report(spark, f"{data_root}/sf0.01")
    )


def test_report_prunes_month_partitions(spark, database):
    tables = f"{database}.bookings", f"{database}.airports"
    loads.set_up_warehouse(spark, *tables)
    plan = get_executed_plan(
        reporting.run_report(spark, *tables, "20190410", "20190520")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*arrival_month#\d+ >= 2019-04-01", plan)


@pytest.mark.parametrize(
    "derive",
    [
        lambda df: booking_rows(check_booking_lines(df)).filter(
            "operating_airline = 'KL'"
        ),
        lambda df: rejected_lines(check_booking_lines(df)),
        booking_issues,
    ],
)
def test_cleaning_parses_once_in_the_jvm_without_a_shuffle(spark, data_root, derive):
    plan = get_executed_plan(
        derive(read_table(spark, f"{data_root}/sf0.01", "booking_lines"))
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.report_for_requests,
        reports.bookings_as_of_month,
        reports.country_demand_trend,
        travel.overlapping_passenger_legs,
        travel.resolve_undated_cancellations,
    ],
)
def test_range_and_as_of_queries_avoid_cross_joins(spark, data_root, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, f"{data_root}/sf0.001"))
    )


@pytest.mark.parametrize(
    "query",
    [
        travel.passenger_journeys,
        travel.overlapping_passenger_legs,
        travel.status_transitions,
        travel.link_rescheduled_legs,
    ],
)
def test_non_skewed_passenger_keys_are_shuffled_once(spark, data_root, query):
    assert (
        get_executed_plan(query(spark, f"{data_root}/sf0.001")).count(
            "Exchange hashpartitioning(uci"
        )
        == 1
    )


@pytest.mark.parametrize("grain", [None, "year"])
def test_bucketed_join_shuffles_only_updates_when_too_large_to_broadcast(
    spark, set_conf, data_root, tmp_path, grain
):
    set_conf(BUCKET_BYTES_SETTING, 20_000)
    updates_df = read_table(spark, f"{data_root}/sf0.01", "booking_updates")
    legs = LatestLegs(spark, str(tmp_path), grain=grain)
    legs.merge(updates_df)
    matched_df = legs.changes.matching(updates_df, before=1)
    history_plan, _, remaining_plan = get_executed_plan(matched_df).partition(
        "Bucketed: true"
    )
    assert "Exchange" not in history_plan and remaining_plan.count("Exchange") == 1
    assert matched_df.count() == legs.read().count()
