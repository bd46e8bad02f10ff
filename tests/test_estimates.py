"""Tests comparing sketch-based and sampled estimates with exact results."""

import bisect
import datetime as dt
import itertools
import math
import random

import pytest

from paxledger.plans import estimates
from paxledger.plans.common_sql import WITH_TABLES
from tests.builders import AIRPORTS, at, booking, write_dataset
from tests.compare import connect_duckdb, to_tuples

VISITS_SQL = """(SELECT * FROM bookings JOIN places ON iata = destination_airport
    WHERE booking_status = 'CONFIRMED')"""
DATED_BOOKINGS_SQL = """(SELECT * FROM bookings WHERE booking_status = 'CONFIRMED'
    AND departure_date IS NOT NULL AND origin_airport || destination_airport IS NOT NULL)"""


@pytest.fixture(scope="module", params=["given", "awkward", "crowded"])
def data_dir(request, spark, data_root, awkward_data, tmp_path_factory):
    """Return the directory of each test dataset.

    The "crowded" dataset exceeds every sketch's capacity, and a third of its rows are identical.
    """
    if request.param == "given":
        return f"{data_root}/sf0.1"
    if request.param == "awkward":
        return awkward_data
    rng, base_row = random.Random(1), booking()
    rows = [
        base_row
        | {
            "uci": f"P{rng.randrange(40_000)}",
            "origin_airport": rng.choice(["AMS", str(rng.randrange(20_000))]),
            "destination_airport": rng.choice(["NRT", "LIM"]),
            "event_time": at("2019-06-01") - dt.timedelta(days=rng.expovariate(0.02)),
        }
        for _ in range(60_000)
    ]
    rows += [base_row] * 30_000
    rows.append(booking(uci="", destination_airport="NOZ"))
    rows.append(booking(arrival_date=None, departure_date=None))
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), bookings=rows, airports=AIRPORTS
    )


def run_reference_sql(data_dir, query):
    return connect_duckdb(data_dir).sql(f"{WITH_TABLES} {query}").fetchall()


def test_distinct_travellers(spark, data_dir):
    query = f"""SELECT country, period, count(*), count(DISTINCT uci) FROM (
        SELECT *, strftime(timezone('UTC', arrival_date), '%Y-%m') AS in_month,
            unnest([in_month, in_month[:4], 'all']) AS period
        FROM {VISITS_SQL} WHERE arrival_date IS NOT NULL) GROUP BY ALL"""
    expected = sorted(run_reference_sql(data_dir, query))
    actual = sorted(to_tuples(estimates.approx_distinct_travellers(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected, strict=True):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_country_overlap(spark, data_dir):
    rows = run_reference_sql(
        data_dir, f"SELECT country, list(uci) FROM {VISITS_SQL} GROUP BY ALL"
    )
    travellers = {country: set(ids) for country, ids in rows}
    actual = sorted(to_tuples(estimates.approx_country_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(travellers), 2)
    )
    for country_a, country_b, *estimated_counts, estimated_overlap in actual:
        exact_counts = len(travellers[country_a]), len(travellers[country_b])
        exact_overlap = len(travellers[country_a] & travellers[country_b])
        assert estimated_counts == pytest.approx(exact_counts, rel=0.06, abs=2)
        assert (
            abs(estimated_overlap - exact_overlap)
            <= 0.1 * exact_overlap + 0.01 * max(exact_counts) + 1
        )


def test_lead_time_quantiles(spark, data_dir):
    query = f"""SELECT origin_airport, destination_airport,
        list_sort(list((epoch_us(departure_date) - epoch_us(event_time)) / 86400e6))
        FROM {DATED_BOOKINGS_SQL} GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in run_reference_sql(data_dir, query)}
    actual = to_tuples(estimates.approx_lead_time_quantiles(spark, data_dir))
    assert len(actual) == len(expected)
    for origin, destination, count, *quantiles in actual:
        lead_times = expected[origin, destination]
        assert count == len(lead_times) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            assert bisect.bisect_right(lead_times, value) >= min_rank
            assert bisect.bisect_left(lead_times, value) < math.ceil(
                (probability + 0.005) * count
            )


def test_busiest_routes(spark, data_dir):
    query = f"""SELECT year(timezone('UTC', departure_date)) AS y, origin_airport,
        destination_airport, sum(count(*)) OVER (PARTITION BY y), count(*)
        FROM {DATED_BOOKINGS_SQL} GROUP BY y, origin_airport, destination_airport"""
    expected = {row[:3]: row[3:] for row in run_reference_sql(data_dir, query)}
    actual = {
        row[:3]: row[3:]
        for row in to_tuples(estimates.approx_busiest_routes(spark, data_dir))
    }
    assert {
        key for key, (total, count) in expected.items() if count >= 0.002 * total
    } <= set(actual)
    for key, (year_rows, estimate) in actual.items():
        total, count = expected[key]
        assert year_rows == total and count >= 0.001 * total
        assert abs(estimate - count) <= 0.0005 * total


def test_report_preview(spark, set_conf, data_dir):
    query = "SELECT season, weekday, destination_country, count(*) FROM reported GROUP BY ALL"
    expected = {row[:3]: row[3] for row in run_reference_sql(data_dir, query)}
    actual = sorted(to_tuples(estimates.sampled_report_preview(spark, data_dir)))
    for *key, sample_count, estimate, std_error in actual:
        assert sample_count <= expected[tuple(key)]
        assert (estimate, std_error) == (
            10 * sample_count,
            pytest.approx(math.sqrt(90 * sample_count)),
        )

    def is_close(estimate, count):
        return abs(estimate - count) <= 15 * math.sqrt(count) + 20

    estimated = {row[:3]: row[4] for row in actual}
    assert is_close(sum(estimated.values()), sum(expected.values()))
    assert sum(
        is_close(estimated.get(key, 0), expected[key]) for key in expected
    ) >= 0.99 * len(expected)

    set_conf("spark.sql.files.maxPartitionBytes", "512k")
    assert (
        sorted(to_tuples(estimates.sampled_report_preview(spark, data_dir))) == actual
    )
