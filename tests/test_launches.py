"""Tests for route launches: hand-computed cases and a demand model backtest on actual launches."""

import datetime as dt

import numpy as np

from paxledger.analytics.launches import compare_with_estimates
from paxledger.plans import learning, network
from tests.builders import booking, make_df
from tests.compare import assert_same_rows

DEMAND_SCHEMA = """origin_airport string, destination_airport string, season string, weekday string,
    estimated_passengers double"""


def launch(destination, opens_on):
    opens_on = opens_on and dt.date.fromisoformat(opens_on)
    return {
        "origin_airport": "AMS",
        "destination_airport": destination,
        "opens_on": opens_on,
    }


def test_ramp_up_counts_only_full_weeks_from_earliest_launch_date(expect):
    cancelled = booking(uci="gone", departure_date="2020-02-20")
    departures = [
        "2020-02-08 23:59",
        "2020-02-09",
        "2020-02-09",
        "2020-02-15 23:59",
        "2020-02-29",
    ]
    launch_key = "AMS", "NRT", dt.date(2020, 2, 9)
    expect(
        network.route_launch_ramp_up,
        route_launches=[
            *(launch("NRT", day) for day in ("2020-02-16", "2020-02-09", None)),
            *[launch("LIM", "2020-02-24"), launch(None, "2020-01-01")],
        ],
        launch_bookings=[
            *(booking(departure_date=departure) for departure in departures),
            *[cancelled, cancelled | {"booking_status": "CANCELLED"}],
        ],
    )(
        """origin_airport string, destination_airport string, opens_on date, week_no int,
        passengers bigint, passengers_so_far bigint""",
        *[(*launch_key, 1, 2, 2), (*launch_key, 2, 0, 2), (*launch_key, 3, 1, 3)],
    )


def test_estimates_are_summed_over_service_days_and_calibrated_on_other_routes(spark):
    friday = dt.date(2020, 2, 28)
    saturday = dt.date(2020, 2, 29)
    launches = [launch(code, str(friday)) for code in ("NRT", "LIM", "NOZ")]
    trips = [("A", "NRT"), ("B", "NRT"), ("C", "LIM"), ("D", "NOZ")]
    bookings = [
        booking(uci=uci, destination_airport=code, departure_date=str(saturday))
        for uci, code in trips
    ]
    daily_demand = [
        ("NRT", "Friday", 1),
        ("NRT", "Saturday", 3),
        ("NRT", "Sunday", 9),
        ("LIM", "Friday", 5),
    ]
    demand = [
        ("AMS", code, "Winter", day, count * 365.25 / 28)
        for code, day, count in daily_demand
    ]
    assert_same_rows(
        compare_with_estimates(
            make_df(spark, "route_launches", [*launches, launch("ZZZ", "2020-03-01")]),
            make_df(spark, "launch_bookings", bookings),
            spark.createDataFrame(demand, DEMAND_SCHEMA),
            saturday,
        ).drop("origin_airport", "opens_on"),
        [("NRT", 2, 2, 4.0, 0.8), ("LIM", 2, 1, 5.0, 2.5), ("NOZ", 2, 1, None, None)],
    )


def test_demand_model_ranks_launches_and_outperforms_baseline(spark, data_root):
    routes = (
        learning.route_launch_backtest(spark, f"{data_root}/sf0.1").dropna().toPandas()
    )
    actual = routes.actual_passengers
    days = routes.days_open

    def deviance(estimate):
        return (
            actual * np.log(np.maximum(actual, 1) / estimate) - actual + estimate
        ).sum()

    assert len(routes) > 250
    assert (actual / days).rank().corr(
        (routes.estimated_passengers / days).rank()
    ) > 0.7
    assert deviance(routes.calibrated_passengers) < 0.5 * deviance(
        days * actual.sum() / days.sum()
    )
