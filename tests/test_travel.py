"""Test journeys and leg histories on hand-computed cases, with and without hot-key slicing."""

import pytest

from paxledger.analytics import journeys, lifecycle
from paxledger.operators.timeline import HOT_KEY_ROWS_SETTING
from tests.builders import AIRPORTS, at, booking, make_df
from tests.compare import assert_same_rows


@pytest.fixture(
    autouse=True, params=[1, 10**6], ids=["a slice per row", "plain windows"]
)
def slicing(request, set_conf):
    set_conf(HOT_KEY_ROWS_SETTING, request.param)


def leg(route, departure, arrival, **overrides):
    origin, destination = route.split("-")
    return booking(
        origin_airport=origin,
        destination_airport=destination,
        departure_date=f"2019-06-{departure}",
        arrival_date=f"2019-06-{arrival}",
        **overrides,
    )


@pytest.fixture
def trips(spark):
    """Return bookings for three passengers travelling to Lima.

    P1 makes a round trip via Tokyo, P2's Tokyo layover just exceeds the limit, and P3 flies direct.
    """
    rows = [
        leg("AMS-NRT", "01 08:00", "01 20:00"),
        leg("NRT-LIM", "02 20:00", "03 04:00", operating_airline="JL"),
        leg("LIM-NRT", "10 05:00", "10 20:00", operating_airline="JL"),
        leg("NRT-AMS", "10 20:30", "11 08:00"),
        leg("AMS-NRT", "01 08:00", "01 20:00", uci="P2"),
        leg("NRT-LIM", "02 20:00:00.000001", "03 04:00", uci="P2"),
        leg("AMS-LIM", "01 08:00", "01 21:00", uci="P3", operating_airline="LA"),
        leg("AMS-LIM", "01 09:00", "01 22:00", uci="P3", booking_status="CANCELLED"),
    ]
    return make_df(spark, "bookings", rows * 2)


def test_journeys(trips):
    assert_same_rows(
        journeys.journeys(trips).select("uci", "journey_no", "legs", "itinerary"),
        [
            ("P1", 1, 2, "AMS-NRT-LIM"),
            ("P1", 2, 2, "LIM-NRT-AMS"),
            ("P2", 1, 1, "AMS-NRT"),
            ("P2", 2, 1, "NRT-LIM"),
            ("P3", 1, 1, "AMS-LIM"),
        ],
    )


def test_transfers(trips):
    assert_same_rows(
        journeys.transfer_summary(trips),
        [
            ("NRT", "KL", "JL", 1, 0, 1440.0, 1440.0),
            ("NRT", "JL", "KL", 1, 1, 30.0, 30.0),
        ],
    )


def test_nights_are_counted_using_local_dates(spark, trips):
    stays_df = journeys.stay_summary(trips, make_df(spark, "airports", AIRPORTS))
    assert_same_rows(stays_df, [("Peru", "Summer", 1, 8.0, 8.0)])


def test_missing_direct_routes_exclude_routes_the_airline_operates(spark, trips):
    airports_df = make_df(spark, "airports", AIRPORTS)
    candidates_df = journeys.missing_direct_routes(trips, airports_df)
    assert_same_rows(candidates_df, [("AMS", "LIM", "Peru", 1, 1, 2.0, 1, 1)])
    direct_df = make_df(
        spark, "bookings", [leg("AMS-LIM", "20 09:00", "20 22:00", uci="P4")]
    )
    assert journeys.missing_direct_routes(trips.union(direct_df), airports_df).isEmpty()


def test_resolve_current_legs_matches_reschedules_and_undated_cancellations(spark):
    rescheduled = {"event_time": "2019-05-02", "departure_date": "2019-06-01 09:00"}
    undated = {
        "event_time": "2019-05-03",
        "departure_date": None,
        "booking_status": "cancelled",
    }
    rows = [
        *(booking(uci=uci) for uci in ("moved", "gone", "back")),
        *(booking(uci=uci, **rescheduled) for uci in ("moved", "gone")),
        *(booking(uci=uci, **undated) for uci in ("gone", "back", "never booked")),
        booking(uci="back", event_time="2019-05-04", booking_status="Confirmed"),
    ]
    legs_df = lifecycle.resolve_current_legs(make_df(spark, "bookings", rows))
    assert_same_rows(
        legs_df.select("uci", "booking_status", "departure_date"),
        [
            ("moved", "CONFIRMED", at("2019-06-01 09:00")),
            ("gone", "CANCELLED", at("2019-06-01 09:00")),
            ("back", "CONFIRMED", at("2019-05-31 09:00")),
        ],
    )
