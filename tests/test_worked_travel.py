"""Tests for flight leg, booking record and schedule plans against hand-calculated results."""

import datetime as dt

from paxledger.analytics.legs import LEG_SCHEMA
from paxledger.plans import network, travel, upkeep
from paxledger.schemas import BOOKINGS
from tests.builders import (
    EQUATOR_AIRPORTS,
    QUARTER_CIRCUMFERENCE_KM,
    airport,
    at,
    booking,
    segment,
    version,
)

ROUTE = ("KL", "AMS", "NRT")
DEPARTURE = at("2019-05-31 09:00")
ARRIVAL = at("2019-05-31 20:00")
UNDATED_LEG_SCHEMA = "uci string, operating_airline string, origin_airport string, destination_airport string"
STATUS_CHANGES = [
    booking(booking_status=status, event_time=f"2019-05-01 {time}")
    for status, time in (
        *[("CONFIRMED", "09:00"), ("confirmed", "09:30"), ("CONFIRMED", "09:30")],
        *[("CANCELLED", "10:30"), ("CONFIRMED", "10:30"), ("CONFIRMED", "14:30")],
    )
]


def test_overlapping_legs_exclude_back_to_back_legs(expect):
    later_arrival = at("2019-05-31 23:00")
    bookings = [
        *[booking(), booking(), booking(operating_airline="AF")],
        booking(departure_date=ARRIVAL, arrival_date=later_arrival),
        booking(uci="P2"),
        booking(
            uci="P2", departure_date="2019-05-31 19:59", arrival_date=later_arrival
        ),
    ]
    expect(travel.overlapping_passenger_legs, bookings=bookings)(
        f"{LEG_SCHEMA}, arrival_date timestamp, overlapping_legs bigint",
        ("P1", *ROUTE, DEPARTURE, ARRIVAL, 1),
        ("P1", "AF", "AMS", "NRT", DEPARTURE, ARRIVAL, 1),
        ("P2", *ROUTE, at("2019-05-31 19:59"), later_arrival, 1),
    )


def test_cancellation_exactly_168_hours_before_departure_is_not_late(expect):
    bookings = [
        *(booking(uci=uci) for uci in "ABCD"),
        booking(uci="A", booking_status="CANCELLED", event_time="2019-05-24 09:00"),
        booking(
            uci="B", booking_status="cancelled", event_time="2019-05-24 09:00:00.000001"
        ),
        booking(
            uci="C",
            booking_status="CANCELLED",
            event_time="2019-05-30",
            departure_date=None,
        ),
        booking(uci="never confirmed", booking_status="CANCELLED"),
        booking(destination_airport="ZZZ", booking_status="Confirmed"),
    ]
    expect(travel.cancellation_rates, bookings=bookings)(
        "operating_airline string, destination_country string, departure_month date,"
        " confirmed_legs bigint, cancelled_legs bigint, late_cancellations bigint,"
        " cancellation_rate double",
        ("KL", "Japan", dt.date(2019, 5, 1), 4, 2, 1, 0.5),
        ("KL", None, dt.date(2019, 5, 1), 1, 0, 0, 0.0),
    )


def test_status_transitions(expect):
    expect(travel.status_transitions, bookings=STATUS_CHANGES)(
        "operating_airline string, from_status string, to_status string, transitions bigint,"
        " share double, average_hours double",
        ("KL", "CONFIRMED", "CANCELLED", 1, 0.5, 1.5),
        ("KL", "CANCELLED", "CONFIRMED", 1, 1.0, 4.0),
        ("KL", "CONFIRMED", None, 1, 0.5, None),
    )


def test_booking_status_history(expect):
    leg = "P1", *ROUTE, DEPARTURE
    first, second, third = (
        at(f"2019-05-01 {time}") for time in ("09:00", "10:30", "14:30")
    )
    expect(upkeep.booking_status_history, bookings=STATUS_CHANGES)(
        f"{LEG_SCHEMA}, period_no int, booking_status string, valid_from timestamp,"
        " valid_to timestamp, observations bigint",
        (*leg, 1, "CONFIRMED", first, second, 2),
        (*leg, 2, "CANCELLED", second, third, 1),
        (*leg, 3, "CONFIRMED", third, None, 1),
    )


def test_departures_exactly_a_day_apart_are_one_rescheduled_leg(expect):
    next_day_departure = at("2019-06-01 09:00")
    bookings = [
        booking(departure_date=next_day_departure, event_time="2019-04-01"),
        booking(booking_status="Waiting_List"),
        booking(departure_date="2019-06-02 09:00:00.000001", event_time="2019-05-20"),
    ]
    expect(travel.link_rescheduled_legs, bookings=bookings)(
        f"{UNDATED_LEG_SCHEMA}, earliest_departure timestamp, departures bigint,"
        " original_departure timestamp, current_departure timestamp, current_status string",
        ("P1", *ROUTE, DEPARTURE, 2, next_day_departure, DEPARTURE, "Waiting_List"),
    )


def test_resolve_undated_cancellations(expect):
    before_confirmed = at("2019-05-01 08:59:59")
    confirmed_at = at("2019-05-01 09:00")
    undated = {"booking_status": "Cancelled", "departure_date": None}
    bookings = [
        *[
            booking(),
            booking(departure_date="2019-07-01"),
            booking(origin_airport=None),
        ],
        booking(departure_date="2019-05-20", event_time="2019-05-02"),
        *(
            booking(event_time=time, **undated)
            for time in (before_confirmed, confirmed_at, confirmed_at)
        ),
        booking(origin_airport=None, **undated),
    ]
    expect(travel.resolve_undated_cancellations, bookings=bookings)(
        f"{UNDATED_LEG_SCHEMA}, cancelled_at timestamp, confirmed_at timestamp, departure_date timestamp",
        ("P1", *ROUTE, before_confirmed, None, None),
        ("P1", *ROUTE, confirmed_at, confirmed_at, DEPARTURE),
        ("P1", "KL", None, "NRT", confirmed_at, None, None),
    )


def test_flatten_current_records(expect):
    products = [
        segment(1, "FLOWN"),
        None,
        segment(2, "cancelled", origin_airport="AMST"),
    ]
    current = version(1, 1, 2, [None, "P1"], products)
    events = [
        current,
        current,
        version(2, 1, None),
        version(3, 2, 1),
        version(4, 2, 2, []),
    ]
    expected_row = booking(booking_status="cancelled", origin_airport=None)
    expect(travel.flatten_current_records, booking_events=events)(
        f"record_id bigint, passenger_no int, product_no int, event_id bigint, {BOOKINGS.schema},"
        " flight_number string",
        (1, 2, 3, 1, *expected_row.values(), "861"),
    )


def test_record_version_changes(expect):
    updated_segments = [
        segment(6),
        *[segment(2, "CANCELLED", departure_date=None), segment(2)],
        segment(3, origin_airport="ams", arrival_date=None),
        segment(4, arrival_date=None),
        *[segment(5, "confirmed"), segment(None)],
    ]
    events = [
        version(9, 1, 1, products=map(segment, range(1, 6))),
        version(7, 1, 2, products=updated_segments),
    ]
    expect(travel.record_version_changes, booking_events=events * 2)(
        "event_id bigint, segment_no int, record_id bigint, change_type string, old_status string,"
        " new_status string, old_departure timestamp, new_departure timestamp",
        (7, 1, 1, "removed", "CONFIRMED", None, DEPARTURE, None),
        (7, 2, 1, "status", "CONFIRMED", "CANCELLED", DEPARTURE, None),
        (7, 3, 1, "rerouted", "CONFIRMED", "CONFIRMED", DEPARTURE, DEPARTURE),
        (7, 4, 1, "retimed", "CONFIRMED", "CONFIRMED", DEPARTURE, DEPARTURE),
        (7, 6, 1, "added", None, "CONFIRMED", None, DEPARTURE),
    )


def test_travel_party_mix(expect):
    parties = [
        ["A", "A", None],
        list("ABCDEFGHI"),
        list("ABCDEFGHIJ"),
        ["A", "B"],
        [None],
    ]
    events = [
        version(n, n, 1, party, [segment(1), segment(2)])
        for n, party in enumerate(parties)
    ]
    for index in (0, 2, 3):
        events[index]["passengers"][0]["passenger_type"] = "inf"
    expect(travel.travel_party_mix, booking_events=events)(
        "destination_country string, party_type string, parties bigint, passengers bigint,"
        " share double",
        ("Japan", "solo", 1, 1, 0.25),
        ("Japan", "adults", 1, 9, 0.25),
        ("Japan", "group", 1, 10, 0.25),
        ("Japan", "family", 1, 2, 0.25),
    )


def test_flight_loads(expect):
    codeshare_segment = segment(1, cabin="C", marketing_airline="AF")
    events = [
        version(1, 1, 1, ["A", "B", "B", None], [codeshare_segment, segment(2)]),
        version(2, 2, 1, ["A"], [segment(1, "CANCELLED", cabin="W"), segment(2)]),
        version(3, 3, 1, ["C"], [segment(1, cabin="y", marketing_airline=None)]),
        *[
            version(4, 4, 1),
            version(5, 4, 2, products=[segment(1, flight_number=None)]),
        ],
    ]
    expect(travel.flight_loads, booking_events=events)(
        "operating_airline string, flight_number string, origin_airport string,"
        " destination_airport string, departure_date timestamp, seats bigint, parties bigint,"
        " economy_seats bigint, premium_seats bigint, business_seats bigint,"
        " codeshare_seats bigint",
        ("KL", "861", "AMS", "NRT", DEPARTURE, 4, 3, 1, 0, 2, 2),
    )


def test_offered_connections_require_layover_of_45_minutes_to_6_hours(expect):
    def make_flight(origin, destination, departure, arrival):
        times = {
            "departure_date": f"2019-05-31 {departure}",
            "arrival_date": f"2019-05-31 {arrival}",
        }
        return booking(origin_airport=origin, destination_airport=destination, **times)

    onward_times = ["05:44:59", "05:45", "11:00", "11:00:01"]
    bookings = [
        *[make_flight("LIM", "AMS", "01:00", "05:00")] * 2,
        *(
            make_flight("AMS", "NRT", departure, f"{20 + n}:00")
            for n, departure in enumerate(onward_times)
        ),
        *[
            make_flight("AMS", "LIM", "07:00", "09:00"),
            make_flight("LIM", "NRT", "10:00", "12:00"),
        ],
    ]
    expect(network.offered_connections, bookings=bookings)(
        "origin_airport string, transfer_airport string, destination_airport string,"
        " connections bigint, days_offered bigint, fastest_minutes double, average_minutes double",
        ("LIM", "AMS", "NRT", 2, 1, 1200.0, 1230.0),
    )


def test_new_destination_savings_account_for_previous_selections(expect):
    candidates = {
        "AAA": (-80, 0),
        "BBB": (-10, 3),
        "CCC": (-12, 3),
        "DDD": (170, 1),
        "EEE": (91, 0),
    }
    airports = [EQUATOR_AIRPORTS[1]]
    bookings = [booking()]
    for code, (longitude, passengers) in candidates.items():
        airports.append(airport(ord(code[0]), code, "Peru", None, 0, longitude))
        bookings += [
            booking(operating_airline="AF", destination_airport=code)
        ] * passengers
    km_per_degree = QUARTER_CIRCUMFERENCE_KM / 90
    expect(network.choose_new_destinations, bookings=bookings, airports=airports)(
        "pick_no int, iata string, country string, saved_passenger_km double,"
        " airports_closer bigint, passengers_closer bigint",
        (1, "BBB", "Peru", 600 * km_per_degree, 3, 6),
        (2, "DDD", "Peru", 80 * km_per_degree, 1, 1),
        (3, "CCC", "Peru", 6 * km_per_degree, 2, 3),
    )
