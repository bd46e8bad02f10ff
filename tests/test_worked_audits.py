"""Test the audits on small synthetic datasets against hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paxledger.analytics.drift import schema_inventory
from paxledger.plans import audits
from tests.builders import (
    EQUATOR_AIRPORTS,
    QUARTER_CIRCUMFERENCE_KM,
    airport,
    airport_line,
    at,
    booking,
    event_line,
    make_df,
    passenger,
    product,
    make_feed_rows,
)

EARLY = at("2019-05-01 10:00")
LATE = at("2019-05-02 00:00")
DUPLICATE_NRT = airport(9, "NRT", "Peru", "America/Lima")


def test_booking_schema_drift(expect):
    lines = [
        ('{"a": "gone", "a": [1, 2.5, null], "b": {"c.d": "{}"}}', EARLY),
        (' {"\\u0061": [7], "A": true} ', LATE),
        *((text, LATE) for text in ('{"x": NaN}', '{"x": 1} end', "[1]", "")),
    ]
    expect(audits.booking_schema_drift, booking_lines=make_feed_rows(lines))(
        "json_path string, json_type string, occurrences bigint, line_count bigint,"
        " first_received timestamp, last_received timestamp",
        ("a", "array", 2, 2, EARLY, LATE),
        ("a[]", "number", 3, 2, EARLY, LATE),
        ("a[]", "null", 1, 1, EARLY, EARLY),
        ("b", "object", 1, 1, EARLY, EARLY),
        ("b.c.d", "string", 1, 1, EARLY, EARLY),
        ("A", "boolean", 1, 1, LATE, LATE),
    )


@pytest.mark.parametrize("depth", [500, 12_000])
def test_schema_drift_handles_deeply_nested_json(spark, depth):
    def make_nested_json(payload):
        return f'{{"k": 0, "k" : {"[" * depth}{payload}{"]" * depth} }}'

    valid_line = make_nested_json(' 1 , 2, {"z": {}} ')
    malformed_lines = [
        *map(make_nested_json, ["1,", ",1", "1 2", "NaN", "{1: 2}", '{"z"}']),
        valid_line[:-1],
        f"{valid_line}{{}}",
    ]
    inventory_df = schema_inventory(
        make_df(
            spark,
            "booking_lines",
            make_feed_rows((line, EARLY) for line in [valid_line, *malformed_lines]),
        )
    )
    rows = inventory_df.select(
        F.length("json_path"), "json_type", "occurrences", "line_count"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        *((1 + 2 * level, "array", 1, 1) for level in range(depth)),
        (1 + 2 * depth, "number", 2, 1),
        (1 + 2 * depth, "object", 1, 1),
        (3 + 2 * depth, "object", 1, 1),
    ]


def test_feed_delivery_audit(expect):
    partially_valid = event_line(
        passengersList=[passenger(), passenger(), passenger(uci=None)],
        productsList=[product(), product("FLOWN"), product(operatingAirline="KLM")],
    )
    just_past_cutoff = at("2019-05-01 10:00:00.000001")
    lines = [
        ("{", LATE),
        (partially_valid, EARLY),
        (partially_valid, just_past_cutoff),
        ("{", EARLY),
        (event_line(), EARLY),
    ]
    expect(audits.feed_delivery_audit, booking_lines=make_feed_rows(lines))(
        "received_day date, line_count bigint, rejected_lines bigint, reject_rate double,"
        " repeated_lines bigint, booking_rows bigint, dropped_passengers bigint,"
        " dropped_products bigint, late_lines bigint",
        (dt.date(2019, 5, 1), 4, 1, 0.25, 2, 5, 2, 4, 1),
        (dt.date(2019, 5, 2), 1, 1, 1.0, 0, 0, 0, 0, 0),
    )


def test_implausible_flights(expect):
    departure = at("2019-05-31 09:00")
    day_later = at("2019-06-01 09:00")
    too_late = at("2019-06-01 09:00:30")
    too_soon = at("2019-05-31 17:20")
    arrivals = [
        departure,
        day_later,
        too_late,
        too_soon,
        too_soon,
        at("2019-05-31 17:21"),
        None,
    ]
    bookings = [
        *(booking(arrival_date=arrival) for arrival in arrivals),
        booking(destination_airport="AMS", arrival_date=departure),
        booking(destination_airport="ZZZ", arrival_date=too_soon),
    ]
    expect(audits.implausible_flights, bookings=bookings)(
        "operating_airline string, origin_airport string, destination_airport string,"
        " departure_date timestamp, arrival_date timestamp, problem string, distance_km double,"
        " duration_minutes double, booking_rows bigint",
        ("KL", "AMS", "AMS", departure, departure, "same_airport", 0.0, 0.0, 1),
        (
            "KL",
            "AMS",
            "NRT",
            departure,
            departure,
            "not_after_departure",
            QUARTER_CIRCUMFERENCE_KM,
            0.0,
            1,
        ),
        (
            "KL",
            "AMS",
            "NRT",
            departure,
            too_late,
            "too_long",
            QUARTER_CIRCUMFERENCE_KM,
            1440.5,
            1,
        ),
        (
            "KL",
            "AMS",
            "NRT",
            departure,
            too_soon,
            "too_fast",
            QUARTER_CIRCUMFERENCE_KM,
            500.0,
            2,
        ),
    )


def test_passenger_profile_conflicts(expect):
    profiles = [
        *[("birthday", 40, "ADT"), ("birthday", 41, "ADT"), ("birthday", 151, "CHD")],
        *[("two people", 40, "ADT"), ("two people", 42, None)],
        *[("twelve", 12, "chd"), ("twelve", 12, "ADT"), ("twelve", 11, "ADT")],
        ("padded", 30, "CHD "),
    ]
    bookings = [
        booking(uci=uci, age=age, passenger_type=pax_type)
        for uci, age, pax_type in profiles
    ]
    expect(audits.passenger_profile_conflicts, bookings=bookings)(
        "uci string, aged_rows bigint, first_birth_year int, last_birth_year int,"
        " type_conflict_rows bigint",
        ("two people", 2, 1977, 1979, 0),
        ("twelve", 3, 2007, 2008, 2),
    )


def test_airport_code_audit(expect):
    bookings = [
        booking(destination_airport=code) for code in ("NRT", "LIM", "NOZ", "nrt", None)
    ]
    airports = [*EQUATOR_AIRPORTS, EQUATOR_AIRPORTS[0], DUPLICATE_NRT]
    expect(audits.airport_code_audit, bookings=bookings, airports=airports)(
        "airport_code string, origin_rows bigint, destination_rows bigint, airport_rows bigint,"
        " countries bigint, finding string",
        ("AMS", 5, 0, 2, 1, "repeated"),
        ("NRT", 0, 1, 2, 2, "ambiguous"),
        ("LIM", 0, 1, 1, 1, "ok"),
        ("NOZ", 0, 1, 1, 1, "no_zone"),
        ("nrt", 0, 1, 0, 0, "unknown"),
    )


def test_missing_zone_suggestions(expect):
    overrides = [
        {},
        {"operating_airline": "AF"},
        {"booking_status": "CANCELLED"},
        {"arrival_date": None},
    ]
    bookings = [
        booking(),
        *(booking(destination_airport="NOZ", **fields) for fields in overrides),
    ]
    expect(audits.missing_zone_suggestions, bookings=bookings)(
        "iata string, country string, confirmed_rows bigint, lost_passengers bigint,"
        " suggested_zone string, taken_from string, distance_km double",
        ("NOZ", "Atlantis", 2, 1, "Asia/Tokyo", "NRT", QUARTER_CIRCUMFERENCE_KM / 3),
    )


def test_report_exclusion_funnel(expect):
    excluded = {
        "other_airline": booking(operating_airline="kl", booking_status="CANCELLED"),
        "not_confirmed": booking(booking_status="CANCELLED", arrival_date=None),
        "status_case": booking(booking_status="Confirmed"),
        "no_arrival": booking(arrival_date=None, origin_airport=None),
        "out_of_range": booking(arrival_date="2020-03-01 00:00"),
        "unknown_origin": booking(origin_airport=None),
        "foreign_origin": booking(origin_airport="LIM", destination_airport="ZZZ"),
        "unknown_destination": booking(destination_airport="ZZZ"),
        "no_zone": booking(destination_airport="NOZ"),
    }
    bookings = [*excluded.values(), booking(arrival_date="2020-02-29 23:59:59.999999")]
    airports = [*EQUATOR_AIRPORTS, EQUATOR_AIRPORTS[0], DUPLICATE_NRT]
    expect(audits.report_exclusion_funnel, bookings=bookings, airports=airports)(
        "outcome string, booking_rows bigint, report_passengers bigint",
        ("counted", 1, 4),
        *((outcome, 1, 0) for outcome in excluded),
    )


def test_report_overcount(expect):
    cancelled = booking(uci="P2", booking_status="CANCELLED", event_time="2019-05-02")
    bookings = [booking(), booking(), booking(age=41), booking(uci="P2"), cancelled]
    airports = [*EQUATOR_AIRPORTS, EQUATOR_AIRPORTS[0], DUPLICATE_NRT]
    expect(audits.report_overcount, bookings=bookings, airports=airports)(
        "destination_country string, reported bigint, single_airport bigint, distinct_rows bigint,"
        " latest_only bigint",
        ("Japan", 8, 4, 3, 1),
        ("Peru", 8, 0, 0, 0),
    )


def test_airport_refresh_impact(expect):
    netherlands, japan, peru, _ = EQUATOR_AIRPORTS
    incoming_lines = map(
        airport_line, [netherlands, japan | {"country": "Nippon"}, peru, peru]
    )
    lines = [
        {"line_id": line_id, "raw_line": text}
        for line_id, text in enumerate(incoming_lines)
    ]
    bookings = [booking(), booking(destination_airport="LIM")]
    expect(audits.airport_refresh_impact, bookings=bookings, airport_lines=lines)(
        "season string, weekday string, destination_country string, passengers_stored bigint,"
        " passengers_delivered bigint, difference bigint",
        ("Summer", "Saturday", "Japan", 1, 0, -1),
        ("Summer", "Saturday", "Nippon", 0, 1, 1),
        ("Spring", "Friday", "Peru", 1, 2, 1),
    )
