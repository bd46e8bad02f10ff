"""Tests for the booking validation rules. The malformed lines are synthetic."""

from collections import defaultdict

import pytest

from paxledger.cleaning import bookings as rules
from paxledger.cleaning.rejects import rejected_lines
from paxledger.session import ALLOW_DUPLICATE_KEYS_SETTING
from tests.builders import (
    ABSENT,
    booking,
    event_line,
    passenger,
    product,
    make_raw_lines_df,
)
from tests.compare import assert_same_rows, to_tuples

VALID_LINE = event_line()


def with_passenger(**overrides):
    return event_line(passengersList=[passenger(**overrides)])


def with_product(*status, **overrides):
    return event_line(productsList=[product(*status, **overrides)])


REJECTED_CASES = {
    "empty": ("", rules.INVALID_JSON),
    "blank": (" \t", rules.INVALID_JSON),
    "byte order mark": (f"\ufeff{VALID_LINE}", rules.INVALID_JSON),
    "cut": (VALID_LINE[:-1], rules.INVALID_JSON),
    "glued": (VALID_LINE + VALID_LINE, rules.INVALID_JSON),
    "two values": (f"{VALID_LINE},1", rules.INVALID_JSON),
    "trailing text": (f"{VALID_LINE} end", rules.INVALID_JSON),
    "trailing bracket": (f"{VALID_LINE}]", rules.INVALID_JSON),
    "trailing comma": (f"{VALID_LINE[:-1]},}}", rules.INVALID_JSON),
    "single quotes": (VALID_LINE.replace('"', "'"), rules.INVALID_JSON),
    "not a number": (event_line(score=float("nan")), rules.INVALID_JSON),
    "array": (f"[{VALID_LINE}]", rules.INVALID_JSON),
    "number": ("5", rules.INVALID_JSON),
    "null": ("null", rules.INVALID_JSON),
    "no keys": ("{}", rules.MISSING_TIMESTAMP),
    "key in other case": (
        VALID_LINE.replace("timestamp", "Timestamp"),
        rules.MISSING_TIMESTAMP,
    ),
    "null time": (event_line(None), rules.INVALID_TIMESTAMP),
    "epoch time": (event_line(1556701200), rules.INVALID_TIMESTAMP),
    "offset": (event_line("2019-05-01T09:00:00+00:00"), rules.INVALID_TIMESTAMP),
    "seven digits": (
        event_line("2019-05-01T09:00:00.1234567Z"),
        rules.INVALID_TIMESTAMP,
    ),
    "30 February": (event_line("2019-02-30T09:00:00Z"), rules.INVALID_TIMESTAMP),
    "hour 24": (event_line("2019-05-01T24:00:00Z"), rules.INVALID_TIMESTAMP),
    "leap second": (event_line("2016-12-31T23:59:60Z"), rules.INVALID_TIMESTAMP),
    "year 0": (event_line("0000-05-01T09:00:00Z"), rules.INVALID_TIMESTAMP),
    "padded time": (event_line("2019-05-01T09:00:00Z\n"), rules.INVALID_TIMESTAMP),
    "last key counts": (
        f'{VALID_LINE[:-1]}, "timestamp": 1}}',
        rules.INVALID_TIMESTAMP,
    ),
    "no passengers": (event_line(passengersList=ABSENT), rules.NO_PASSENGERS),
    "empty passengers": (event_line(passengersList=[]), rules.NO_PASSENGERS),
    "passenger object": (event_line(passengersList=passenger()), rules.NO_PASSENGERS),
    "null products": (event_line(productsList=None), rules.NO_PRODUCTS),
    "products as text": (event_line(productsList="[{}]"), rules.NO_PRODUCTS),
    "lists before elements": (
        event_line(passengersList=[{}], productsList=[]),
        rules.NO_PRODUCTS,
    ),
    "null id": (with_passenger(uci=None), rules.NO_USABLE_PASSENGER),
    "no objects": (
        event_line(passengersList=[None, "P1", []]),
        rules.NO_USABLE_PASSENGER,
    ),
    "no status": (with_product(ABSENT), rules.NO_USABLE_PRODUCT),
    "dictionary status": (with_product("WaitingList"), rules.NO_USABLE_PRODUCT),
    "padded status": (with_product("CONFIRMED "), rules.NO_USABLE_PRODUCT),
    "long airline": (with_product(operatingAirline="KLX"), rules.NO_USABLE_PRODUCT),
    "numeric airline": (with_product(operatingAirline=12), rules.NO_USABLE_PRODUCT),
    "empty list as airline": (
        with_product(operatingAirline=[]),
        rules.NO_USABLE_PRODUCT,
    ),
    "null departure": (with_product(departureDate=None), rules.NO_USABLE_PRODUCT),
    "date as arrival": (
        with_product(arrivalDate="2019-05-31"),
        rules.NO_USABLE_PRODUCT,
    ),
}

ACCEPTED_CASES = {
    "plain": (VALID_LINE, [booking()]),
    "surrounding space": (f" {VALID_LINE}\t", [booking()]),
    "other keys": (event_line(remarks="x" * 100_000), [booking()]),
    "escaped key": (VALID_LINE.replace('"uci"', r'"uci"'), [booking()]),
    "earlier key ignored": (f'{{"timestamp": 1, {VALID_LINE[1:]}', [booking()]),
    "short time": (
        event_line("2019-5-1t9:0:0.5z"),
        [booking(event_time="2019-05-01 09:00:00.5")],
    ),
    "numeric id": (with_passenger(uci=12345), [booking(uci="12345")]),
    "empty id": (with_passenger(uci=""), [booking(uci="")]),
    "impossible age": (with_passenger(age=-1), [booking(age=-1)]),
    "quoted age": (with_passenger(age="37"), [booking(age=37)]),
    "worded age": (with_passenger(age="old"), [booking(age=None)]),
    "fractional age": (with_passenger(age=41.5), [booking(age=None)]),
    "boolean age": (with_passenger(age=True), [booking(age=None)]),
    "huge age": (with_passenger(age=2**63), [booking(age=None)]),
    "unknown type": (
        with_passenger(passengerType="inf "),
        [booking(passenger_type="inf ")],
    ),
    "numeric type": (with_passenger(passengerType=1), [booking(passenger_type=None)]),
    "status case": (with_product("Confirmed"), [booking(booking_status="Confirmed")]),
    "code points": (
        with_product(operatingAirline="K𝐋"),
        [booking(operating_airline="K𝐋")],
    ),
    "short origin": (with_product(originAirport="AM"), [booking(origin_airport=None)]),
    "numeric airport": (
        with_product(destinationAirport=404),
        [booking(destination_airport=None)],
    ),
    "no departure": (
        with_product(departureDate=ABSENT),
        [booking(departure_date=None)],
    ),
    "bad siblings": (
        event_line(
            passengersList=[7, passenger(), {}], productsList=[{"flight": 1}, product()]
        ),
        [booking()],
    ),
    "every combination": (
        event_line(
            passengersList=[passenger(), passenger(), passenger(uci="P2")],
            productsList=[product(), product("CANCELLED")],
        ),
        [
            booking(uci=uci, booking_status=status)
            for uci in ("P1", "P1", "P2")
            for status in ("CONFIRMED", "CANCELLED")
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Validate all cases in one batch and return the rows and rejects, keyed by case name."""
    cases = REJECTED_CASES | ACCEPTED_CASES
    checked_df = rules.check_booking_lines(
        make_raw_lines_df(spark, [line for line, _ in cases.values()])
    )
    rows = defaultdict(list)
    rejects = defaultdict(list)
    for results, select_fn in ((rows, rules.booking_rows), (rejects, rejected_lines)):
        for line_id, *values in to_tuples(select_fn(checked_df, "line_id")):
            results[list(cases)[line_id]].append(tuple(values))
    return rows, rejects


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_rejects_with_first_error_and_raw_line(outcomes, case):
    rows, rejects = outcomes
    assert (rows[case], rejects[case]) == ([], [REJECTED_CASES[case]])


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_accepted_line_produces_expected_rows(outcomes, case):
    rows, rejects = outcomes
    assert not rejects[case]
    assert_same_rows(
        rows[case], [tuple(row.values()) for row in ACCEPTED_CASES[case][1]]
    )


def test_strict_mode_flags_only_values_it_nulls(spark):
    lines = [
        with_passenger(age=150, passengerType="Chd"),
        with_passenger(age=151, passengerType="ADT "),
        with_passenger(age="old", passengerType=ABSENT),
    ]
    bookings_df = rules.booking_rows(
        rules.check_booking_lines(make_raw_lines_df(spark, lines))
    )
    strict_df = rules.null_implausible_values(bookings_df)
    assert_same_rows(
        strict_df.select("age", "passenger_type", "age_nulled", "type_nulled"),
        [
            (150, "Chd", False, False),
            (None, None, True, True),
            (None, None, False, False),
        ],
    )


def test_issue_reporting_stops_at_first_field_that_drops_element(spark):
    line = event_line(
        passengersList=[{"age": 999}, passenger(age=999, passengerType=None)],
        productsList=[
            5,
            product(originAirport=ABSENT, departureDate="", arrivalDate=""),
        ],
    )
    assert_same_rows(
        rules.booking_issues(make_raw_lines_df(spark, [line, line[:-1]])),
        [
            ("uci", 1, "missing", "dropped"),
            ("age", 2, "invalid", "kept"),
            ("passengerType", 2, "invalid", "nulled"),
            ("flight", 1, "missing", "dropped"),
            ("originAirport", 2, "missing", "nulled"),
            ("departureDate", 2, "invalid", "dropped"),
        ],
    )


def test_recovery_returns_only_previously_dropped_rows(spark):
    lines = [
        event_line(productsList=[product(), product("onRequest")]),
        event_line(passengersList=ABSENT, passengerList=[passenger()]),
        event_line(passengersList=None, passengerList=[passenger()]),
        with_product("SeatAvailable"),
    ]
    checked_df = rules.check_with_dictionary_spellings(make_raw_lines_df(spark, lines))
    recovered_df = rules.recovered_rows(checked_df, "line_id")
    assert_same_rows(
        recovered_df.select("line_id", "booking_status", "was_rejected"),
        [(0, "ON_REQUEST", False), (1, "CONFIRMED", True), (3, "SEAT_AVAILABLE", True)],
    )
    assert_same_rows(rejected_lines(checked_df), [(lines[2], rules.NO_PASSENGERS)])


def test_numeric_ids_preserve_38_digit_integers_and_normalize_other_numbers(spark):
    expected_ids = {
        "1" * 38: "1" * 38,
        "100.0": "100",
        "1e3": "1000.0",
        "1" * 40: "1.1111111111111112E39",
    }
    lines_df = make_raw_lines_df(
        spark, [VALID_LINE.replace('"P1"', raw_id) for raw_id in expected_ids]
    )
    bookings_df = rules.booking_rows(rules.check_booking_lines(lines_df), "line_id")
    assert_same_rows(
        bookings_df.select("line_id", "uci"), enumerate(expected_ids.values())
    )


def test_building_plan_raises_instead_of_changing_session_config(spark, set_conf):
    set_conf(ALLOW_DUPLICATE_KEYS_SETTING, "false")
    with pytest.raises(RuntimeError, match="prepare"):
        rules.check_booking_lines(make_raw_lines_df(spark, [VALID_LINE]))
