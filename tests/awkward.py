"""A small, random, fully synthetic dataset covering the edge cases that the table schemas allow.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common.
The data is skewed: one passenger, one record and one file each account for a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from tests import builders
from tests.builders import ABSENT, airport, at

_AIRPORTS = [
    *builders.AIRPORTS,
    builders.AIRPORTS[1],
    airport(5, "RTM", "Netherlands", "Europe/Amsterdam", 51.95, 4.44),
    airport(6, "RTM", "Peru", "America/Lima", -10, -70),
    airport(7, "SUV", 'Fiji, "Sunny" ', "Pacific/Fiji", -18.04, 178.56),
    airport(8, "SUV", "Netherlands", "UTC", 50, 5),
    airport(9, "APW", "Sāmoa", "PST", -13.83, -172.01),
    airport(10, "TBU", "Tonga", "Pacific/Tongatapu", -21.24, -179.15),
    airport(11, "POL", "", "Mars/Crater", 90, 0),
    airport(12, "STA", "Japan", "Asia/Tokyo", 35, 139, airport_type="station"),
    airport(13, None, "Japan", "Asia/Tokyo"),
]
_CODES = (
    ["AMS"] * 6
    + ["NRT"] * 3
    + ["LIM"] * 3
    + ["RTM", "SUV", "APW", "NOZ", "ams", "ZZZ", None]
)
_STATUSES = (
    ["CONFIRMED"] * 7 + ["CANCELLED"] * 2 + ["Confirmed", "cancelled", "WAITING_LIST"]
)
_AIRLINES = ["KL", "KL", "KL", "AF", "kl"]
_AGES = [None, -1, 0, 11, 12, 40, 41, 150, 151]
_TYPES = ["ADT", "ADT", "adt", "CHD", "Chd", "INF", "ADT ", "", None]
_PASSENGERS = ["HOT"] * 14 + ["", "é", "\U0001d40b", "￮"] + [f"P{n}" for n in range(24)]
_DEPARTURES = [
    at("2019-03-31"),
    at("2019-04-09"),
    at("2019-05-19 23:00"),
    at("2019-09-30"),
]
_OPENINGS = [
    dt.date(2019, 4, 1),
    dt.date(2019, 4, 3),
    dt.date(2020, 2, 23),
    dt.date(2020, 10, 1),
]
_RAW_ARRIVALS = [
    "2019-4-10t0:0:0z",
    "2019-05-20T23:59:59.999999Z",
    "2019-05-21T00:00:00Z",
]
_TICK = dt.timedelta(microseconds=1)
_HOUR = dt.timedelta(hours=1)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    legs = [_random_leg(rng) for _ in range(900)]
    lines = [_random_booking_line(rng) for _ in range(150)]
    request_dates = [
        "20190331",
        "20190401",
        "20190410",
        "20190229",
        "00010101",
        "99991231",
        "",
        None,
    ]
    return builders.write_dataset(
        folder,
        airports=_AIRPORTS,
        bookings=[
            *_with_duplicates(
                rng, [_random_booking(rng, rng.choice(legs)) for _ in range(2000)]
            ),
            *_journeys_to_an_unserved_airport(),
        ],
        booking_updates=[
            _random_booking(
                rng, rng.choice([_random_leg(rng), *legs[:3], rng.choice(legs)])
            )
            | {"batch_no": rng.choice([1, 5])}
            for _ in range(300)
        ],
        booking_events=_with_duplicates(
            rng, [_random_event(rng, event_id) for event_id in range(300)]
        ),
        booking_lines=[
            {
                "line_id": line_id,
                "file_name": rng.choice(
                    ["big", "big", "a b+c%20.json", "_é=:", "x/y", ""]
                ),
                "received_at": at("2019-05-01 10:00")
                + rng.choice([0 * _TICK, _TICK, 14 * _HOUR]),
                "raw_line": line,
            }
            for line_id, line in enumerate(_with_duplicates(rng, lines))
        ],
        airport_lines=[
            {"line_id": line_id, "raw_line": _random_airport_line(rng)}
            for line_id in range(60)
        ],
        report_requests=[
            {
                "request_id": request_id,
                "start_date": rng.choice(request_dates),
                "end_date": rng.choice(request_dates),
            }
            for request_id in range(30)
        ],
        erasure_requests=[
            {
                "erasure_id": erasure_id,
                "uci": rng.choice(
                    [rng.choice(_PASSENGERS), f"T{rng.randrange(900)}", "", None]
                ),
                "requested_at": _maybe_null(
                    rng, at("2019-03-01") + rng.randint(-999, 999) * _HOUR
                ),
                "action": rng.choice(
                    ["pseudonymise"] * 9 + ["remove", "Pseudonymise", None]
                ),
            }
            for erasure_id in range(120)
        ],
        route_launches=[
            _random_leg(rng)
            | {
                "launch_id": launch_id,
                "opens_on": _maybe_null(rng, rng.choice(_OPENINGS)),
            }
            for launch_id in range(40)
        ],
        launch_bookings=_with_duplicates(
            rng, [_random_booking(rng, rng.choice(legs)) for _ in range(900)]
        ),
    )


def _journeys_to_an_unserved_airport() -> list[dict]:
    """Build connecting journeys with no direct flight, as the random legs serve all their routes."""
    onward_leg = {"origin_airport": "NRT", "destination_airport": "TBU"}
    onward_leg |= {
        "departure_date": "2019-05-31 22:00",
        "arrival_date": "2019-06-01 07:00",
    }
    return [
        builders.booking(uci=uci, **leg)
        for uci in ("HOT", "P1")
        for leg in ({}, onward_leg)
    ]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _random_leg(rng: random.Random) -> dict:
    offset = (
        rng.choice([0, 1, 2, 3, 12, 24, 25, 26, 48]) * _HOUR
        + rng.choice([0, 0, 0, 1]) * _TICK
    )
    return {
        "uci": rng.choice(_PASSENGERS),
        "operating_airline": rng.choice(_AIRLINES),
        "origin_airport": rng.choice(_CODES),
        "destination_airport": rng.choice(_CODES),
        "departure_date": _maybe_null(rng, rng.choice(_DEPARTURES) + offset),
    }


def _random_booking(rng: random.Random, leg: dict) -> dict:
    duration = rng.choice([-1, 0, 0.25, 1, 1, 2, 2, 24, 25]) * _HOUR
    return leg | {
        "event_time": at("2019-03-01")
        + rng.choice([-1, 0, 1, 23, 24, 31]) * 24 * _HOUR
        + rng.choice([0, 0, 1]) * _TICK,
        "age": rng.choice(_AGES),
        "passenger_type": rng.choice(_TYPES),
        "booking_status": rng.choice(_STATUSES),
        "arrival_date": _maybe_null(
            rng, (leg["departure_date"] or _DEPARTURES[0]) + duration
        ),
    }


def _random_event(rng: random.Random, event_id: int) -> dict:
    def random_list(factory, max_size: int) -> list | None:
        return _maybe_null(
            rng, [_maybe_null(rng, factory()) for _ in range(rng.randint(0, max_size))]
        )

    def random_passenger() -> dict:
        uci = rng.choice([f"T{rng.randrange(900)}"] * 9 + [rng.choice(_PASSENGERS)])
        return {
            "uci": _maybe_null(rng, uci),
            "age": 30,
            "passenger_type": rng.choice(_TYPES),
        }

    def random_product() -> dict:
        flight = {
            "marketing_airline": rng.choice(["KL", "AF", None]),
            "operating_airline": rng.choice(["KL"] * 5 + ["KLX", None]),
            "flight_number": _maybe_null(rng, "861"),
            "origin_airport": rng.choice(["AMS"] * 8 + ["AM", None]),
            "destination_airport": rng.choice(["NRT"] * 6 + ["RTM", "AMS", None]),
            "departure_date": _maybe_null(rng, _DEPARTURES[0]),
            "arrival_date": _maybe_null(rng, _DEPARTURES[1]),
        }
        return {
            "segment_no": _maybe_null(rng, rng.randint(1, 3)),
            "booking_status": _maybe_null(rng, rng.choice([*_STATUSES, "FLOWN"])),
            "transport_class": rng.choice(["Y", "W", "C", "y", None]),
            "flight": _maybe_null(rng, flight),
        }

    offset = rng.randrange(-60, 60) * _HOUR / 2 + rng.choice([0, 0, 1]) * _TICK
    return {
        "event_id": event_id,
        "record_id": rng.choice([0, rng.randrange(100), rng.randrange(100)]),
        "envelope_number": _maybe_null(rng, rng.randint(1, 3)),
        "event_time": _maybe_null(rng, at("2019-03-01") + offset),
        "passengers": random_list(random_passenger, rng.choice([2, 2, 3, 16])),
        "products": random_list(random_product, 4),
    }


def _random_booking_line(rng: random.Random) -> str:
    def maybe_corrupt(value: object) -> object:
        bad_values = [
            ABSENT,
            None,
            12,
            404,
            "",
            "37",
            True,
            [],
            {"a": 1},
            "2019-02-29T00:00:00Z",
        ]
        return rng.choice(bad_values) if rng.random() < 0.07 else value

    def random_passenger() -> dict:
        fields = builders.passenger(uci=rng.choice(_PASSENGERS), age=rng.choice(_AGES))
        fields["passengerType"] = rng.choice(_TYPES)
        return builders.passenger(
            **{key: maybe_corrupt(value) for key, value in fields.items()}
        )

    def random_product() -> dict:
        destination = rng.choice(_CODES)
        arrival = rng.choice(_RAW_ARRIVALS)
        flight = builders.product(destinationAirport=destination, arrivalDate=arrival)[
            "flight"
        ]
        status = maybe_corrupt(rng.choice([*_STATUSES, "WaitingList", "onrequest"]))
        product = builders.product(
            status, **{key: maybe_corrupt(value) for key, value in flight.items()}
        )
        return product | (
            {"flight": rng.choice([None, "KL861"])} if rng.random() < 0.05 else {}
        )

    def random_list(factory) -> object:
        elements = (
            maybe_corrupt(factory())
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 3, 3]))
        )
        return maybe_corrupt([element for element in elements if element is not ABSENT])

    record_fields = {
        "passengersList": random_list(random_passenger),
        "productsList": random_list(random_product),
    }
    if rng.random() < 0.15:
        record_fields |= {
            "passengerList": random_list(random_passenger),
            "passengersList": rng.choice([ABSENT, None]),
        }
    line = builders.event_line(maybe_corrupt("2019-05-01T09:00:00Z"), **record_fields)
    return rng.choice(
        [line] * 20 + [f" {line}\t", line[:-9], line + line, f"{line}]", ""]
    )


def _random_airport_line(rng: random.Random) -> str:
    row = dict(rng.choice(_AIRPORTS))
    row[rng.choice(list(row))] = rng.choice(
        [None, "", "e", 27, 14, "1e1", 'a,"b"\\', "LEGACY"]
    )
    line = builders.airport_line(rng.choice([row, row, rng.choice(_AIRPORTS)]))
    return rng.choice(
        [line] * 6 + [line[: rng.randrange(40)], line[:-1], f"{line},surplus"]
    )
