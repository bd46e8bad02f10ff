"""Test the reports on small synthetic datasets against hand-computed results.

The default booking arrives on Friday 31 May at 20:00 UTC. In local time, that is still 31 May
(spring) in Peru but already 1 June (summer) in Japan.
"""

import datetime as dt

from paxledger.plans import reports, upkeep
from paxledger.schemas import BOOKINGS
from tests.builders import EQUATOR_AIRPORTS, QUARTER_CIRCUMFERENCE_KM, airport, booking

MAY_31 = dt.date(2019, 5, 31)
JUNE_1 = dt.date(2019, 6, 1)
TO_JAPAN = booking()
TO_PERU = booking(destination_airport="LIM")
TO_PERU_IN_JUNE = booking(destination_airport="LIM", arrival_date="2019-06-01 05:00")
CANCELLATION = {"booking_status": "CANCELLED", "event_time": "2019-05-02"}


def test_daily_country_arrivals(expect):
    bookings = [
        TO_PERU,
        TO_PERU,
        TO_PERU_IN_JUNE,
        TO_JAPAN,
        booking(destination_airport="NOZ"),
    ]
    expect(reports.daily_country_arrivals, bookings=bookings)(
        "local_arrival_date date, destination_country string, season string, weekday string,"
        " passengers bigint, row_no int",
        (JUNE_1, "Japan", "Summer", "Saturday", 1, 1),
        (JUNE_1, "Peru", "Summer", "Saturday", 1, 2),
        (MAY_31, "Peru", "Spring", "Friday", 2, 3),
    )


def test_top_country_per_day(expect):
    before_midnight = booking(arrival_date="2019-05-31 14:59:59")
    bookings = [*[TO_PERU] * 3, before_midnight, TO_PERU_IN_JUNE, TO_JAPAN]
    expect(reports.top_country_per_day, bookings=bookings)(
        "local_arrival_date date, destination_country string, passengers bigint,"
        " day_passengers bigint, share double",
        (MAY_31, "Peru", 3, 4, 0.75),
        (JUNE_1, "Japan", 1, 2, 0.5),
        (JUNE_1, "Peru", 1, 2, 0.5),
    )


def test_leading_countries_include_ties_at_rank_ten(expect):
    passenger_counts = dict(zip("ABCDEFGHIJKL", [5] * 9 + [2, 2, 1], strict=True))
    foreign_airports = [
        airport(10 + ord(name), name * 3, name, "UTC") for name in passenger_counts
    ]
    bookings = [
        booking(destination_airport=name * 3)
        for name, count in passenger_counts.items()
        for _ in range(count)
    ]
    airports = [EQUATOR_AIRPORTS[0], *foreign_airports]
    expect(reports.leading_countries_by_weekday, bookings=bookings, airports=airports)(
        "season string, destination_country string, country_rank int, passengers bigint,"
        " share double, monday bigint, tuesday bigint, wednesday bigint, thursday bigint,"
        " friday bigint, saturday bigint, sunday bigint",
        *(("Spring", name, 1, 5, 0.1, 0, 0, 0, 0, 5, 0, 0) for name in "ABCDEFGHI"),
        *(("Spring", name, 10, 2, 0.04, 0, 0, 0, 0, 2, 0, 0) for name in "JK"),
    )


def test_report_subtotals(expect):
    expect(
        reports.report_subtotals,
        bookings=[TO_JAPAN, booking(uci="P2"), TO_PERU_IN_JUNE],
    )(
        "season string, weekday string, destination_country string, rolled_up int,"
        " passengers bigint, travellers bigint",
        *[
            ("Summer", "Saturday", "Japan", 0, 2, 2),
            ("Summer", "Saturday", "Peru", 0, 1, 1),
        ],
        *[("Summer", None, "Japan", 2, 2, 2), ("Summer", None, "Peru", 2, 1, 1)],
        *[(None, "Saturday", "Japan", 4, 2, 2), (None, "Saturday", "Peru", 4, 1, 1)],
        *[(None, None, "Japan", 6, 2, 2), (None, None, "Peru", 6, 1, 1)],
        *[("Summer", "Saturday", None, 1, 3, 2), ("Summer", None, None, 3, 3, 2)],
        *[(None, "Saturday", None, 5, 3, 2), (None, None, None, 7, 3, 2)],
    )


def test_country_passenger_mix(expect):
    profiles = [
        (0, "chd"),
        (10, "ADT"),
        (15, "ADT "),
        (150, None),
        (151, "ADT"),
        (-1, "INF"),
    ]
    bookings = [booking(age=age, passenger_type=pax_type) for age, pax_type in profiles]
    expect(
        reports.country_passenger_mix, bookings=[*bookings, TO_PERU | {"age": None}]
    )(
        "destination_country string, passengers bigint, adults bigint, children bigint,"
        " other_types bigint, known_ages bigint, average_age double, median_age double",
        ("Japan", 6, 2, 1, 3, 4, 43.75, 12.5),
        ("Peru", 1, 1, 0, 0, 0, None, None),
    )


def test_country_demand_trend(expect):
    def get_trend_for_expected_dates(spark, data_dir):
        trend_df = reports.country_demand_trend(spark, data_dir)
        assert trend_df.count() == 365 + 365 + 91
        return trend_df.filter(
            trend_df.local_arrival_date.isin([row[1] for row in expected_rows])
        )

    arrivals = ["2017-12-31", "2017-12-31", "2018-12-30"]
    expected_rows = [
        ("Japan", dt.date(2018, 1, 6), 0, 2, 2, 0, None),
        ("Japan", dt.date(2018, 1, 7), 0, 0, 2, 0, None),
        ("Japan", dt.date(2018, 1, 28), 0, 0, 0, 0, None),
        ("Japan", dt.date(2018, 12, 29), 0, 0, 0, 0, None),
        ("Japan", dt.date(2018, 12, 30), 1, 1, 1, 2, -0.5),
        ("Japan", dt.date(2019, 1, 26), 0, 0, 1, 2, -0.5),
    ]
    expect(
        get_trend_for_expected_dates,
        bookings=[booking(arrival_date=day) for day in arrivals],
    )(
        "destination_country string, local_arrival_date date, passengers bigint,"
        " last_7_days bigint,"
        " last_28_days bigint, year_before_28_days bigint, growth double",
        *expected_rows,
    )


def test_bookings_as_of_month_at_snapshot_boundary(expect):
    july = {"departure_date": "2019-07-01 00:00"}
    bookings = [
        booking(event_time="2019-05-01 00:00", **july),
        booking(uci="P2", event_time="2019-04-30 23:59:59.999999", **july),
        booking(
            uci="P2", event_time="2019-06-01 00:00", booking_status="CANCELLED", **july
        ),
        booking(uci="P3", departure_date=None),
    ]
    expect(reports.bookings_as_of_month, bookings=bookings)(
        "snapshot_date date, destination_country string, passengers bigint",
        (dt.date(2019, 5, 1), "Japan", 1),
        (dt.date(2019, 6, 1), "Japan", 2),
        (dt.date(2019, 7, 1), "Japan", 1),
    )


def test_booking_curve(expect):
    bookings = [
        *[booking(), booking(event_time="2019-05-30")],
        booking(uci="just under a week", event_time="2019-05-24 09:00:00.000001"),
        booking(
            uci="at departure", event_time="2019-05-31 09:00", operating_airline="AF"
        ),
        booking(uci="afterwards", event_time="2019-06-01"),
        *[booking(uci="gone"), booking(uci="gone", **CANCELLATION)],
    ]
    booked_by_lead_days = {0: 3, 1: 2, 3: 2, 7: 1, 14: 1, 30: 1, 60: 0, 90: 0, 180: 0}
    expect(reports.booking_curve, bookings=bookings)(
        "destination_country string, days_before int, booked bigint, final_passengers bigint,"
        " share double",
        *(
            ("Japan", days, count, 4, count / 4)
            for days, count in booked_by_lead_days.items()
        ),
    )


def test_departure_day_markets(expect):
    bookings = [
        *[booking(), booking(), booking(operating_airline="AF", arrival_date=None)],
        booking(departure_date="2019-05-31 22:00"),
        *[
            booking(origin_airport="NOZ"),
            booking(uci="gone"),
            booking(uci="gone", **CANCELLATION),
        ],
    ]
    expect(reports.departure_day_markets, bookings=bookings)(
        "operating_airline string, origin_country string, destination_country string,"
        " season string, weekday string, passengers bigint, market_share double",
        ("KL", "Netherlands", "Japan", "Spring", "Friday", 1, 0.5),
        ("AF", "Netherlands", "Japan", "Spring", "Friday", 1, 0.5),
        ("KL", "Netherlands", "Japan", "Summer", "Saturday", 1, 1.0),
    )


def test_route_traffic(expect):
    bookings = [
        *[booking(), booking(), booking(uci="P2"), booking(departure_date=None)],
        booking(operating_airline="AF"),
        *[booking(origin_airport="ZZZ"), booking(origin_airport=None)],
    ]
    expect(reports.route_traffic, bookings=bookings)(
        "operating_airline string, origin_airport string, destination_airport string,"
        " passengers bigint, flights bigint, distance_km double, passenger_km double,"
        " route_share double",
        (
            "KL",
            "AMS",
            "NRT",
            3,
            1,
            QUARTER_CIRCUMFERENCE_KM,
            3 * QUARTER_CIRCUMFERENCE_KM,
            0.75,
        ),
        (
            "AF",
            "AMS",
            "NRT",
            1,
            1,
            QUARTER_CIRCUMFERENCE_KM,
            QUARTER_CIRCUMFERENCE_KM,
            0.25,
        ),
        ("KL", "ZZZ", "NRT", 1, 1, None, None, 1.0),
    )


def test_enrich_bookings(expect):
    dst_booking = booking(departure_date="2019-03-31 01:00")
    unmatched_booking = booking(origin_airport="ams", destination_airport="NOZ")
    local_times = dt.datetime(2019, 3, 31, 3), dt.datetime(2019, 6, 1, 5)
    expect(
        upkeep.enrich_bookings, bookings=[dst_booking, dst_booking, unmatched_booking]
    )(
        f"{BOOKINGS.schema}, origin_country string, destination_country string,"
        " local_departure timestamp_ntz, local_arrival timestamp_ntz,"
        " season string, weekday string",
        *[
            (
                *dst_booking.values(),
                "Netherlands",
                "Japan",
                *local_times,
                "Summer",
                "Saturday",
            )
        ]
        * 2,
        (*unmatched_booking.values(), None, "Atlantis", None, None, None, None),
    )
