"""The destination report: an airline's passengers by destination, season and local weekday.

Ranking and row-number windows here run over aggregates whose size depends on the number of dates
and countries, not on the number of bookings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import (
    filter_by_country,
    join_airport,
    deduplicate_by_code,
)
from paxledger.analytics.legs import confirmed_legs_with_arrival, is_confirmed
from paxledger.analytics.lifecycle import resolve_current_legs
from paxledger.functions import codes
from paxledger.functions.columns import first_failure
from paxledger.functions.times import (
    WEEKDAYS,
    DateRange,
    calendar_labels,
    parse_compact_date,
    utc_date,
)
from paxledger.functions.zones import local_date
from paxledger.schemas import ARRIVAL_MONTH

REPORT_KEYS = ["season", "weekday", "destination_country"]
COUNTRY_DAY_KEYS = ["local_arrival_date", "destination_country"]


@dataclass(frozen=True)
class Market:
    """The scope of a report: flights operated by one airline from one origin country."""

    airline: str = "KL"
    origin_country: str = "Netherlands"


HOME_MARKET = Market()


def get_market_bookings(
    bookings: DataFrame, airports: DataFrame, market: Market
) -> DataFrame:
    """Return the airline's bookings, once per matching origin airport in the market's country."""
    airline_bookings = bookings.filter(F.col("operating_airline") == market.airline)
    return join_airport(
        airline_bookings, filter_by_country(airports, market.origin_country), "origin"
    )


def with_local_arrival(
    df: DataFrame, airports: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``destination_country`` and ``local_arrival_date``, keeping rows that have both."""
    arrivals = df.filter(F.col("arrival_date").isNotNull())
    return (
        join_airport(arrivals, airports, "destination", "country", "zone", *attributes)
        .filter(F.col("destination_zone").isNotNull())
        .withColumn(
            "local_arrival_date", local_date("arrival_date", "destination_zone")
        )
    )


def reported_rows(
    bookings: DataFrame,
    airports: DataFrame,
    dates: DateRange | None = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Return the report's default input: the market's rows whose status is exactly CONFIRMED.

    Duplicate rows are kept, duplicate airport codes fan out, and later cancellations are ignored.
    ``dates`` filters on the UTC arrival, so a local arrival date can fall just outside the range.
    """
    confirmed = bookings.filter(is_confirmed())
    if dates:
        confirmed = confirmed.filter(dates.holds(F.col("arrival_date")))
        if ARRIVAL_MONTH in bookings.columns:
            confirmed = confirmed.filter(dates.touches(F.col(ARRIVAL_MONTH)))
    return with_local_arrival(
        get_market_bookings(confirmed, airports, market), airports
    )


def reported_legs(
    bookings: DataFrame,
    airports: DataFrame,
    dates: DateRange | None = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Like ``reported_rows``, but return one row per passenger leg that is still confirmed."""
    primary_airports = deduplicate_by_code(airports)
    # Airline and origin are part of the leg key, so they can be filtered before the shuffle. The
    # arrival can change between rows, so filter on dates only after resolving the latest one.
    legs = confirmed_legs_with_arrival(
        get_market_bookings(bookings, primary_airports, market)
    )
    if dates:
        legs = legs.filter(dates.holds(F.col("arrival_date")))
    return with_local_arrival(legs, primary_airports)


def daily_counts(arrivals: DataFrame) -> DataFrame:
    """Count ``passengers`` per local arrival date and destination country."""
    return arrivals.groupBy(*COUNTRY_DAY_KEYS).agg(F.count("*").alias("passengers"))


def with_calendar_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_labels("local_arrival_date"))


def report_counts(arrivals: DataFrame) -> DataFrame:
    """Count ``passengers_per_country`` by season, weekday and destination country across years."""
    return (
        with_calendar_labels(arrivals)
        .groupBy(*REPORT_KEYS)
        .agg(F.count("*").alias("passengers_per_country"))
    )


def destination_report(
    bookings: DataFrame,
    airports: DataFrame,
    dates: DateRange | None = None,
    market: Market = HOME_MARKET,
    latest_status: bool = False,
) -> DataFrame:
    """Build the main report, ordered and numbered by ``row_no``.

    Rows are sorted by season name descending, weekday name ascending, passenger count descending
    and then country. If ``latest_status`` is set, the report counts ``reported_legs`` instead of
    ``reported_rows``.
    """
    get_arrivals = reported_legs if latest_status else reported_rows
    order_window = Window.orderBy(
        F.desc("season"),
        "weekday",
        F.desc("passengers_per_country"),
        "destination_country",
    )
    counts = report_counts(get_arrivals(bookings, airports, dates, market))
    return counts.withColumn("row_no", F.row_number().over(order_window)).orderBy(
        "row_no"
    )


def resolved_legs_report(
    bookings: DataFrame,
    airports: DataFrame,
    dates: DateRange | None = None,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Build the main report from ``resolve_current_legs``, the best available proxy for seats."""
    primary_airports = deduplicate_by_code(airports)
    legs = resolve_current_legs(get_market_bookings(bookings, primary_airports, market))
    return destination_report(legs, primary_airports, dates, market)


def daily_report(arrivals: DataFrame) -> DataFrame:
    """Build the daily breakdown of the main report, ordered by date descending."""
    order_window = Window.orderBy(
        F.desc("local_arrival_date"), F.desc("passengers"), "destination_country"
    )
    return (
        with_calendar_labels(daily_counts(arrivals))
        .select(*COUNTRY_DAY_KEYS, "season", "weekday", "passengers")
        .withColumn("row_no", F.row_number().over(order_window))
        .orderBy("row_no")
    )


def daily_top_countries(arrivals: DataFrame) -> DataFrame:
    """Return each day's top country, including ties, with its share of that day's passengers."""
    day_window = Window.partitionBy("local_arrival_date")
    passengers = F.col("passengers")
    return (
        daily_counts(arrivals)
        .withColumns(
            {
                "day_passengers": F.sum(passengers).over(day_window),
                "most": F.max(passengers).over(day_window),
            }
        )
        .filter(passengers == F.col("most"))
        .withColumn("share", passengers / F.col("day_passengers"))
        .drop("most")
    )


def daily_leaderboard(daily: DataFrame) -> DataFrame:
    """Return the top country and runner-up per day of ``daily_counts``, breaking ties by name."""
    rank_window = Window.partitionBy("local_arrival_date").orderBy(
        F.desc("passengers"), "destination_country"
    )
    return (
        daily.select(
            "local_arrival_date",
            F.col("destination_country").alias("top_country"),
            F.col("passengers").alias("top_passengers"),
            F.lead("destination_country").over(rank_window).alias("runner_up"),
            F.lead("passengers").over(rank_window).alias("runner_up_passengers"),
            F.row_number().over(rank_window).alias("place"),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def seasonal_top_countries(arrivals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's ``top_n`` countries, including ties, with one column per weekday."""
    weekday_counts = [
        F.count_if(F.weekday("local_arrival_date") == index).alias(name.lower())
        for index, name in enumerate(WEEKDAYS)
    ]
    season_window = Window.partitionBy("season")
    return (
        with_calendar_labels(arrivals)
        .groupBy("season", "destination_country")
        .agg(F.count("*").alias("passengers"), *weekday_counts)
        .select(
            "season",
            "destination_country",
            F.rank()
            .over(season_window.orderBy(F.desc("passengers")))
            .alias("country_rank"),
            "passengers",
            (F.col("passengers") / F.sum("passengers").over(season_window)).alias(
                "share"
            ),
            *(name.lower() for name in WEEKDAYS),
        )
        .filter(F.col("country_rank") <= top_n)
    )


def subtotals(arrivals: DataFrame) -> DataFrame:
    """Count passengers and distinct travellers over a cube of season, weekday and country.

    ``rolled_up`` is a bitmask of the aggregated dimensions: season (4), weekday (2), country (1).
    """
    # The cube expands its input eightfold, so pre-aggregate to one row per group and traveller.
    per_traveller = with_calendar_labels(arrivals).groupBy(*REPORT_KEYS, "uci").count()
    return per_traveller.cube(*REPORT_KEYS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("passengers"),
        F.count_distinct("uci").alias("travellers"),
    )


def passenger_mix(arrivals: DataFrame) -> DataFrame:
    """Summarize passenger types and ages per destination country, ignoring out-of-range ages."""
    passenger_type = F.upper("passenger_type")
    adults = F.count_if(passenger_type == codes.ADULT)
    children = F.count_if(passenger_type == codes.CHILD)
    valid_age = F.when(codes.is_possible_age(F.col("age")), F.col("age"))
    return arrivals.groupBy("destination_country").agg(
        F.count("*").alias("passengers"),
        adults.alias("adults"),
        children.alias("children"),
        (F.count("*") - adults - children).alias("other_types"),
        F.count(valid_age).alias("known_ages"),
        F.avg(valid_age).alias("average_age"),
        # The median keeps one counter per distinct value, and there are only 151 possible ages.
        F.median(valid_age).alias("median_age"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed ``first_day`` and ``last_day``, and an ``error`` if missing or invalid."""
    parsed_dates = {
        "first_day": parse_compact_date(F.col("start_date")),
        "last_day": parse_compact_date(F.col("end_date")),
    }
    checks = [
        (F.col("start_date").isNotNull(), "Missing start_date"),
        (F.col("first_day").isNotNull(), "Invalid start_date"),
        (F.col("end_date").isNotNull(), "Missing end_date"),
        (F.col("last_day").isNotNull(), "Invalid end_date"),
    ]
    return requests.withColumns(parsed_dates).withColumn("error", first_failure(checks))


def build_request_reports(
    arrivals: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Build the report for every valid request in a single pass over the bookings.

    Bookings are pre-aggregated to daily counts. Each request is exploded into the months that it
    spans, which turns the range join into an equi-join on month.
    """
    counts_by_day = (
        with_calendar_labels(arrivals)
        .groupBy(utc_date("arrival_date").alias("day"), *REPORT_KEYS)
        .count()
        .withColumn("month", F.year("day") * 12 + F.month("day"))
    )
    months = F.sequence(
        *(F.year(day) * 12 + F.month(day) for day in ("first_day", "last_day"))
    )
    return (
        validated_requests.filter(F.col("first_day") <= F.col("last_day"))
        .select("request_id", "first_day", "last_day", F.explode(months).alias("month"))
        .join(counts_by_day, "month")
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("request_id", *REPORT_KEYS)
        .agg(F.sum("count").alias("passengers_per_country"))
    )
