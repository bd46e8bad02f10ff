"""Route launch metrics: passenger ramp-up and actual versus estimated demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.legs import ROUTE_KEYS, confirmed_legs
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import SEASONS, WEEKDAYS, calendar_labels, utc_date
from paxledger.sources.scratch import MaterializedResult

# Average number of days per year in each (season, weekday) combination.
_DAYS_PER_SEASON_WEEKDAY = 365.25 / (len(SEASONS) * len(WEEKDAYS))


def ramp_up(
    launches: DataFrame, bookings: DataFrame, end_date: dt.date, max_weeks: int = 26
) -> DataFrame:
    """Return weekly and cumulative passenger counts for each new route's first ``max_weeks`` weeks.

    Only weeks completed by ``end_date`` are included. ``week_no`` starts at 1 and has no gaps.
    Each leg whose latest row is confirmed counts as one passenger on its UTC departure date.
    Routes listed more than once use their earliest opening date.
    """
    completed_weeks = F.least(
        F.floor((F.datediff(F.lit(end_date), "opens_on") + 1) / 7), F.lit(max_weeks)
    )
    week_no = F.floor(F.datediff("day", "opens_on") / 7).cast("int") + 1
    weekly_passengers = (
        _route_opening_dates(launches)
        .join(_daily_passengers(bookings), ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS, week_no.alias("week_no"))
        .agg(F.sum("passengers").alias("passengers"))
    )
    running_total = F.sum("passengers").over(
        Window.partitionBy(*ROUTE_KEYS).orderBy("week_no")
    )
    return (
        _route_opening_dates(launches)
        .filter(completed_weeks > 0)
        .withColumn(
            "week_no", F.explode(F.sequence(F.lit(1), completed_weeks.cast("int")))
        )
        .join(weekly_passengers, [*ROUTE_KEYS, "week_no"], "left")
        .fillna(0, "passengers")
        .select(
            *ROUTE_KEYS,
            "opens_on",
            "week_no",
            "passengers",
            running_total.alias("passengers_so_far"),
        )
    )


def compare_with_estimates(
    launches: DataFrame, bookings: DataFrame, demand: DataFrame, end_date: dt.date
) -> DataFrame:
    """Compare actual and estimated passengers for each new route from opening through ``end_date``.

    ``demand`` is the output of ``new_route_demand`` on bookings that exclude these routes. It is
    joined to each day of service by season and weekday. Routes missing from it get a null estimate.

    Routes are launched for reasons not captured in bookings, so the estimates may all be biased
    low. ``calibrated_passengers`` scales a route's estimate by the actual-to-estimated ratio of the
    other routes (leave-one-out calibration).
    """
    days_open = F.datediff(F.lit(end_date), "opens_on") + 1
    demand_keys = [*ROUTE_KEYS, "season", "weekday"]
    routes = MaterializedResult(
        _route_opening_dates(launches)
        .filter(days_open > 0)
        .withColumn("day", F.explode(F.sequence(F.lit(0), days_open - 1)))
        .withColumn("day", F.date_add("opens_on", "day"))
        .withColumns(calendar_labels("day"))
        .join(_daily_passengers(bookings), [*ROUTE_KEYS, "day"], "left")
        .join(demand.select(*demand_keys, "estimated_passengers"), demand_keys, "left")
        .groupBy(*ROUTE_KEYS, "opens_on")
        .agg(
            F.count("*").alias("days_open"),
            F.coalesce(F.sum("passengers"), F.lit(0)).alias("actual_passengers"),
            (F.sum("estimated_passengers") / _DAYS_PER_SEASON_WEEKDAY).alias(
                "estimated_passengers"
            ),
        )
    ).rows
    actual = F.col("actual_passengers")
    estimated = F.col("estimated_passengers")
    totals = (
        routes.filter(estimated.isNotNull())
        .agg(F.sum(actual), F.sum(estimated))
        .first()
    )
    calibration_factor = F.try_divide(
        F.lit(totals[0]) - actual, F.lit(totals[1]) - estimated
    )
    return routes.withColumn("calibrated_passengers", estimated * calibration_factor)


def _route_opening_dates(launches: DataFrame) -> DataFrame:
    valid_launches = launches.filter(all_not_null(*ROUTE_KEYS, "opens_on"))
    return valid_launches.groupBy(*ROUTE_KEYS).agg(F.min("opens_on").alias("opens_on"))


def _daily_passengers(bookings: DataFrame) -> DataFrame:
    legs = confirmed_legs(bookings.filter(all_not_null(*ROUTE_KEYS, "departure_date")))
    by_route_and_day = legs.groupBy(
        *ROUTE_KEYS, utc_date("departure_date").alias("day")
    )
    return by_route_and_day.agg(F.count("*").alias("passengers"))
