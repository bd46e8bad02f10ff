"""Forecasting, prediction, segmentation and recommendation models trained on bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxledger.analytics import launches
from paxledger.analytics.destinations import daily_counts, reported_rows
from paxledger.models import (
    cancellations,
    durations,
    forecast,
    recommendations,
    route_demand,
    segments,
)
from paxledger.plans.dates import FORECAST_DAYS, LAUNCH_REVIEW_DAY, TRAINING_CUTOFF
from paxledger.sources.dataset import read_bookings_and_airports, read_table


def forecast_country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily passengers per destination country for one quarter."""
    daily_df = daily_counts(reported_rows(*read_bookings_and_airports(spark, data_dir)))
    return forecast.forecast_daily_passengers(daily_df, FORECAST_DAYS)


def predict_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout leg's cancellation probability at booking time and its actual outcome."""
    return cancellations.predict_cancellation_risk(
        *read_bookings_and_airports(spark, data_dir), TRAINING_CUTOFF
    )


def estimate_missing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for flights with no arrival time, plus holdout flights for validation."""
    return durations.predict_durations(
        *read_bookings_and_airports(spark, data_dir), TRAINING_CUTOFF
    )


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster travellers into five segments by age, booking lead time and flight frequency."""
    return segments.segment_travellers(read_table(spark, data_dir, "bookings"))


def recommend_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three countries to each traveller that they have not flown to."""
    tables = read_bookings_and_airports(spark, data_dir)
    return recommendations.recommend_countries(*tables, TRAINING_CUTOFF)


def estimate_new_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual passengers per candidate KL route from its home country, by season and weekday."""
    return route_demand.new_route_demand(*read_bookings_and_airports(spark, data_dir))


def route_launch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual passengers on each launched route with its out-of-sample estimate."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("route_launches", "launch_bookings")
    )
    demand_df = estimate_new_route_demand(spark, data_dir)
    return launches.compare_with_estimates(*tables, demand_df, LAUNCH_REVIEW_DAY)
