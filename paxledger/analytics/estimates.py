"""Sketch- and sample-based estimates that accept a known error for a fixed-size shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.destinations import (
    HOME_MARKET,
    Market,
    report_counts,
    reported_rows,
)
from paxledger.analytics.legs import ROUTE_KEYS, is_confirmed
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import DAY, micros_between, utc_date, utc_month
from paxledger.sources.scratch import MaterializedResult

# Log2 of the sketch sizes. Standard errors are 0.8% at 8 KB (HLL) and 1.1% at 64 KB (theta).
HLL_LG_K = 14
THETA_LG_K = 13

LEAD_TIME_PERCENTILES = (10, 50, 90, 99)
# The quantile rank error is at most 0.14%, with 99% confidence.
KLL_SIZE = 2_048

_MERGE_BUCKETS_PER_GROUP = 256


def monthly_traveller_sketches(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count rows and build a traveller HLL sketch per destination country and UTC arrival month."""
    arrivals = _confirmed_with_destination_country(
        bookings.filter(all_not_null("arrival_date")), airports
    )
    return _aggregate_sketches(
        arrivals.withColumn("month", utc_month("arrival_date")),
        ["destination_country", "month"],
        build=F.hll_sketch_agg(_traveller_hash(), HLL_LG_K),
        merge=F.hll_union_agg("sketch"),
    )


def travellers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct travellers per month, per year and overall by merging monthly sketches."""
    year = F.format_string("%04d", F.year("month"))
    month = F.format_string("%s-%02d", year, F.month("month"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("destination_country", "period")
        .agg(
            F.sum("booking_rows").alias("booking_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers"),
        )
    )


def shared_travellers(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Estimate distinct travellers and their overlap for each pair of destination countries.

    Traveller rows are never self-joined or shuffled. Each country is aggregated to one theta
    sketch, and each result row intersects two of them.
    """
    country_sketches = _aggregate_sketches(
        _confirmed_with_destination_country(bookings, airports),
        ["destination_country"],
        build=F.theta_sketch_agg(_traveller_hash(), THETA_LG_K),
        merge=F.theta_union_agg("sketch", THETA_LG_K),
    )
    numbered_sketches = MaterializedResult(
        country_sketches.drop("booking_rows")
        .withColumn("travellers", F.theta_sketch_estimate("sketch"))
        .withColumn(
            "number", F.row_number().over(Window.orderBy("destination_country"))
        )
    ).rows
    sketches_a = numbered_sketches.toDF(
        "country_a", "sketch_a", "travellers_a", "number"
    )
    sketches_b = (
        numbered_sketches.toDF("country_b", "sketch_b", "travellers_b", "number")
        .filter(F.col("number") > 1)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("number") - 1)))
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return sketches_b.join(sketches_a, "number").select(
        "country_a",
        "country_b",
        "travellers_a",
        "travellers_b",
        overlap.alias("shared_travellers"),
    )


def lead_time_quantiles(bookings: DataFrame) -> DataFrame:
    """Estimate per-route quantiles of the days between confirmation and departure."""
    lead_time_days = micros_between("event_time", "departure_date") / DAY
    route_sketches = _aggregate_sketches(
        _dated_confirmations(bookings),
        ROUTE_KEYS,
        build=F.kll_sketch_agg_double(lead_time_days, KLL_SIZE),
        merge=F.kll_merge_agg_double("sketch", KLL_SIZE),
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_days"
        )
        for percentile in LEAD_TIME_PERCENTILES
    )
    return route_sketches.select(*ROUTE_KEYS, "booking_rows", *quantiles)


def busiest_routes(bookings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes with at least ``min_share`` of a year's rows, using a frequent-items sketch.

    The count error is at most a quarter of that share, so there are no false negatives, and no
    route with less than half of that share is returned.
    """
    max_error = min_share / 4
    share_threshold = min_share - max_error
    # The sketch overestimates by at most 3.5 * row count / capacity.
    capacity = F.lit(math.ceil(3.5 / max_error))
    yearly_sketches = _aggregate_sketches(
        _dated_confirmations(bookings).withColumn(
            "departure_year", F.year(utc_date("departure_date"))
        ),
        ["departure_year"],
        build=F.call_function(
            "approx_top_k_accumulate", F.to_json(F.array(*ROUTE_KEYS)), capacity
        ),
        merge=F.call_function("approx_top_k_combine", F.col("sketch"), capacity),
    )
    top_routes = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    route_airports = F.from_json("item", "array<string>")
    return (
        yearly_sketches.select(
            "departure_year",
            F.col("booking_rows").alias("year_rows"),
            F.inline(top_routes),
        )
        .filter(F.col("count") >= share_threshold * F.col("year_rows"))
        .select(
            "departure_year",
            *(
                route_airports[index].alias(name)
                for index, name in enumerate(ROUTE_KEYS)
            ),
            "year_rows",
            F.col("count").alias("passengers"),
        )
    )


def report_preview(
    bookings: DataFrame,
    airports: DataFrame,
    sampling_factor: int = 10,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Estimate the destination report and standard errors from a 1-in-``sampling_factor`` sample.

    ``bookings`` must be read from Parquet. Rows are sampled by a hash of their file position, so
    the sample is reproducible on any cluster and duplicate rows are sampled independently.
    """
    file_metadata = bookings.metadataColumn("_metadata")
    row_hash = F.xxhash64(
        "arrival_date", file_metadata["file_name"], file_metadata["row_index"]
    )
    sample = bookings.filter(F.pmod(row_hash, F.lit(sampling_factor)) == 0)
    sample_count = F.col("sampled_rows")
    return (
        report_counts(reported_rows(sample, airports, market=market))
        .withColumnRenamed("passengers_per_country", "sampled_rows")
        .withColumn("estimated_passengers", sample_count * sampling_factor)
        .withColumn(
            "standard_error",
            F.sqrt(sample_count * sampling_factor * (sampling_factor - 1)),
        )
    )


def _aggregate_sketches(
    df: DataFrame, group_keys: list[str], build: Column, merge: Column
) -> DataFrame:
    """Aggregate each group to a ``booking_rows`` count and a merged ``sketch``.

    Every input split builds a sketch per group. A single task cannot merge the sketches from a
    million splits, so they are merged in two stages.
    """
    return (
        df.withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS_PER_GROUP)
        .groupBy(*group_keys, "merger")
        .agg(F.count("*").alias("booking_rows"), build.alias("sketch"))
        .groupBy(*group_keys)
        .agg(F.sum("booking_rows").alias("booking_rows"), merge.alias("sketch"))
    )


def _confirmed_with_destination_country(
    bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    confirmed = bookings.filter(is_confirmed())
    return join_airport(
        confirmed, deduplicate_by_code(airports), "destination", "country"
    )


def _dated_confirmations(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_confirmed() & all_not_null(*ROUTE_KEYS, "departure_date"))


def _traveller_hash() -> Column:
    """Hash the passenger id, because sketches ignore empty strings, which are valid ids."""
    return F.xxhash64("uci")
