"""Country recommendations per traveller, using item-based collaborative filtering.

A candidate's score is its co-visit rate with each of the traveller's visited countries, summed.
Rates for rarely visited countries are noisy, so they are smoothed towards overall popularity.

Travellers with the same set of countries get the same recommendations, so counting and scoring run
once per distinct set. The data stays distributed, and there is no limit on the number of countries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.legs import is_confirmed
from paxledger.functions.times import utc_midnight
from paxledger.operators.joins import broadcast_if_small, join_group_aggregates
from paxledger.sources.scratch import MaterializedResult

# Prior strength: the visitor count at which a country's own co-visit rates get 50% weight.
_PRIOR_VISITORS = 100


def recommend_countries(
    bookings: DataFrame, airports: DataFrame, cutoff: dt.date, top_k: int = 3
) -> DataFrame:
    """Rank the ``top_k`` unvisited countries for each traveller who flew before ``cutoff``."""
    flown = bookings.filter(
        is_confirmed() & (F.col("departure_date") < utc_midnight(cutoff))
    )
    # collect_set deduplicates countries, so the set stays small even for travellers with many rows.
    travellers = MaterializedResult(
        join_airport(flown, deduplicate_by_code(airports), "destination", "country")
        .groupBy("uci")
        .agg(F.sort_array(F.collect_set("destination_country")).alias("visited"))
    ).rows
    country_sets = MaterializedResult(
        travellers.groupBy("visited").agg(F.count("*").alias("travellers"))
    ).rows

    rank_window = Window.partitionBy("visited").orderBy(
        F.desc("score"), "destination_country"
    )
    suggestion = F.struct("suggestion_no", "destination_country", "score")
    suggestions = MaterializedResult(
        _score_candidates(country_sets, top_k)
        .withColumn("suggestion_no", F.row_number().over(rank_window))
        .filter(F.col("suggestion_no") <= top_k)
        .groupBy("visited", "travellers")
        .agg(F.collect_list(suggestion).alias("suggestions"))
    ).rows
    joined = join_group_aggregates(travellers, suggestions, "visited", "travellers")
    return joined.select("uci", F.inline("suggestions"))


def _score_candidates(country_sets: DataFrame, top_k: int) -> DataFrame:
    """Compute the ``score`` of every country that could rank in a visited set's ``top_k``."""
    visits = country_sets.withColumn("country", F.explode("visited"))
    total = F.sum("travellers")
    # The unpartitioned window holds only one row per country.
    country_stats = MaterializedResult(
        visits.groupBy("country")
        .agg(total.alias("visitors"))
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("visitors"), "country"))
        )
        .withColumn(
            "popularity", F.col("visitors") / (country_sets.agg(total).first()[0] or 1)
        )
        .withColumn("evidence", F.col("visitors") + _PRIOR_VISITORS)
    ).rows
    popularity = broadcast_if_small(
        country_stats.withColumnRenamed("country", "destination_country")
    )

    # Partition by visited set once; later steps reuse it, so the score rows are never shuffled.
    weighted_visits = (
        country_sets.repartition("visited")
        .withColumn("country", F.explode("visited"))
        .join(
            broadcast_if_small(country_stats.select("country", "evidence")), "country"
        )
        .withColumn(
            "prior",
            F.sum(_PRIOR_VISITORS / F.col("evidence")).over(
                Window.partitionBy("visited")
            ),
        )
    )
    return (
        weighted_visits.join(
            broadcast_if_small(_generate_candidates(visits, popularity, top_k)),
            "country",
        )
        .filter(~F.array_contains("visited", F.col("destination_country")))
        .groupBy("visited", "travellers", "destination_country")
        .agg(
            F.sum(F.col("fellows") / F.col("evidence")).alias("shares"),
            F.max("prior").alias("prior"),
        )
        .join(
            popularity.select("destination_country", "popularity"),
            "destination_country",
        )
        .withColumn("score", F.col("shares") + F.col("prior") * F.col("popularity"))
    )


def _generate_candidates(
    visits: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate destinations for each ``country``, with co-visitor counts in ``fellows``.

    A destination with no co-visitors can only qualify as a popularity fallback.
    """
    co_visits = (
        visits.withColumn("destination_country", F.explode("visited"))
        .groupBy("country", "destination_country")
        .agg(F.sum("travellers").alias("fellows"))
    )
    fallbacks = (
        visits.groupBy("country")
        .agg((F.max(F.size("visited")) + top_k).alias("place"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), "place")))
        .join(popularity, "place")
        .select("country", "destination_country", F.lit(0))
    )
    return MaterializedResult(co_visits.union(fallbacks)).rows
