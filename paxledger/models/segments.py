"""Traveller segmentation by age, booking lead time and flight frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.legs import is_confirmed
from paxledger.functions.codes import is_possible_age
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import DAY, micros_between
from paxledger.schemas import BOOKINGS
from paxledger.sources.scratch import MaterializedResult

_SEED = 1


def build_traveller_profiles(bookings: DataFrame) -> DataFrame:
    """Aggregate each passenger's distinct confirmed rows with a departure date and a valid age."""
    lead_days = F.greatest(
        micros_between("event_time", "departure_date") / DAY, F.lit(0)
    )
    return (
        bookings.filter(
            is_confirmed()
            & all_not_null("departure_date")
            & is_possible_age(F.col("age"))
        )
        .select(*BOOKINGS.names)
        .distinct()
        .groupBy("uci")
        .agg(
            F.avg("age").alias("average_age"),
            F.avg(lead_days).alias("average_lead_days"),
            F.count_distinct("departure_date").alias("flights"),
        )
    )


def segment_travellers(bookings: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to ``build_traveller_profiles``, numbered from 1 (youngest)."""
    profiles = MaterializedResult(build_traveller_profiles(bookings)).rows
    features = [F.col("average_age"), F.log1p("average_lead_days"), F.log("flights")]
    moments = profiles.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(1))

    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=0.005).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)
