"""Predict the cancellation risk of newly booked passenger legs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.legs import LEG_KEYS, has_latest_status, normalize_status_case
from paxledger.functions import codes
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import DAY, micros_between, utc_midnight
from paxledger.sources.scratch import MaterializedResult

_FEATURES = [
    "operating_airline",
    "lead",
    "age_band",
    "passenger_type",
    "destination_country",
]


def predict_cancellation_risk(
    bookings: DataFrame, airports: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on legs departing before ``cutoff`` and score those departing on or after it.

    Features come from each leg's first event, excluding its status. ``cancelled`` is the actual
    outcome. The features are coarse enough to aggregate the training data into weighted feature
    combinations, so the logistic regression never iterates over individual legs.
    """
    is_training = F.col("departure_date") < utc_midnight(cutoff)
    legs = MaterializedResult(_build_leg_features(bookings, airports)).rows
    label = F.col("cancelled").cast("double").alias("label")
    training_df = MaterializedResult(
        legs.filter(is_training).groupBy(*_FEATURES, label).count()
    ).rows
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()

    scoring_df = legs.filter(~is_training)
    if min_label == max_label:
        probability = F.lit(min_label or 0.0)
    else:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=2**12
        )
        regression = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=30, tol=1e-5
        )
        model = regression.fit(hasher.transform(training_df))
        scoring_df = model.transform(hasher.transform(scoring_df))
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(
        *LEG_KEYS, "cancelled", probability.alias("cancel_probability")
    )


def _build_leg_features(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    age = F.when(codes.is_possible_age(F.col("age")), F.col("age"))
    event_struct = F.struct(
        "event_time", age.isNull(), age.alias("age"), "passenger_type"
    )
    legs = (
        normalize_status_case(bookings)
        .filter(all_not_null("departure_date"))
        .groupBy(*LEG_KEYS)
        .agg(
            has_latest_status(codes.CANCELLED).alias("cancelled"),
            F.min(event_struct).alias("first"),
        )
    )
    lead_days = F.greatest(
        micros_between("first.event_time", "departure_date") / DAY, F.lit(0)
    )
    return join_airport(
        legs, deduplicate_by_code(airports), "destination", "country", how="left"
    ).select(
        *LEG_KEYS,
        "cancelled",
        "destination_country",
        F.round(4 * F.log1p(lead_days)).alias("lead"),
        F.floor(F.col("first.age") / 5).cast("string").alias("age_band"),
        F.upper(F.trim("first.passenger_type")).alias("passenger_type"),
    )
