"""Passenger leg lifecycle: status changes, cancellations and rescheduling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.legs import (
    AIRLINE_ROUTE_KEYS,
    LEG_KEYS,
    ROUTE_KEYS,
    has_latest_status,
    normalize_status_case,
    is_confirmed,
    latest_row_sort_key,
)
from paxledger.functions.codes import CANCELLED
from paxledger.functions.columns import all_not_null, share_of_group
from paxledger.functions.times import DAY, HOUR, micros_between, utc_month
from paxledger.operators.joins import prefilter_by_keys
from paxledger.operators.timeline import (
    TimelineTransform,
    Timeline,
    transform_timelines,
)
from paxledger.sources.scratch import MaterializedResult

LATE_CANCELLATION_WINDOW = 7 * DAY
MAX_RESCHEDULE_GAP = DAY

# Leg keys without the departure date, which cancellations may omit and rescheduling changes.
_UNDATED_LEG_KEYS = ["uci", *AIRLINE_ROUTE_KEYS]


def status_periods(bookings: DataFrame) -> DataFrame:
    """Build each leg's status history as consecutive validity periods (SCD Type 2).

    Statuses are upper-cased and the last period is open-ended. When rows share an event time, the
    smallest status is used. ``observations`` is the number of distinct event times in the period.
    """

    def build_periods(events: DataFrame, timeline: Timeline) -> DataFrame:
        events = timeline.with_next(
            _with_change_flag(events, timeline), "next", F.col("event_time")
        )
        return (
            timeline.with_running_sum(
                events, "period_no", F.col("is_change").cast("int")
            )
            .groupBy(
                *LEG_KEYS,
                F.col("period_no").cast("int").alias("period_no"),
                "booking_status",
            )
            .agg(
                F.min("event_time").alias("valid_from"),
                F.max_by("next", "event_time").alias("valid_to"),
                F.count("*").alias("observations"),
            )
        )

    return _apply_over_status_history(bookings, build_periods)


def transition_summary(bookings: DataFrame) -> DataFrame:
    """Summarize the frequency and timing of transitions between ``status_periods`` per airline.

    A null ``to_status`` represents legs with no further status change.
    """

    def extract_transitions(events: DataFrame, timeline: Timeline) -> DataFrame:
        changes = _with_change_flag(events, timeline).filter("is_change")
        return timeline.with_next(
            changes, "next", F.struct("booking_status", "event_time")
        ).select(
            "operating_airline",
            F.col("booking_status").alias("from_status"),
            F.col("next.booking_status").alias("to_status"),
            (micros_between("event_time", "next.event_time") / HOUR).alias("hours"),
        )

    group_keys = ["operating_airline", "from_status"]
    return (
        _apply_over_status_history(bookings, extract_transitions)
        .groupBy(*group_keys, "to_status")
        .agg(F.count("*").alias("transitions"), F.avg("hours").alias("average_hours"))
        .withColumn("share", share_of_group("transitions", *group_keys))
        .select(*group_keys, "to_status", "transitions", "share", "average_hours")
    )


def cancellation_summary(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize cancellations and late cancellations among legs that were ever confirmed.

    A leg counts as cancelled if its latest status is CANCELLED.
    """
    legs = (
        normalize_status_case(bookings)
        .filter(all_not_null("departure_date"))
        .groupBy(*LEG_KEYS)
        .agg(
            F.bool_or(is_confirmed()).alias("was_confirmed"),
            has_latest_status(CANCELLED).alias("is_cancelled"),
            F.max("event_time").alias("last_event"),
        )
        .filter("was_confirmed")
        .withColumn("departure_month", utc_month("departure_date"))
    )
    is_late = micros_between("last_event", "departure_date") < LATE_CANCELLATION_WINDOW
    return (
        join_airport(
            legs, deduplicate_by_code(airports), "destination", "country", how="left"
        )
        .groupBy("operating_airline", "destination_country", "departure_month")
        .agg(
            F.count("*").alias("confirmed_legs"),
            F.count_if("is_cancelled").alias("cancelled_legs"),
            F.count_if(F.col("is_cancelled") & is_late).alias("late_cancellations"),
        )
        .withColumn(
            "cancellation_rate", F.col("cancelled_legs") / F.col("confirmed_legs")
        )
    )


def match_undated_cancellations(bookings: DataFrame) -> DataFrame:
    """Match each cancellation without a departure to the latest dated confirmation at or before it.

    This as-of join avoids generating row pairs: it unions confirmations and cancellations into one
    timeline and forward-fills the latest confirmation. Null airports never match.
    """

    def forward_fill_confirmation(events: DataFrame, timeline: Timeline) -> DataFrame:
        confirmation = F.struct(
            F.col("event_time").alias("confirmed_at"), "departure_date"
        )
        dated_confirmation = F.when(all_not_null("departure_date"), confirmation)
        return timeline.with_running_max(events, "match", dated_confirmation)

    is_dated_confirmation = is_confirmed() & all_not_null(*ROUTE_KEYS, "departure_date")
    is_undated_cancellation = (F.col("booking_status") == CANCELLED) & F.col(
        "departure_date"
    ).isNull()
    normalized = normalize_status_case(bookings)
    cancellations = MaterializedResult(
        normalized.filter(is_undated_cancellation)
        .select(*_UNDATED_LEG_KEYS, "event_time")
        .distinct()
    ).rows
    confirmations = (
        prefilter_by_keys(
            normalized.filter(is_dated_confirmation), cancellations, _UNDATED_LEG_KEYS
        )
        .groupBy(*_UNDATED_LEG_KEYS, "event_time")
        .agg(F.min("departure_date").alias("departure_date"))
    )
    events = confirmations.unionByName(cancellations, allowMissingColumns=True)
    return (
        transform_timelines(
            events,
            Timeline(_UNDATED_LEG_KEYS, ["event_time"]),
            forward_fill_confirmation,
            bookings,
        )
        .filter(F.col("departure_date").isNull())
        .select(
            *_UNDATED_LEG_KEYS, F.col("event_time").alias("cancelled_at"), "match.*"
        )
    )


def rescheduled_legs(bookings: DataFrame) -> DataFrame:
    """Return one row per chain of rescheduled departures.

    A chain groups a passenger's departures on one airline and route, each within
    ``MAX_RESCHEDULE_GAP`` of the previous one. The original departure comes from the chain's first
    event, and the current departure and status from its latest event.
    """
    original_leg = F.min(F.struct("first_event", "departure_date"))
    return _aggregate_reschedule_chains(
        bookings,
        F.count("*").alias("departures"),
        original_leg["departure_date"].alias("original_departure"),
        _latest_leg()["departure_date"].alias("current_departure"),
        _latest_leg()["booking_status"].alias("current_status"),
    ).filter(F.col("departures") > 1)


def resolve_current_legs(bookings: DataFrame) -> DataFrame:
    """Return the current state of each deduplicated leg, with the status upper-cased.

    Using the latest status alone counts a rescheduled departure as a second leg and misses
    cancellations without a departure date. This first backfills those dates from the matching
    confirmations, then reduces each reschedule chain to its latest row.
    """
    dated_cancellations = (
        match_undated_cancellations(bookings)
        .withColumnRenamed("cancelled_at", "event_time")
        .withColumn("booking_status", F.lit(CANCELLED))
    )
    events = normalize_status_case(bookings).unionByName(
        MaterializedResult(dated_cancellations).rows, allowMissingColumns=True
    )
    state_columns = (
        f"current.{name}"
        for name in ("booking_status", "departure_date", "arrival_date")
    )
    return _aggregate_reschedule_chains(events, _latest_leg().alias("current")).select(
        *_UNDATED_LEG_KEYS, *state_columns
    )


def _aggregate_reschedule_chains(bookings: DataFrame, *aggregates: Column) -> DataFrame:
    """Group legs into reschedule chains and apply ``aggregates`` to each chain.

    The aggregates can reference each leg's ``first_event`` and latest state.
    """
    departure = F.col("departure_date")
    continues_chain = (
        micros_between("previous_departure", departure) <= MAX_RESCHEDULE_GAP
    )

    def aggregate_chains(legs: DataFrame, timeline: Timeline) -> DataFrame:
        legs = timeline.with_previous(legs, "previous_departure", departure)
        chain_start = F.when(continues_chain, None).otherwise(departure)
        legs = timeline.with_running_max(legs, "earliest_departure", chain_start)
        return legs.groupBy(*_UNDATED_LEG_KEYS, "earliest_departure").agg(*aggregates)

    def reduce_to_legs(events: DataFrame) -> DataFrame:
        latest = F.min(latest_row_sort_key("arrival_date")).alias("latest")
        legs = events.groupBy(*LEG_KEYS).agg(
            F.min("event_time").alias("first_event"), latest
        )
        return legs.select(*LEG_KEYS, "first_event", "latest.*")

    dated_bookings = bookings.filter(all_not_null(*ROUTE_KEYS, "departure_date"))
    return transform_timelines(
        dated_bookings,
        Timeline(_UNDATED_LEG_KEYS, ["departure_date"]),
        aggregate_chains,
        reduce=reduce_to_legs,
    )


def _latest_leg() -> Column:
    """Return an aggregate expression that selects a chain's latest leg by event time.

    Ties are broken by smallest status, then latest departure.
    """
    event_time_desc, departure_desc = (
        -F.unix_micros(name) for name in ("event_time", "departure_date")
    )
    return F.min(
        F.struct(
            event_time_desc,
            "booking_status",
            departure_desc,
            "departure_date",
            "arrival_date",
        )
    )


def _apply_over_status_history(
    bookings: DataFrame, transform: TimelineTransform
) -> DataFrame:
    """Apply ``transform`` to each leg's status history, deduplicated by event time."""

    def deduplicate_events(events: DataFrame) -> DataFrame:
        status = F.min(F.upper("booking_status")).alias("booking_status")
        return events.groupBy(*LEG_KEYS, "event_time").agg(status)

    return transform_timelines(
        bookings,
        Timeline(LEG_KEYS, ["event_time"]),
        transform,
        reduce=deduplicate_events,
    )


def _with_change_flag(events: DataFrame, timeline: Timeline) -> DataFrame:
    status = F.col("booking_status")
    with_previous_status = timeline.with_previous(events, "previous_status", status)
    return with_previous_status.withColumn(
        "is_change", ~status.eqNullSafe(F.col("previous_status"))
    )
