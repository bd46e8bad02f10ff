"""Streaming jobs that keep per-event state to handle arbitrarily late duplicates and join matches.

A watermark would drop late data, and without one executor state grows unbounded. These jobs instead
keep state in append-only tables, partitioned by event time and bucketed by key. Each micro-batch
reads only the partitions around its own events, and shuffles and writes only the keys it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxledger.analytics.legs import (
    LEG_KEYS,
    LEG_SCHEMA,
    ROUTE_KEYS,
    normalize_status_case,
    is_confirmed,
)
from paxledger.functions.codes import CANCELLED, CONFIRMED
from paxledger.functions.columns import all_not_null
from paxledger.functions.times import DAY, MINUTE, micros_between, add_micros, utc_date
from paxledger.operators.joins import join_many_to_many
from paxledger.operators.timeline import Timeline, transform_timelines
from paxledger.schemas import BOOKING_EVENTS_SCHEMA, BOOKINGS
from paxledger.sources.inbox import FileStreamSource
from paxledger.sources.scratch import MaterializedResult, cached, releasing_stored
from paxledger.sources.versioned import AppendOnlyTable, PeriodPartitioning
from paxledger.streaming.live import LiveResult, checkpoint_path

SESSION_GAP = 30 * MINUTE

_SESSIONS_SCHEMA = """
    record_id bigint, session_start timestamp, session_end timestamp, event_count bigint,
    last_event_id bigint, last_envelope_number int, change bigint
"""


def live_distinct_events(
    spark: SparkSession, inbox: FileStreamSource, folder: str, grain: str = "month"
) -> LiveResult:
    """Deduplicate booking events by ID. Duplicates share an event time, and thus a partition."""
    partitioning = PeriodPartitioning("event_time", grain)
    events = AppendOnlyTable(
        spark, f"{folder}/events", BOOKING_EVENTS_SCHEMA, partitioning, ["event_id"]
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(["event_id"])) as incoming:
            events.append(
                batch_id, _filter_new_events(incoming, events, partitioning, batch_id)
            )

    stream = inbox.rows(spark, BOOKING_EVENTS_SCHEMA)
    return LiveResult(
        inbox.start(stream, append_batch, checkpoint_path(folder)), events.read
    )


def live_quick_cancellations(
    spark: SparkSession, inbox: FileStreamSource, folder: str, grain: str = "month"
) -> LiveResult:
    """Emit an alert for each cancellation within a day after a confirmation of the same leg.

    The alert is emitted by the micro-batch that completes the pair, regardless of arrival order.
    """
    partitioning = PeriodPartitioning("event_time", grain)
    status_schema = f"{LEG_SCHEMA}, booking_status string, event_time timestamp"
    status_events = AppendOnlyTable(
        spark, f"{folder}/marks", status_schema, partitioning, LEG_KEYS
    )
    alerts_schema = f"{LEG_SCHEMA}, confirmed_at timestamp, cancelled_at timestamp"
    alerts = AppendOnlyTable(spark, f"{folder}/alerts", alerts_schema)
    lookup_times = [add_micros("event_time", offset) for offset in (-DAY, 0, DAY)]

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        status_events.append(batch_id, batch_df.distinct())
        incoming = status_events.read_since(batch_id)
        affected_periods = status_events.periods_around(batch_id, *lookup_times)
        existing = status_events.matching(incoming, batch_id, affected_periods)
        with releasing_stored(), cached(
            _with_known_flag(existing, incoming)
        ) as flagged:
            alerts.append(batch_id, _new_quick_cancellations(flagged))

    stream = (
        normalize_status_case(inbox.rows(spark, BOOKINGS.schema))
        .filter(all_not_null(*ROUTE_KEYS, "departure_date"))
        .filter(F.col("booking_status").isin(CONFIRMED, CANCELLED))
        .select(*LEG_KEYS, "booking_status", "event_time")
    )
    return LiveResult(
        inbox.start(stream, emit_alerts, checkpoint_path(folder)), alerts.read
    )


def live_edit_sessions(
    spark: SparkSession, inbox: FileStreamSource, folder: str, grain: str = "month"
) -> LiveResult:
    """Sessionize each record's events, starting a new session after a gap above ``SESSION_GAP``.

    Each micro-batch writes only the sessions it inserts or retracts, partitioned by session end.
    A new event can only affect sessions that end after it or within the gap before it, so earlier
    partitions are pruned.
    """
    event_partitioning = PeriodPartitioning("event_time", grain)
    session_partitioning = PeriodPartitioning("session_end", grain)
    seen_schema = (
        "event_id bigint, record_id bigint, envelope_number int, event_time timestamp"
    )
    seen_events = AppendOnlyTable(
        spark, f"{folder}/seen", seen_schema, event_partitioning, ["event_id"]
    )
    sessions = AppendOnlyTable(
        spark,
        f"{folder}/sessions",
        _SESSIONS_SCHEMA,
        session_partitioning,
        ["record_id"],
        _compute_net_changes,
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming:
            seen_events.append(
                batch_id,
                _filter_new_events(incoming, seen_events, event_partitioning, batch_id),
            )
        _upsert_sessions(
            sessions, session_partitioning, seen_events.read_since(batch_id), batch_id
        )

    stream = (
        inbox.rows(spark, BOOKING_EVENTS_SCHEMA)
        .filter(all_not_null("event_time"))
        .drop("passengers", "products")
    )
    query = inbox.start(stream, update_sessions, checkpoint_path(folder))
    return LiveResult(
        query, lambda: sessions.read_reduced().drop("last_envelope_number", "change")
    )


def _filter_new_events(
    events: DataFrame,
    state_table: AppendOnlyTable,
    partitioning: PeriodPartitioning,
    batch_id: int,
) -> DataFrame:
    """Return the events whose ID was not written to the state table by an earlier micro-batch."""
    existing = state_table.matching(events, batch_id, partitioning.touched_by(events))
    return events.join(existing.select("event_id"), "event_id", "left_anti")


def _with_known_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    flagged = existing.withColumn("is_known", F.lit(True)).union(
        incoming.select("*", F.lit(False))
    )
    return flagged.groupBy(*existing.columns).agg(
        F.bool_or("is_known").alias("is_known")
    )


def _new_quick_cancellations(status_events: DataFrame) -> DataFrame:
    """Return matching confirmation and cancellation pairs in which at least one event is new.

    Known cancellations are joined only to new confirmations, so two known rows are never paired.
    """
    day = utc_date("event_time")
    is_known = F.col("is_known")
    confirmations = status_events.filter(is_confirmed()).select(
        *LEG_KEYS, day, is_known, "event_time"
    )
    flags_to_match = F.when(is_known, F.lit([False])).otherwise(F.lit([False, True]))
    # Include the day in the join key to avoid a Cartesian product within a hot leg key.
    cancellations = (
        status_events.filter(F.col("booking_status") == CANCELLED)
        .withColumn("is_known", F.explode(flags_to_match))
        .select(
            *LEG_KEYS,
            F.explode(F.array(day, F.date_sub(day, 1))),
            is_known,
            "event_time",
        )
    )
    join_keys = [*LEG_KEYS, "day", "confirmation_is_known"]
    join_sides = confirmations.toDF(*join_keys, "confirmed_at"), cancellations.toDF(
        *join_keys, "cancelled_at"
    )
    pairs = join_many_to_many(*join_sides, join_keys)
    return pairs.filter(micros_between("confirmed_at", "cancelled_at").between(1, DAY))


def _upsert_sessions(
    sessions: AppendOnlyTable,
    partitioning: PeriodPartitioning,
    events: DataFrame,
    version: int,
) -> None:
    """Merge new events, as single-event sessions, into the existing sessions of their records."""
    lookback_period = partitioning.of(add_micros("event_time", -SESSION_GAP))
    earliest_period = events.agg(F.min(lookback_period)).first()[0]
    if earliest_period is None:
        return
    candidate_periods = {
        period for period in sessions.periods() if period >= earliest_period
    }
    single_event_sessions = events.select(
        "record_id", "event_time", "event_time", F.lit(1), "event_id", "envelope_number"
    )
    with releasing_stored():
        existing = MaterializedResult(
            _compute_net_changes(sessions.matching(events, version, candidate_periods))
        ).rows
        partial_sessions = existing.drop("change").union(single_event_sessions)
        merged = transform_timelines(
            partial_sessions,
            Timeline(["record_id"], ["session_start"]),
            _merge_overlapping_sessions,
        )
        retractions = existing.withColumn("change", -F.col("change"))
        changes = retractions.unionByName(merged.withColumn("change", F.lit(1)))
        sessions.append(version, _compute_net_changes(changes))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum inserts (``change`` 1) and retractions (-1) per session, dropping zero totals."""
    sessions = changes.groupBy(*changes.drop("change").columns)
    return sessions.agg(F.sum("change").alias("change")).filter(F.col("change") != 0)


def _merge_overlapping_sessions(pieces: DataFrame, timeline: Timeline) -> DataFrame:
    """Merge a record's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    session_end = F.col("session_end")
    pieces = timeline.with_running_max(
        pieces, "reached", session_end, include_current=False
    )
    is_within_gap = micros_between("reached", "session_start") <= SESSION_GAP
    new_session_start = F.when(is_within_gap, None).otherwise(F.col("session_start"))
    last_event = F.max(F.struct(session_end, "last_envelope_number", "last_event_id"))
    return (
        timeline.with_running_max(pieces, "opened", new_session_start)
        .groupBy("record_id", F.col("opened").alias("session_start"))
        .agg(F.sum("event_count").alias("event_count"), last_event.alias("last"))
        .select("record_id", "session_start", "event_count", "last.*")
    )
