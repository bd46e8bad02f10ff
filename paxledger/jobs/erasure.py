"""Apply erasure requests by deleting or pseudonymising passenger data across the warehouse.

A request covers the passenger's bookings up to the request time; a null timestamp on either side
also counts as covered. Covered data is deleted, unless every request that covers it asks for
pseudonymisation. Only the affected month partitions are rewritten, and they are reclustered only
if the erasure set is too large to broadcast and the join has to shuffle them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.functions.times import utc_month
from paxledger.operators.joins import broadcast_if_small, fits_broadcast
from paxledger.schemas import ARRIVAL_MONTH, BOOKINGS
from paxledger.sources import filesystem, table_changes, warehouse
from paxledger.sources.scratch import MaterializedResult, releasing_stored

EVENT_MONTH = "event_month"
PSEUDONYM_PREFIX = "ERASED-"

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class PassengerTables:
    """The warehouse tables containing passenger ids. ``events``, if set, comes from ``store_events``."""

    bookings: str
    events: str | None
    rejects: str


def store_events(table: str, events: DataFrame) -> None:
    """Create or replace a table of nested booking events, partitioned by event month."""
    with_month = events.withColumn(EVENT_MONTH, utc_month("event_time"))
    warehouse.create_or_replace(
        table, with_month.hint("rebalance", EVENT_MONTH), EVENT_MONTH
    )


def erase(tables: PassengerTables, requests: DataFrame) -> list[str]:
    """Apply erasure requests to the tables. Idempotent, and safe to retry after an interruption.

    Rejected lines cannot be edited, so any with a requested id in quotes is deleted for either action.

    This run leaves no copy of the erased data. It returns stale table folders left by earlier runs,
    such as versions from before a reload. These may contain the same passengers, so the erasure is
    only complete once the caller has deleted them.
    """
    spark = requests.sparkSession
    with releasing_stored():
        requests_by_uci = MaterializedResult(_aggregate_erasure_requests(requests)).rows
        _erase_bookings(table_changes.settled(spark, tables.bookings), requests_by_uci)
        if tables.events:
            _erase_events(table_changes.settled(spark, tables.events), requests_by_uci)
        _erase_rejects(table_changes.settled(spark, tables.rejects), requests_by_uci)
    return [
        folder
        for table in filter(None, vars(tables).values())
        for folder in table_changes.list_stale_folders(spark, table)
        if filesystem.get_folder_size(spark, folder)
    ]


def _aggregate_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return the deletion cutoff and the candidate pseudonyms, in priority order, per ``uci``."""
    cutoff = F.coalesce(F.unix_micros("requested_at"), F.lit(_LATEST))
    is_pseudonym = F.col("action").eqNullSafe("pseudonymise")
    deduplicated = (
        requests.filter(F.col("uci") != "")
        .groupBy("uci", is_pseudonym.alias("is_pseudonym"), cutoff.alias("until"))
        .agg(F.min("erasure_id").alias("erasure_id"))
    )
    # A request can only determine the pseudonym if no later request has a lower id.
    latest_first = Window.partitionBy("uci", "is_pseudonym").orderBy(F.desc("until"))
    is_candidate = F.col("is_pseudonym") & (F.col("erasure_id") == F.col("lowest_id"))
    pseudonyms = F.collect_list(F.when(is_candidate, F.struct("erasure_id", "until")))
    return (
        deduplicated.withColumn("lowest_id", F.min("erasure_id").over(latest_first))
        .groupBy("uci")
        .agg(
            F.max(F.when(~F.col("is_pseudonym"), F.col("until"))).alias(
                "removed_until"
            ),
            F.sort_array(pseudonyms).alias("pseudonyms"),
        )
    )


def _with_erasure_actions(
    df: DataFrame, requests_by_uci: DataFrame, how: str
) -> DataFrame:
    """Add ``is_removed`` and ``pseudonym`` based on ``uci`` and ``event_time``; removal takes priority."""
    event_micros = F.coalesce(F.unix_micros("event_time"), F.lit(_EARLIEST))
    applicable = F.filter(
        "pseudonyms", lambda request: request["until"] >= event_micros
    )
    action_columns = {
        "is_removed": (F.col("removed_until") >= event_micros).eqNullSafe(True),
        "pseudonym": F.concat(
            F.lit(PSEUDONYM_PREFIX), F.get(applicable, 0)["erasure_id"]
        ),
    }
    return df.join(broadcast_if_small(requests_by_uci), "uci", how).withColumns(
        action_columns
    )


def _needs_erasure() -> Column:
    return F.col("is_removed") | F.col("pseudonym").isNotNull()


def _get_affected_months(
    df: DataFrame, month_col: str
) -> tuple[list[dt.date | None], Column]:
    """Return the distinct months in ``df`` and a predicate that matches them, including null."""
    months = [month for (month,) in df.select(month_col).distinct().collect()]
    in_months = F.col(month_col).isin(*filter(None, months))
    return months, (
        in_months | F.col(month_col).isNull() if None in months else in_months
    )


def _erase_bookings(
    table_version: warehouse.TableVersion, requests_by_uci: DataFrame
) -> None:
    existing = table_changes.read_content_with_lineage(
        requests_by_uci.sparkSession, table_version
    )
    to_erase = _with_erasure_actions(existing, requests_by_uci, "inner").filter(
        _needs_erasure()
    )
    months, partition_filter = _get_affected_months(to_erase, ARRIVAL_MONTH)
    if months:
        retained = (
            _with_erasure_actions(
                existing.filter(partition_filter), requests_by_uci, "left"
            )
            .filter(~F.col("is_removed"))
            .withColumn("uci", F.coalesce("pseudonym", "uci"))
            .select(*existing.columns)
        )
        recluster = not fits_broadcast(requests_by_uci)
        table_changes.overwrite_month_partitions(
            table_version, retained, months, BOOKINGS.cluster_by, recluster
        )


def _erase_events(
    table_version: warehouse.TableVersion, requests_by_uci: DataFrame
) -> None:
    existing = requests_by_uci.sparkSession.table(table_version.table)
    event_passengers = existing.select(
        "event_id", "event_time", EVENT_MONTH, F.explode("passengers.uci").alias("uci")
    )
    # Rows with the same event id are duplicates. A deleted passenger maps to null.
    id_mapping = F.struct("uci", F.when(~F.col("is_removed"), F.col("pseudonym")))
    changes = MaterializedResult(
        _with_erasure_actions(event_passengers, requests_by_uci, "inner")
        .filter(_needs_erasure())
        .groupBy("event_id", EVENT_MONTH)
        .agg(F.map_from_entries(F.collect_set(id_mapping)).alias("new_ids"))
    ).rows
    months, partition_filter = _get_affected_months(changes, EVENT_MONTH)
    if not months:
        return

    def get_pseudonym(passenger: Column) -> Column:
        return F.try_element_at("new_ids", passenger["uci"])

    def is_retained(passenger: Column) -> Column:
        is_covered = F.array_contains(
            F.map_keys("new_ids"), passenger["uci"]
        ).eqNullSafe(True)
        return ~is_covered | get_pseudonym(passenger).isNotNull()

    def apply_pseudonym(passenger: Column) -> Column:
        return passenger.withField(
            "uci", F.coalesce(get_pseudonym(passenger), passenger["uci"])
        )

    retained = (
        existing.filter(partition_filter)
        .join(broadcast_if_small(changes.drop(EVENT_MONTH)), "event_id", "left")
        .withColumn(
            "passengers",
            F.transform(F.filter("passengers", is_retained), apply_pseudonym),
        )
        .select(*existing.columns)
    )
    table_changes.overwrite_month_partitions(
        table_version, retained, months, recluster=not fits_broadcast(changes)
    )


def _erase_rejects(
    table_version: warehouse.TableVersion, requests_by_uci: DataFrame
) -> None:
    existing = table_changes.read_content_with_lineage(
        requests_by_uci.sparkSession, table_version
    )
    hashed_lines = existing.withColumn("line", F.sha2("raw_line", 256))
    tokens = hashed_lines.select(
        "line", F.explode(F.split("raw_line", "['\"]")).alias("uci")
    )
    matches = tokens.join(broadcast_if_small(requests_by_uci), "uci", "left_semi")
    hashes_to_delete = MaterializedResult(matches.select("line").distinct()).rows
    if not hashes_to_delete.isEmpty():
        retained = hashed_lines.join(
            broadcast_if_small(hashes_to_delete), "line", "left_anti"
        ).drop("line")
        table_changes.overwrite_month_partitions(table_version, retained, [])
