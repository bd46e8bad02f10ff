"""Analytics over nested booking events, each of which is a full snapshot of a booking record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.analytics.airports import join_airport, deduplicate_by_code
from paxledger.analytics.legs import ROUTE_KEYS
from paxledger.functions import codes
from paxledger.functions.columns import all_not_null, share_of_group, sum_if
from paxledger.operators.components import connected_components
from paxledger.operators.timeline import Timeline, transform_timelines
from paxledger.schemas import BOOKINGS
from paxledger.sources.scratch import MaterializedResult

MIN_GROUP_SIZE = 10
# Maps each cabin to its transport class code.
CABINS = {"economy": "Y", "premium": "W", "business": "C"}

_VERSION_ORDER = ["envelope_number", "event_time", "event_id"]
_NUMBERED_FLIGHT_KEYS = [
    "operating_airline",
    "flight_number",
    *ROUTE_KEYS,
    "departure_date",
]


def current_versions(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``record_id`` and the given columns from each record's latest event.

    Pass only the columns you need: they are evaluated before the shuffle and make up its payload.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*_VERSION_ORDER))
    return (
        events.groupBy("record_id")
        .agg(latest.alias("newest"))
        .select("record_id", "newest.*")
    )


def current_passenger_legs(events: DataFrame) -> DataFrame:
    """Flatten each record's latest event, keeping array positions and the flight number."""
    latest_events = current_versions(
        events, "event_id", "event_time", "passengers", "products"
    )
    airport_columns = {
        name: codes.code_of_length(F.col(name), codes.IATA_CODE_LENGTH)
        for name in ROUTE_KEYS
    }
    return (
        latest_events.select(
            "*", F.posexplode("products").alias("product_index", "product")
        )
        .select("*", "product.booking_status", "product.flight.*")
        .filter(F.length("operating_airline") == codes.AIRLINE_CODE_LENGTH)
        .filter(codes.is_known_status(F.col("booking_status")))
        .withColumns(airport_columns)
        .select("*", F.posexplode("passengers").alias("passenger_index", "passenger"))
        .select("*", "passenger.*")
        .filter(all_not_null("uci"))
        .select(
            "record_id",
            (F.col("passenger_index") + 1).alias("passenger_no"),
            (F.col("product_index") + 1).alias("product_no"),
            "event_id",
            *BOOKINGS.names,
            "flight_number",
        )
    )


def party_mix(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Count solo travellers, adult parties, families and groups per destination country."""
    party_size = F.array_size(_distinct_passenger_ids())
    has_child = F.exists(
        "passengers",
        lambda passenger: passenger["uci"].isNotNull()
        & F.upper(passenger["passenger_type"]).isin(codes.CHILD, codes.INFANT),
    )
    party_type = (
        F.when(party_size == 1, "solo")
        .when(party_size >= MIN_GROUP_SIZE, "group")
        .when(has_child, "family")
        .otherwise("adults")
    )
    destinations = F.array_distinct(
        _confirmed_products()["flight"]["destination_airport"]
    )
    party_destinations = (
        current_versions(
            events,
            party_size.alias("size"),
            party_type.alias("party_type"),
            destinations.alias("codes"),
        )
        .filter(F.col("size") > 0)
        .withColumn("destination_airport", F.explode("codes"))
    )
    return (
        join_airport(
            party_destinations, deduplicate_by_code(airports), "destination", "country"
        )
        .select("record_id", "destination_country", "party_type", "size")
        .distinct()
        .groupBy("destination_country", "party_type")
        .agg(F.count("*").alias("parties"), F.sum("size").alias("passengers"))
        .withColumn("share", share_of_group("parties", "destination_country"))
    )


def seats_per_flight(events: DataFrame) -> DataFrame:
    """Count confirmed seats per flight, with cabin and codeshare breakdowns."""

    def flight_key(product: Column) -> Column:
        return F.struct(*(product["flight"][name] for name in _NUMBERED_FLIGHT_KEYS))

    party_size = F.array_size(_distinct_passenger_ids()).alias("size")
    products = _confirmed_products().alias("products")
    seats_by_cabin = (
        sum_if(F.col("transport_class") == class_code, "size").alias(f"{cabin}_seats")
        for cabin, class_code in CABINS.items()
    )
    is_codeshare = F.col("marketing_airline") != F.col("operating_airline")
    return (
        current_versions(events, party_size, products)
        .filter(F.col("size") > 0)
        .select("size", F.inline(_deduplicate_by_key(F.col("products"), flight_key)))
        .select("size", "transport_class", "flight.*")
        .filter(all_not_null(*_NUMBERED_FLIGHT_KEYS))
        .groupBy(*_NUMBERED_FLIGHT_KEYS)
        .agg(
            F.sum("size").alias("seats"),
            F.count("*").alias("parties"),
            *seats_by_cabin,
            sum_if(is_codeshare, "size").alias("codeshare_seats"),
        )
    )


def segment_changes(events: DataFrame) -> DataFrame:
    """Return the segment-level changes between each event and the record's previous version."""
    versions = events.select(
        "record_id", *_VERSION_ORDER, _segments().alias("segments")
    ).distinct()
    version_pairs = transform_timelines(
        versions,
        Timeline(["record_id"], _VERSION_ORDER),
        lambda df, timeline: timeline.with_previous(df, "earlier", F.col("segments")),
        sample_from=events,
    )
    segment_pairs = F.map_zip_with(
        F.map_from_entries("earlier"),
        F.map_from_entries("segments"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old, new = F.col("sides.old"), F.col("sides.new")

    def has_changed(*fields: str) -> Column:
        before, after = (
            F.array(*(segment[field] for field in fields)) for segment in (old, new)
        )
        return before != after

    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~F.upper(old["status"]).eqNullSafe(F.upper(new["status"])), "status")
        .when(has_changed(*ROUTE_KEYS), "rerouted")
        .when(has_changed("departure", "arrival"), "retimed")
    )
    return (
        version_pairs.select(
            "event_id",
            "record_id",
            F.explode(segment_pairs).alias("segment_no", "sides"),
        )
        .select(
            "event_id",
            "segment_no",
            "record_id",
            change_type.alias("change_type"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            old["departure"].alias("old_departure"),
            new["departure"].alias("new_departure"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def companion_groups(events: DataFrame) -> DataFrame:
    """Group passengers transitively by shared records, using the minimum id as the group id.

    Linking each passenger to the record's minimum id gives the same components as all pairs would.
    """
    memberships = MaterializedResult(
        events.select(
            "record_id", F.explode(_distinct_passenger_ids()).alias("node")
        ).distinct()
    )
    representatives = MaterializedResult(
        memberships.rows.groupBy("record_id")
        .agg(F.min("node").alias("other"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    components = connected_components(
        memberships.rows.join(representatives.rows, "record_id")
    )
    representatives.release()
    return (
        memberships.rows.groupBy("node")
        .count()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("uci"),
            F.coalesce("component", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.col("count").alias("record_count"),
        )
    )


def _distinct_passenger_ids() -> Column:
    """Return an event's distinct non-null passenger ids."""
    return F.array_distinct(F.array_compact(F.col("passengers.uci")))


def _confirmed_products() -> Column:
    return F.filter(
        "products", lambda product: product["booking_status"] == codes.CONFIRMED
    )


def _segments() -> Column:
    """Return an event's flight segments as (segment number, tracked fields) map entries."""

    def is_flight_segment(product: Column) -> Column:
        return product["segment_no"].isNotNull() & product["flight"].isNotNull()

    def to_map_entry(product: Column) -> Column:
        flight = product["flight"]
        state = F.struct(
            product["booking_status"].alias("status"),
            *(flight[name].alias(name) for name in ROUTE_KEYS),
            flight["departure_date"].alias("departure"),
            flight["arrival_date"].alias("arrival"),
        )
        return F.struct(product["segment_no"], state)

    segments = F.coalesce(F.filter("products", is_flight_segment), F.array())
    return F.transform(
        _deduplicate_by_key(segments, lambda product: product["segment_no"]),
        to_map_entry,
    )


def _deduplicate_by_key(elements: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array, keeping the first element per key. The result is sorted by key."""

    def to_sort_entry(element: Column, index: Column) -> Column:
        return F.struct(
            key(element).alias("key"), index.alias("index"), element.alias("element")
        )

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: (i == 0) | (entry["key"] != F.get(entries, i - 1)["key"]),
        )

    # Bind the sorted array to a lambda argument so the sort runs once, not once per element.
    return F.transform(
        F.array(F.sort_array(F.transform(elements, to_sort_entry))), keep_first_per_key
    )[0]["element"]
