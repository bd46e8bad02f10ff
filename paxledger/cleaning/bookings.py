"""Parse raw JSON booking events into one row per passenger and flight leg.

Validation preserves as much data as possible. An invalid optional field is set to null, an invalid
required field drops its passenger or product, and a line is rejected only if nothing usable
remains. The load and the issue log share ``PASSENGER_FIELDS`` and ``PRODUCT_FIELDS``, which keeps
them consistent.

All transformations support batch and streaming DataFrames, and none triggers a shuffle.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.cleaning.rejects import with_error, null_accepted_raw_lines
from paxledger.functions import codes, json_values
from paxledger.functions.columns import first_failure, map_lookup
from paxledger.functions.json_values import JsonValue
from paxledger.functions.times import parse_instant
from paxledger.schemas import BOOKINGS

# Rejection reasons, in validation order. Error table consumers match on these messages.
INVALID_JSON = "Invalid json"
MISSING_TIMESTAMP = "Missing timestamp"
INVALID_TIMESTAMP = "Invalid timestamp"
NO_PASSENGERS = "Missing or empty list of passengers"
NO_PRODUCTS = "Missing or empty list of products"
NO_USABLE_PASSENGER = (
    "Empty passenger list after processing non-empty json passenger list"
)
NO_USABLE_PRODUCT = "Empty flight list after processing non-empty json product list"

# JSON paths to the event timestamp and lists, and schema templates for the list elements.
_TIMESTAMP_PATH = "$[0].timestamp"
_PASSENGERS_PATH = "$[0].event.DataElement.travelrecord.passengersList"
_PRODUCTS_PATH = "$[0].event.DataElement.travelrecord.productsList"
_PASSENGER_SHAPE = "struct<uci: {leaf}, age: {leaf}, passengerType: {leaf}>"
_PRODUCT_SHAPE = """struct<
    bookingStatus: {leaf},
    flight: struct<
        operatingAirline: {leaf},
        originAirport: {leaf},
        destinationAirport: {leaf},
        departureDate: {leaf},
        arrivalDate: {leaf}
    >
>"""

# Spellings from the feed's data dictionary that differ from what most producers send.
_DICTIONARY_PASSENGERS_PATH = "$[0].event.DataElement.travelrecord.passengerList"
_DICTIONARY_STATUSES = {
    "waitinglist": "WAITING_LIST",
    "onrequest": "ON_REQUEST",
    "seatavailable": "SEAT_AVAILABLE",
}


@dataclass(frozen=True)
class FieldRule:
    """Rule for parsing the JSON value at ``path`` in a list element into ``column``.

    ``read`` returns the parsed value, or null if it is missing or invalid. A null drops the element
    if the field is ``required``, or if it is present and ``must_be_valid``. Values that fail the
    ``plausible`` check are kept and reported in the issue log.
    """

    path: str
    column: str
    read: Callable[[JsonValue], Column]
    required: bool = False
    must_be_valid: bool = False
    plausible: Callable[[Column], Column] | None = None

    @property
    def sent_flag(self) -> str:
        return f"{self.column}_sent"

    def drops(self, element: Column) -> Column:
        if self.required:
            return element[self.column].isNull()
        if self.must_be_valid:
            return element[self.column].isNull() & element[self.sent_flag]
        return F.lit(False)


def _parse_status(value: JsonValue) -> Column:
    return F.when(codes.is_known_status(value.text), value.text)


def _parse_airline(value: JsonValue) -> Column:
    return F.when(F.length(value.text) == codes.AIRLINE_CODE_LENGTH, value.as_string())


def _airport(value: JsonValue) -> Column:
    return F.when(F.length(value.text) == codes.IATA_CODE_LENGTH, value.as_string())


def _parse_timestamp(value: JsonValue) -> Column:
    return parse_instant(value.text)


PASSENGER_FIELDS = (
    FieldRule("uci", "uci", lambda value: value.text, required=True),
    FieldRule("age", "age", JsonValue.as_integer, plausible=codes.is_possible_age),
    FieldRule(
        "passengerType",
        "passenger_type",
        JsonValue.as_string,
        plausible=codes.is_known_passenger_type,
    ),
)
# Cancellations often omit flight times, so these are validated only when present.
PRODUCT_FIELDS = (
    FieldRule("bookingStatus", "booking_status", _parse_status, required=True),
    FieldRule(
        "flight.operatingAirline", "operating_airline", _parse_airline, required=True
    ),
    FieldRule("flight.originAirport", "origin_airport", _airport),
    FieldRule("flight.destinationAirport", "destination_airport", _airport),
    FieldRule(
        "flight.departureDate", "departure_date", _parse_timestamp, must_be_valid=True
    ),
    FieldRule(
        "flight.arrivalDate", "arrival_date", _parse_timestamp, must_be_valid=True
    ),
)


def check_booking_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``raw_line``, returning one row per line and preserving other columns.

    Adds ``error`` (null if the line is accepted), ``event_time``, the valid ``passengers`` and
    ``products``, and the counts ``dropped_passengers`` and ``dropped_products``. Pass the result
    to ``booking_rows`` and ``rejected_lines``.
    """
    return _drop_invalid_elements(
        _decode(_parse(lines), _read_passengers(), _products())
    )


def booking_rows(checked: DataFrame, *carried: str) -> DataFrame:
    """Flatten accepted lines into booking rows, with the ``carried`` passthrough columns first."""
    return _flatten_bookings(checked, F.inline, carried).select(
        *carried, *BOOKINGS.names
    )


def booking_outcomes(checked: DataFrame) -> DataFrame:
    """Return ``booking_rows`` plus one row per rejected line with its ``error``, in one pass."""
    flattened = _flatten_bookings(checked, F.inline_outer, ["raw_line"])
    return flattened.select(*BOOKINGS.names, "raw_line", "error")


def _flatten_bookings(
    checked: DataFrame, inline: Callable[[Column], Column], carried: Sequence[str]
) -> DataFrame:
    # With a plain array column, Spark would infer a filter that re-parses every line.
    products, passengers = (
        F.when(F.col("error").isNull(), F.col(name))
        for name in ("products", "passengers")
    )
    legs = checked.select(
        *carried, "error", "event_time", "passengers", inline(products)
    )
    return legs.select("*", inline(passengers))


def rows_per_line() -> Column:
    """Count the rows ``booking_rows`` would produce for a validated line, without exploding it."""
    row_count = F.array_size("passengers").cast("bigint") * F.array_size("products")
    return F.when(F.col("error").isNull(), row_count).otherwise(0)


def null_implausible_values(bookings: DataFrame) -> DataFrame:
    """Strict mode: null impossible ages and undocumented passenger types.

    ``age_nulled`` and ``type_nulled`` say where a value was removed.
    """
    age = F.col("age")
    passenger_type = F.col("passenger_type")
    return bookings.withColumns(
        {
            "age": F.when(codes.is_possible_age(age), age),
            "passenger_type": F.when(
                codes.is_known_passenger_type(passenger_type), passenger_type
            ),
            "age_nulled": codes.is_possible_age(age).eqNullSafe(False),
            "type_nulled": codes.is_known_passenger_type(passenger_type).eqNullSafe(
                False
            ),
        }
    )


def check_with_dictionary_spellings(lines: DataFrame) -> DataFrame:
    """Validate like ``check_booking_lines``, but also accept the data dictionary spellings.

    Adds ``list_respelt``. Pass the result to ``recovered_rows``.
    """
    needs_fallback = F.try_variant_get("parsed", _PASSENGERS_PATH, "variant").isNull()
    parsed = _parse(lines).withColumn("list_respelt", needs_fallback)
    fallback_passengers = _read_passengers(_DICTIONARY_PASSENGERS_PATH)
    passengers = F.when(F.col("list_respelt"), fallback_passengers).otherwise(
        _read_passengers()
    )

    def parse_status_or_alias(value: JsonValue) -> Column:
        return F.when(_canonical_status(value.text).isNotNull(), value.text).otherwise(
            _parse_status(value)
        )

    rules = [
        (
            replace(rule, read=parse_status_or_alias)
            if rule.column == "booking_status"
            else rule
        )
        for rule in PRODUCT_FIELDS
    ]
    return _drop_invalid_elements(_decode(parsed, passengers, _products(rules)))


def recovered_rows(checked: DataFrame, *carried: str) -> DataFrame:
    """Return rows recovered by accepting data dictionary spellings, with canonical statuses.

    ``was_rejected`` is true if the standard load rejects the whole line, not just this product.
    """

    def is_recovered(status: Column) -> Column:
        return F.col("list_respelt") | _canonical_status(status).isNotNull()

    was_rejected = F.forall(
        "products", lambda product: is_recovered(product["booking_status"])
    )
    flagged_events = checked.withColumn("was_rejected", was_rejected)
    status = F.col("booking_status")
    return (
        booking_rows(flagged_events, *carried, "list_respelt", "was_rejected")
        .filter(is_recovered(status))
        .withColumn("booking_status", F.coalesce(_canonical_status(status), status))
        .select(*carried, *BOOKINGS.names, "was_rejected")
    )


def booking_issues(lines: DataFrame, *carried: str) -> DataFrame:
    """Return one row per passenger or product field issue, with its effect on the load.

    ``problem`` is missing or invalid, and ``effect`` is dropped (the element), nulled or kept.
    Reporting for an element stops at the field that drops it. Lines rejected by event-level
    checks are skipped.
    """
    flights = F.try_variant_get(
        "parsed", _PRODUCTS_PATH, "array<struct<flight: variant>>"
    )
    parsed = _parse(lines).withColumn("flights", flights["flight"])
    events = _decode(parsed, _read_passengers(), _products())

    def get_product_issues(product: Column, flight: Column) -> Column:
        is_object = F.schema_of_variant(flight).startswith("OBJECT")
        flight_issues = F.array(_issue("flight", flight.isNotNull(), F.lit("dropped")))
        return F.when(is_object, _element_issues(product, PRODUCT_FIELDS)).otherwise(
            flight_issues
        )

    def add_positions(issues_by_element: Column) -> Column:
        return F.transform(
            issues_by_element,
            lambda issues, index: F.struct(
                (index + 1).alias("element_no"), issues.alias("issues")
            ),
        )

    elements = F.concat(
        add_positions(
            F.transform(
                "passengers",
                lambda passenger: _element_issues(passenger, PASSENGER_FIELDS),
            )
        ),
        add_positions(F.zip_with("products", "flights", get_product_issues)),
    )
    return (
        events.select(*carried, F.inline(F.when(F.col("error").isNull(), elements)))
        .select(*carried, "element_no", F.inline(F.array_compact("issues")))
        .select(*carried, "field_name", "element_no", "problem", "effect")
    )


def _parse(lines: DataFrame) -> DataFrame:
    json_values.require_duplicate_keys_allowed(lines.sparkSession)
    return lines.withColumn(
        "parsed", json_values.parse_with_sentinel(F.col("raw_line"))
    )


def _read_passengers(path: str = _PASSENGERS_PATH) -> Column:
    return _read_list(path, _PASSENGER_SHAPE, PASSENGER_FIELDS)


def _products(rules: Sequence[FieldRule] = PRODUCT_FIELDS) -> Column:
    return _read_list(_PRODUCTS_PATH, _PRODUCT_SHAPE, rules)


def _read_list(path: str, schema_template: str, rules: Sequence[FieldRule]) -> Column:
    """Parse a JSON list into structs holding each field's typed value and presence flag."""

    def parse_element(element: JsonValue) -> Column:
        fields = []
        for rule in rules:
            value = element.at(rule.path)
            fields += [
                rule.read(value).alias(rule.column),
                value.is_sent().alias(rule.sent_flag),
            ]
        return F.struct(*fields)

    return json_values.transform_list(
        F.col("parsed"), path, schema_template, parse_element
    )


def _decode(parsed: DataFrame, passengers: Column, products: Column) -> DataFrame:
    """Add the typed event columns and run the event-level checks."""
    timestamp = json_values.value_at(F.col("parsed"), _TIMESTAMP_PATH)
    error = first_failure(
        [
            (
                json_values.is_single_object(F.col("raw_line"), F.col("parsed")),
                INVALID_JSON,
            ),
            (timestamp.is_sent(), MISSING_TIMESTAMP),
            (F.col("event_time").isNotNull(), INVALID_TIMESTAMP),
            (F.array_size("passengers") > 0, NO_PASSENGERS),
            (F.array_size("products") > 0, NO_PRODUCTS),
        ]
    )
    typed_columns = {
        "event_time": _parse_timestamp(timestamp),
        "passengers": passengers,
        "products": products,
    }
    return parsed.withColumns(typed_columns).withColumn("error", error).drop("parsed")


def _drop_invalid_elements(events: DataFrame) -> DataFrame:
    def build_validator(rules: Sequence[FieldRule]) -> Callable[[Column], Column]:
        return lambda element: ~functools.reduce(
            operator.or_, (rule.drops(element) for rule in rules)
        )

    filtered_events = events.withColumns(
        {
            "passengers": F.filter("passengers", build_validator(PASSENGER_FIELDS)),
            "products": F.filter("products", build_validator(PRODUCT_FIELDS)),
            "sent_passengers": F.array_size("passengers"),
            "sent_products": F.array_size("products"),
        }
    )
    events_with_counts = filtered_events.withColumns(
        {
            "dropped_passengers": F.col("sent_passengers") - F.array_size("passengers"),
            "dropped_products": F.col("sent_products") - F.array_size("products"),
        }
    ).drop("sent_passengers", "sent_products")
    empty_list_error = first_failure(
        [
            (F.array_size("passengers") > 0, NO_USABLE_PASSENGER),
            (F.array_size("products") > 0, NO_USABLE_PRODUCT),
        ]
    )
    return null_accepted_raw_lines(
        with_error(events_with_counts, F.coalesce("error", empty_list_error))
    )


def _canonical_status(status: Column) -> Column:
    """Map a data dictionary status spelling to its canonical form; return null for any other."""
    return map_lookup(F.lower(status), _DICTIONARY_STATUSES)


def _issue(field_name: str, is_present: Column, effect: Column) -> Column:
    return F.struct(
        F.lit(field_name).alias("field_name"),
        F.when(is_present, "invalid").otherwise("missing").alias("problem"),
        effect.alias("effect"),
    )


def _element_issues(element: Column, rules: Sequence[FieldRule]) -> Column:
    """Return an array with an issue struct or null for each field of the element."""
    issues = []
    is_retained = F.lit(True)
    for rule in rules:
        value = element[rule.column]
        should_drop = rule.drops(element)
        has_issue = (
            (value.isNull() | ~rule.plausible(value))
            if rule.plausible
            else value.isNull()
        )
        effect = (
            F.when(should_drop, "dropped")
            .when(value.isNull(), "nulled")
            .otherwise("kept")
        )
        issue = _issue(rule.path.rpartition(".")[2], element[rule.sent_flag], effect)
        issues.append(F.when(is_retained & has_issue, issue))
        is_retained = is_retained & ~should_drop
    return F.array(*issues)
