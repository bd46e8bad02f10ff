"""Parse the raw headerless airport CSV into the typed airport dimension.

``AIRPORT_FIELDS`` defines the per-field validation rules shared by the load and the issue log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.cleaning.rejects import with_error, null_accepted_raw_lines
from paxledger.functions import codes, csv_fields
from paxledger.functions.columns import first_failure
from paxledger.functions.zones import is_zone_name
from paxledger.schemas import AIRPORTS, MEASURE_TYPE

INVALID_CSV = "Invalid csv"

# Allowed values. Bounds are inclusive, and altitudes are in feet.
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)
ALTITUDE_RANGE = (-1641, 29528)
UTC_OFFSET_RANGE = (-26, 26)
DST_RULES = ("E", "A", "S", "O", "Z", "N", "U")
AIRPORT_TYPES = ("airport", "station", "port", "unknown")
DATA_SOURCES = ("ourairports", "legacy", "user")
NULL_MARKER = r"\N"

FieldParser = Callable[[Column], Column]


@dataclass(frozen=True)
class FieldRule:
    """Rule for parsing a CSV field into ``column``.

    ``read`` returns the parsed value, or null if the field is missing or invalid. If ``error`` is
    set, a null result rejects the line.
    """

    column: str
    read: FieldParser
    error: str | None = None


def _identity(text: Column) -> Column:
    return text


def _code_parser(length: int) -> FieldParser:
    return lambda text: codes.code_of_length(text, length)


def _bounded_number_parser(bounds: tuple[int, int]) -> FieldParser:
    def parse(text: Column) -> Column:
        number = csv_fields.parse_number(text)
        return F.when(number.between(*bounds), number.try_cast(MEASURE_TYPE))

    return parse


def _enum_parser(allowed_values: Sequence[str], fold_case: FieldParser) -> FieldParser:
    return lambda text: F.when(fold_case(text).isin(*allowed_values), fold_case(text))


def _parse_timezone(text: Column) -> Column:
    return F.when(is_zone_name(text), text)


# Listed in validation order. Error table consumers match on these messages and expect "Invalid type"
# for an invalid data source; the issue log reports the actual field. Country is not validated.
AIRPORT_FIELDS = (
    FieldRule("airport_name", _identity, "name is not a string"),
    FieldRule("city", _identity, "city is not a string"),
    FieldRule("iata", _code_parser(codes.IATA_CODE_LENGTH)),
    FieldRule("icao", _code_parser(codes.ICAO_CODE_LENGTH)),
    FieldRule("latitude", _bounded_number_parser(LATITUDE_RANGE), "Invalid latitude"),
    FieldRule(
        "longitude", _bounded_number_parser(LONGITUDE_RANGE), "Invalid longitude"
    ),
    FieldRule("altitude", _bounded_number_parser(ALTITUDE_RANGE), "Invalid altitude"),
    FieldRule("timezone_hours", _bounded_number_parser(UTC_OFFSET_RANGE)),
    FieldRule("dst", _enum_parser(DST_RULES, F.upper)),
    FieldRule("timezone_string", _parse_timezone),
    FieldRule("airport_type", _enum_parser(AIRPORT_TYPES, F.lower), "Invalid type"),
    FieldRule("data_source", _enum_parser(DATA_SOURCES, F.lower), "Invalid type"),
    FieldRule("airport_id", csv_fields.parse_integer, "Invalid airport_id"),
)


def check_airport_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``raw_line``, returning one row per line and preserving other columns.

    Adds the airport columns and ``error`` (null if the line is accepted). Pass the result to
    ``airport_rows`` and ``rejected_lines``.
    """
    checks = [
        (F.col("raw_line") != "", INVALID_CSV),
        *(
            (F.col(rule.column).isNotNull(), rule.error)
            for rule in AIRPORT_FIELDS
            if rule.error
        ),
    ]
    return null_accepted_raw_lines(
        with_error(_decode(lines).drop("fields"), first_failure(checks))
    )


def airport_rows(checked: DataFrame, *carried: str) -> DataFrame:
    """Select the ``carried`` passthrough columns and the airport columns from accepted lines."""
    return checked.filter(F.col("error").isNull()).select(*carried, *AIRPORTS.names)


def airport_issues(lines: DataFrame, *carried: str) -> DataFrame:
    """Return a row for every missing or invalid field in non-empty lines, not just the first."""

    def build_issue(rule: FieldRule) -> Column:
        raw_value = F.col("fields")[rule.column]
        is_missing = raw_value.isNull() | raw_value.isin("", NULL_MARKER)
        issue = F.struct(
            F.lit(rule.column).alias("field_name"),
            raw_value.alias("raw_value"),
            F.when(is_missing, "missing").otherwise("invalid").alias("problem"),
            F.lit("rejected" if rule.error else "nulled").alias("effect"),
        )
        return F.when(F.col(rule.column).isNull(), issue)

    issues = F.array_compact(F.array(*map(build_issue, AIRPORT_FIELDS)))
    return _decode(lines.filter(F.col("raw_line") != "")).select(
        *carried, F.inline(issues)
    )


def _decode(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct of unquoted values (null if absent) and the typed columns."""
    unquoted = F.transform(
        csv_fields.split_fields(F.col("raw_line")), csv_fields.unquote
    )
    named_fields = [
        F.get("fields", index).alias(name) for index, name in enumerate(AIRPORTS.names)
    ]
    parsers = {rule.column: rule.read for rule in AIRPORT_FIELDS}
    typed_columns = {
        name: parsers.get(name, _identity)(F.col("fields")[name])
        for name in AIRPORTS.names
    }
    return (
        lines.withColumn("fields", unquoted)
        .withColumn("fields", F.struct(*named_fields))
        .withColumns(typed_columns)
    )
