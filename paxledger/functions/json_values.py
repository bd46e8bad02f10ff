"""Strict parsing of untrusted JSON using Spark's variant type.

A variant distinguishes a missing key (SQL null) from a JSON null, and a number from a quoted number.
``from_json`` can do neither, and it discards a whole array if one element has the wrong type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paxledger.session import ALLOW_DUPLICATE_KEYS_SETTING


def require_duplicate_keys_allowed(spark: SparkSession) -> None:
    """Raise if the session would treat JSON lines with duplicate keys as invalid."""
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING).lower() != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_SETTING}, or call paxledger.session.prepare first"
        )


def parse_with_sentinel(line: Column) -> Column:
    """Parse ``[<line>, <hash of line>]`` into a variant whose first element is the line's value.

    Spark's parser stops after the first complete value and ignores trailing content. It only reaches
    the sentinel hash if the line is exactly one value, which ``is_single_object`` checks. A line
    cannot forge the sentinel, because it would have to contain its own hash.
    """
    sentinel = F.xxhash64(line).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )


def is_single_object(line: Column, parsed: Column) -> Column:
    """Check that the line is exactly one JSON object, given ``parse_with_sentinel(line)``."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(line)
    )
    return parsed.isNotNull() & sentinel_matches & line.rlike(r"\A\s*\{")


@dataclass(frozen=True)
class JsonValue:
    """A JSON value represented as both text and a variant.

    ``text`` is a string's content, the JSON text of any other value, and null for JSON null.
    ``variant`` preserves the value's type, and is null only when the key is missing.
    """

    text: Column
    variant: Column

    def at(self, path: str) -> JsonValue:
        """Return the nested value at a dot-separated path."""
        text, variant = self.text, self.variant
        for key in path.split("."):
            text, variant = text[key], variant[key]
        return JsonValue(text, variant)

    def is_sent(self) -> Column:
        return self.variant.isNotNull()

    def as_string(self) -> Column:
        """Return the content of a JSON string, or null for any other type."""
        return F.when(F.schema_of_variant(self.variant) == "STRING", self.text)

    def as_integer(self) -> Column:
        """Parse a 64-bit integer, quoted or not. Fractions, booleans and other values become null."""
        value_type = F.schema_of_variant(self.variant)
        is_integer = (value_type == "BIGINT") | (
            (value_type == "STRING") & self.text.rlike(r"\A[+-]?\d+\z")
        )
        return F.when(is_integer, self.text.try_cast("bigint"))


def value_at(document: Column, path: str) -> JsonValue:
    return JsonValue(
        *(
            F.try_variant_get(document, path, leaf_type)
            for leaf_type in ("string", "variant")
        )
    )


def transform_list(
    document: Column,
    path: str,
    element_schema: str,
    convert: Callable[[JsonValue], Column],
) -> Column:
    """Convert each element of the JSON array at ``path``, or return null if there is no array.

    ``element_schema`` is the struct type of an element, with ``{leaf}`` as the type placeholder for
    each field to read. If an element is not an object, all its keys are treated as missing.
    """
    texts, variants = (
        F.try_variant_get(
            document, path, f"array<{element_schema.format(leaf=leaf_type)}>"
        )
        for leaf_type in ("string", "variant")
    )
    return F.zip_with(
        texts, variants, lambda text, variant: convert(JsonValue(text, variant))
    )
