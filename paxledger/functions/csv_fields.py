"""Split CSV lines into fields and parse their values.

Lines are split with a regex because ``from_csv`` reads both empty and missing fields as null, and
the airport validation rules need to distinguish them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?+[^,]*+)'
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"?'
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Backslashes are treated literally."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_replace(field, _QUOTED_PART, "")
    return F.when(field.startswith('"'), F.concat(content, trailing_text)).otherwise(
        field
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number, or return null. A plain cast would also accept nan, inf and 1f."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer, or return null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
