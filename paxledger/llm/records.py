"""The record model shared by all operators: an integer id, a body and pass-through columns.

These rules apply to every operator unless its docstring says otherwise:

- A record is identified by its id and body. Rows that match on both are duplicates of one record
  and all get the same result. Rows that share only an id are distinct records, ordered by a hash
  of their bodies.
- A null id stays null in the result and ranks behind every non-null id in tie-breaks.
- Pass-through columns may have any name. A result column overwrites one with the same name.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
KEY = ["id", "variant"]
KEY_TYPE = "struct<id: bigint, variant: bigint>"


class Records:
    """A table with internal column names, so input columns cannot collide with an operator's.

    ``rows`` has ``id``, ``variant`` (a hash of the body), ``body`` and the remaining columns. Null
    ids are replaced by the sentinel ``null_id``, the maximum or minimum long. The sign of the
    variant distinguishes the sentinel from a real id with the same value.
    """

    def __init__(
        self,
        table: DataFrame,
        id_col: str,
        body_col: str,
        *,
        body_type: str = "string",
        null_id: int = LONG_MAX,
    ) -> None:
        self._names = table.columns
        self._working = [f"column_{index}" for index in range(len(self._names))]
        self._working[self._place(body_col)] = "body"
        self.given_id = self.column(id_col)
        self._null_id = null_id
        self.rows = (
            table.toDF(*self._working)
            .withColumn("body", F.col("body").cast(body_type))
            .withColumn("id", F.coalesce(self.given_id.cast("bigint"), F.lit(null_id)))
            .withColumn("variant", self.variant_by("body"))
        )

    def variant_by(self, *cols: Column | str) -> Column:
        """Hash ``cols``, setting the sign so a null id sorts beyond a real id of ``null_id``."""
        non_negative_hash = F.shiftrightunsigned(F.xxhash64(*cols), 1)
        sorts_last = self.given_id.isNull() == (self._null_id > 0)
        return F.when(sorts_last, non_negative_hash).otherwise(
            F.bitwise_not(non_negative_hash)
        )

    def column(self, name: str) -> Column:
        """Resolve an input column name to the corresponding column in ``rows``."""
        return F.col(self._working[self._place(name)])

    def result(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``added_cols``."""
        original_cols = [
            F.col(internal_name).alias(name)
            for internal_name, name in zip(self._working, self._names, strict=True)
            if name.lower() not in added_cols
        ]
        return df.select(*original_cols, *added_cols)

    def _place(self, name: str) -> int:
        lower_names = [col_name.lower() for col_name in self._names]
        if name.lower() not in lower_names:
            raise ValueError(f"no column {name!r} among {self._names}")
        return (
            self._names.index(name)
            if name in self._names
            else lower_names.index(name.lower())
        )


def original_id(key: Column | None = None, null_id: int = LONG_MAX) -> Column:
    """Extract the original, nullable id from a record key (by default the current row's key)."""
    key = F.struct(*KEY) if key is None else key
    return F.when((key["variant"] >= 0) != (null_id > 0), key["id"])


def digest(value: Column) -> Column:
    """Return a 128-bit hash, wide enough that collisions are negligible for trillions of values."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is many times faster, but also changes non-ASCII letters.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
