"""Profile the JSON paths and value types in the raw feed to detect schema drift."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_STATS_COLUMNS = {
    "json_path": "string",
    "json_type": "string",
    "occurrences": "bigint",
    "line_count": "bigint",
    "first_received": "bigint",
    "last_received": "bigint",
}
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
# Total path length is quadratic in nesting depth, so deeply nested paths are emitted in batches.
_MAX_BATCH_CHARS = 16 * 1024 * 1024

PathStats = dict[tuple[str, str], tuple[int, int, int, int]]


def schema_inventory(lines: DataFrame) -> DataFrame:
    """Profile every non-root path and JSON type in lines that are one strictly valid JSON object.

    Paths use dot notation and mark array elements with ``[]``. A new, misspelt or wrongly typed
    field appears as a row with few occurrences or a recent ``first_received``.

    No built-in function traverses a document of unknown depth, so tasks do it in Python. They
    pre-aggregate per path and Arrow batch instead of emitting one row per value.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PATH_STATS_COLUMNS.items()
    )
    return (
        lines.select("raw_line", F.unix_micros("received_at"))
        .mapInArrow(_count_paths, schema)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("line_count").alias("line_count"),
            F.timestamp_micros(F.min("first_received")).alias("first_received"),
            F.timestamp_micros(F.max("last_received")).alias("last_received"),
        )
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant, parse_int=float)
    for batch in batches:
        path_stats: PathStats = {}
        for line, received_at in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            try:
                counts = Counter(_typed_paths(decoder.decode(line)))
            except ValueError:
                continue
            except RecursionError:
                yield from _count_deeply_nested_paths(line, received_at, decoder)
                continue
            for key, count in counts.items():
                occurrences, line_count, first, last = path_stats.get(key) or (
                    0,
                    0,
                    received_at,
                    received_at,
                )
                path_stats[key] = (
                    occurrences + count,
                    line_count + 1,
                    min(first, received_at),
                    max(last, received_at),
                )
        yield from _as_batch([(*key, *stats) for key, stats in path_stats.items()])


def _typed_paths(document: object) -> Iterator[tuple[str, str]]:
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _count_deeply_nested_paths(
    line: str, received_at: int, decoder: json.JSONDecoder
) -> Iterator[pa.RecordBatch]:
    try:
        document = _decode_without_recursion(line, decoder)
    except ValueError:
        return
    rows, batch_chars, seen = [], 0, set()
    for path, json_type in _typed_paths(document):
        key = hashlib.sha256(path.encode(errors="replace")).digest(), json_type
        rows.append(
            (path, json_type, 1, int(key not in seen), received_at, received_at)
        )
        seen.add(key)
        if (batch_chars := batch_chars + len(path)) > _MAX_BATCH_CHARS:
            yield from _as_batch(rows)
            rows, batch_chars = [], 0
    yield from _as_batch(rows)


def _decode_without_recursion(line: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON with an explicit stack of open containers, using ``decoder`` only for scalars."""
    pos = 0

    def peek() -> str:
        nonlocal pos
        pos = _WHITESPACE.match(line, pos).end()
        return line[pos : pos + 1]

    def consume(token: str) -> None:
        nonlocal pos
        if peek() != token:
            raise ValueError(f"expected {token!r} at {pos}")
        pos += 1

    root: list[object] = []
    stack: list[tuple[dict | list, str]] = [(root, "")]
    while stack:
        container, closing_bracket = stack[-1]
        if peek() == closing_bracket or (container is root and root):
            consume(stack.pop()[1])
            continue
        if container:
            consume(",")
        if isinstance(container, dict):
            consume('"')
            key, pos = decoder.raw_decode(line, pos - 1)
            consume(":")
        if (opening_bracket := peek()) in _CLOSING_BRACKETS:
            consume(opening_bracket)
            value = {} if opening_bracket == "{" else []
            stack.append((value, _CLOSING_BRACKETS[opening_bracket]))
        else:
            value, pos = decoder.raw_decode(line, pos)
        if isinstance(container, dict):
            container[key] = value
        else:
            container.append(value)
    return root[0] if root else None


def _as_batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    # A JSON escape can put a lone surrogate in a key, which cannot be encoded as UTF-8.
    rows = [(path.encode(errors="replace").decode(), *rest) for path, *rest in rows]
    if rows:
        yield pa.record_batch(
            dict(zip(_PATH_STATS_COLUMNS, zip(*rows, strict=True), strict=True))
        )
