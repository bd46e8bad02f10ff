"""Vectorised word splitting for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into an array and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def to_strings(values: pa.Array) -> list[str]:
    """Decode values to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    raw = values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode("utf-8", "replace") for value in raw]


class Words:
    """Word boundaries for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    ``firsts`` holds the index of each text's first word, and ``counts`` holds its word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = from_binary(texts)
        # Unsigned subtraction wraps around, so one comparison covers tab through carriage return.
        self._in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._in_word[:-1] & self._in_word[1:]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.firsts, self.counts = self.bounds[:-1], np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.Array:
        return to_binary(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.bounds])
