"""Array-backed hash tables for vectorized pre-token lookups.

Each key packs a pre-token's bytes and length into three 64-bit integers, so hash collisions never
produce a false hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from paxledger.llm.words import lengths_to_offsets, from_binary, concat_ranges

MAX_KEY_LENGTH = 23

# Flattened token ids for a batch of texts, and the offsets that delimit each text.
Ids = tuple[np.ndarray, np.ndarray]

# A lookup uses about 200 bytes per pre-token, so very long texts are processed in blocks.
_BLOCK_SIZE = 2**17
_KEY_MASKS = np.where(
    np.tri(MAX_KEY_LENGTH + 2, MAX_KEY_LENGTH + 1, -1), 255, 0
).astype(np.uint8)
# 2^64 divided by the golden ratio: the Fibonacci hashing multiplier for power-of-two tables.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LengthTable:
    """Immutable open-addressing hash table mapping short pre-tokens to their token counts."""

    def __init__(self, pre_tokens: pa.Array, lengths: np.ndarray) -> None:
        self._bits = (2 * len(pre_tokens) - 1).bit_length()
        self._keys = np.zeros((2**self._bits, 3), np.uint64)
        self._lengths = np.full(2**self._bits, -1, np.int8)
        keys = _keys(pre_tokens)
        pending = np.arange(len(keys))
        slots = _slots(keys, self._bits)
        while len(pending):
            unique_slots, first_indices = np.unique(slots, return_index=True)
            inserted = first_indices[self._lengths[unique_slots] < 0]
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = self._next(np.delete(slots, inserted))

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        return np.concatenate(list(map(self._probe, _blocks(pre_tokens))))

    def _probe(self, pre_tokens: pa.Array) -> np.ndarray:
        keys = _keys(pre_tokens)
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = _slots(keys, self._bits)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = _equal(self._keys.take(slots, 0), keys)
            result[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths >= 0)
            pending = pending[is_collision]
            keys = keys[is_collision]
            slots = self._next(slots[is_collision])
        return result

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % 2**self._bits


class IdCache:
    """Direct-mapped cache of token ids by pre-token. A collision evicts the existing entry."""

    _MOST_IDS = 11

    def __init__(self, id_type: type, bits: int) -> None:
        self._bits = bits
        self._keys = np.zeros((2**bits, 3), np.uint64)
        # Each row stores the token count followed by the token ids.
        self._rows = np.zeros((2**bits, 1 + self._MOST_IDS), id_type)

    def ids(self, pre_tokens: pa.Array, encode: Callable[[pa.Array], Ids]) -> Ids:
        """Return token ids and offsets, calling ``encode`` on the deduplicated cache misses."""
        block_results = [self._probe(block, encode) for block in _blocks(pre_tokens)]
        ids, lengths = map(np.concatenate, zip(*block_results, strict=True))
        return ids, lengths_to_offsets(lengths)

    def _probe(
        self, pre_tokens: pa.Array, encode: Callable[[pa.Array], Ids]
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(pre_tokens)
        slots = _slots(keys, self._bits)
        rows = self._rows.take(slots, 0)
        starts = 1 + np.arange(len(rows)) * rows.shape[1]
        lengths = rows[:, 0].astype(np.int64)

        misses = np.flatnonzero(~_equal(self._keys.take(slots, 0), keys))
        missed_pre_tokens = pre_tokens.take(misses).dictionary_encode()
        new_ids, offsets = encode(missed_pre_tokens.dictionary)
        inverse = missed_pre_tokens.indices.to_numpy()
        starts[misses], lengths[misses] = (
            rows.size + offsets[inverse],
            np.diff(offsets)[inverse],
        )
        id_buffer = np.concatenate(
            [rows.ravel(), new_ids, np.zeros(self._MOST_IDS, rows.dtype)]
        )

        key_lengths = keys[misses].view(np.uint8)[:, -1]
        cacheable = misses[
            (key_lengths <= MAX_KEY_LENGTH) & (lengths[misses] <= self._MOST_IDS)
        ]
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserted = cacheable[first_indices]
        self._keys[unique_slots], self._rows[unique_slots, 0] = (
            keys[inserted],
            lengths[inserted],
        )
        self._rows[unique_slots, 1:] = id_buffer[
            starts[inserted, None] + np.arange(self._MOST_IDS)
        ]
        return id_buffer[concat_ranges(starts, lengths)], lengths


def _blocks(pre_tokens: pa.Array) -> Iterator[pa.Array]:
    """Split pre-tokens into blocks, yielding one empty block for empty input."""
    return (
        pre_tokens.slice(start, _BLOCK_SIZE)
        for start in range(0, len(pre_tokens) or 1, _BLOCK_SIZE)
    )


def _keys(pre_tokens: pa.Array) -> np.ndarray:
    """Build keys of zero-padded bytes plus a length byte, which is capped for oversized input."""
    data, offsets = from_binary(pre_tokens)
    width = MAX_KEY_LENGTH + 1
    key_lengths = np.minimum(np.diff(offsets), width)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{width}", padded, strides=(1,))
    keys = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, width)
    keys &= _KEY_MASKS.take(key_lengths, 0)
    keys[:, -1] = key_lengths
    return keys.view(np.uint64)


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = (hashes ^ hashes >> 32 ^ word) * _MULTIPLIER
    return (hashes >> (64 - bits)).astype(np.int64)


def _equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    word0_equal, word1_equal, word2_equal = (left == right).T
    return word0_equal & word1_equal & word2_equal
