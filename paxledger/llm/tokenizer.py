"""Run a ``tokenizers`` vocabulary on the executors, with a per-worker pre-token cache.

A pre-token is a span of text that is tokenized independently of its context, so a text's token ids
are the concatenation of its pre-tokens' ids. For an end-of-word vocabulary a pre-token is a word;
for a byte-level one it is a word with its leading whitespace. Pre-tokens repeat frequently, so
cache lookups are several times faster than encoding. Other tokenizers fall back to encoding whole
texts, which is equally correct but slower.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paxledger.llm.pre_token_tables import IdCache, Ids
from paxledger.llm.words import (
    Words,
    lengths_to_offsets,
    from_binary,
    to_binary,
    to_strings,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A flat array of the pre-tokens in a batch of texts, and the per-text offsets into it.
PreTokens = tuple[pa.Array, np.ndarray]

# Two million slots, or 100 MB per worker.
_CACHE_BITS = 21
# Normalisers that process the text on either side of whitespace independently.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The pre-tokenizer used by end-of-word vocabularies. Its matches never contain whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_WITH_REGEX = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_BYTE_LEVEL_NO_REGEX = _BYTE_LEVEL_WITH_REGEX | {"use_regex": False}
# Unicode normalisation does not change these letters, and a run of them is never split.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

_encoder_cache: dict[str, Encoder] = {}


class Vocabulary:
    """A tokenizer file, read once on the driver and broadcast to the executors.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self._name = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self) -> Encoder:
        """Return this process's encoder. The encoder and its cache are reused across tasks."""
        if self._name not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self._name] = Encoder(self._content.value)
        return _encoder_cache[self._name]


class Encoder:
    """Produces the same ids as ``tokenizers``, with no added special tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        self.pre_tokens = _select_splitter(config)
        self._spelling = (
            _build_latin1_mapping(config) if self.pre_tokens is _split_words else None
        )
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self.id_type = (
            np.uint16
            if max(self._tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )
        self._cache = IdCache(self.id_type, _CACHE_BITS)

    def encode(self, texts: pa.Array) -> Ids:
        """Return a flat array of token ids and the per-text offsets. Nulls are treated as empty."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        ids, offsets = self.encode_pre_tokens(pre_tokens)
        return ids, offsets[text_offsets]

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> Ids:
        return self._cache.ids(pre_tokens, self.encode_uncached)

    def encode_uncached(self, texts: pa.Array) -> Ids:
        id_lists = list(map(self._ids_of, to_strings(texts)))
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), self.id_type)
        return ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def longest_special_token(self) -> int:
        """Return the length of the longest special token in bytes."""
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content.encode()) for token in special_tokens), default=0)

    def _ids_of(self, text: str) -> list[int]:
        # Fast path: for plain words, normalising and splitting cost three times as much as merging.
        if self._spelling and _LATIN_WORD.fullmatch(text):
            return [token.id for token in self._merge(text.translate(self._spelling))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _get_pipeline_steps(config: dict, component: str) -> list[dict]:
    """Return the steps of a tokenizer's normaliser or pre-tokenizer as a possibly empty list."""
    return (
        config[component].get(f"{component.replace('_', '')}s", [config[component]])
        if config.get(component)
        else []
    )


def _select_splitter(config: dict) -> Callable[[pa.Array], PreTokens]:
    """Select the finest-grained splitter that is guaranteed to preserve token ids."""
    normaliser_steps = _get_pipeline_steps(config, "normalizer")
    pre_tokenizer_steps = _get_pipeline_steps(config, "pre_tokenizer")
    added_tokens = config["added_tokens"]
    if any(token["content"].split() != [token["content"]] for token in added_tokens):
        return _keep_whole_texts
    if pre_tokenizer_steps[:1] == [_WORD_SPLIT] and all(
        step in _LOCAL_NORMALISERS for step in normaliser_steps
    ):
        return _split_words
    is_byte_level = [
        step.items() >= _BYTE_LEVEL_WITH_REGEX.items() for step in pre_tokenizer_steps
    ] == [True]
    if (
        is_byte_level
        and not normaliser_steps
        and not any(token["rstrip"] for token in added_tokens)
    ):
        return _split_keeping_whitespace
    return _keep_whole_texts


def _split_words(texts: pa.Array) -> PreTokens:
    words = Words(texts)
    return words.to_arrow(), words.bounds


def _split_keeping_whitespace(texts: pa.Array) -> PreTokens:
    """Split where whitespace starts, but only after ASCII: other characters may be whitespace too."""
    data, offsets = from_binary(texts)
    is_visible = (data > ord(" ")) & (data < 128)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1], is_boundary[offsets] = is_visible[:-1] & is_space[1:], True
    starts = np.flatnonzero(is_boundary)
    return to_binary(data, starts), np.searchsorted(starts, offsets)


def _keep_whole_texts(texts: pa.Array) -> PreTokens:
    return to_binary(*from_binary(texts)), np.arange(len(texts) + 1)


def _build_latin1_mapping(config: dict) -> list[str] | None:
    """Map each Latin-1 letter to its pre-merge form, or return None if that may depend on context."""
    post_split_steps = _get_pipeline_steps(config, "pre_tokenizer")[1:]
    if (
        {"type": "Lowercase"} not in _get_pipeline_steps(config, "normalizer")
        or [step.items() >= _BYTE_LEVEL_NO_REGEX.items() for step in post_split_steps]
        != [True]
        or any(token["content"].isalpha() for token in config["added_tokens"])
    ):
        return None
    to_byte_level = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return [to_byte_level(chr(code_point).lower())[0][0] for code_point in range(256)]
