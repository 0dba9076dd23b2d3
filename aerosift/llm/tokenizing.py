"""Encode batches of texts as token ids, without truncation, using a ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import re
import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise, repeat
from operator import attrgetter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, crc32
from tokenizers import Tokenizer

from aerosift.llm.tasks import (
    WordBatch,
    from_binary,
    lengths_to_offsets,
    ship_package,
    iter_slices,
    span_indices,
)
from aerosift.sources.files import FileSystem

# Per-worker word cache limits. Above either one, only the most frequently used quarter is kept.
REMEMBERED_WORDS = 250_000
MAX_CACHED_IDS = 8_000_000

# Normalizers that never cross word boundaries, and pre-tokenizers that discard whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CHARACTER_CLASS_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _CHARACTER_CLASS_SPLIT,
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

# Plain words: normalised Latin or Cyrillic letters with one lowercase form, then any punctuation.
_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]", "".join(map(chr, range(0x460))))
)
_PUNCTUATION = '!"#$%&()*+,./:;?@-'
_PLAIN_WORD_PATTERN = f"^(?:[{_LETTERS}]+[{_PUNCTUATION}]*|[{_PUNCTUATION}]+)$"

# Byte-level models map printable bytes to Latin-1 and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTE_MAP = {
    b: 0x100 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_CHARACTERS = (
    bytes(range(256)).decode("latin-1").translate(_NON_PRINTABLE_BYTE_MAP)
)


class DocumentTokenizer:
    """Encodes each text as token ids, without adding special tokens, and appends ``end_id``.

    The tokenizer file is read once on the driver and broadcast. ``dtype`` is the smallest
    little-endian unsigned type that can hold every id.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit number")
        scheme = urlparse(str(path)).scheme
        definition = (
            FileSystem(spark, path).read_bytes(path)
            if scheme
            else Path(path).read_bytes()
        )
        max_id = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id
        self.dtype = "<u2" if max_id < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


def ids_checksum(ids: str, dtype: str) -> Column:
    """Compute the CRC-32 of each row's packed ids, represented as little-endian 32-bit integers."""

    @arrow_udf("long")
    def checksum(packed: pa.Array) -> pa.Array:
        checksums = []
        for row_slice in iter_slices(packed):
            values, offsets = from_binary(packed[row_slice], dtype)
            uint32_ids = values.astype("<u4")
            checksums += [
                zlib.crc32(uint32_ids[start:stop]) for start, stop in pairwise(offsets)
            ]
        return pa.array(checksums, pa.int64())

    return crc32(ids) if dtype == "<u4" else checksum(ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _TextEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    split_step, *post_split_steps = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if not (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and split_step in _WORDWISE_SPLITS
        and post_split_steps in ([], [_BYTE_LEVEL_PRE_TOKENIZER])
        and all(token.split() == [token] for token in added_tokens)
    ):
        return _TextEncoder(definition)
    steps = [*normalizers, split_step, *post_split_steps]
    supports_fast_path = steps == [
        *_WORDWISE_NORMALIZERS,
        _CHARACTER_CLASS_SPLIT,
        _BYTE_LEVEL_PRE_TOKENIZER,
    ]
    if supports_fast_path and not any(
        re.match(_PLAIN_WORD_PATTERN, token) for token in added_tokens
    ):
        return _PlainWordEncoder(definition)
    return _WordEncoder(definition)


class _TextEncoder:
    """Runs the full tokenizer pipeline on every text. Works with any tokenizer."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_runs(map(self._ids_of, texts.to_pylist()))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Caches token ids per distinct word. Requires a tokenizer that encodes words independently."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        ids, offsets = _take_runs(*self._encode_spellings(words.spellings), words.codes)
        return ids, offsets[lengths_to_offsets(words.counts)]

    def _encode_spellings(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while len(self._slots) > REMEMBERED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget_rare_words()
        keys = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, keys, repeat(-1)), np.int64, len(keys))
        is_miss = slots < 0
        slots[is_miss] = self._remember(
            keys[is_miss], *self._encode_each(words.filter(is_miss))
        )
        self._uses[slots] += 1
        return _take_runs(self._ids, self._offsets, slots)

    def _remember(
        self, words: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        slots = np.arange(len(self._slots), len(self._slots) + len(words))
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        self._uses = np.append(self._uses, np.zeros(len(slots), np.int32))
        self._slots.update(zip(words, slots.tolist()))
        return slots

    def _forget_rare_words(self) -> None:
        retained_slots = np.argsort(-self._uses)[: len(self._uses) // 4]
        words = list(self._slots)
        lengths = np.diff(self._offsets)[retained_slots]
        self._slots = {
            words[old_slot]: new_slot
            for new_slot, old_slot in enumerate(retained_slots.tolist())
        }
        self._ids = self._ids[span_indices(self._offsets[retained_slots], lengths)]
        self._offsets, self._uses = (
            lengths_to_offsets(lengths),
            self._uses[retained_slots] // 2,
        )


class _PlainWordEncoder(_WordEncoder):
    """Passes plain words directly to the model, bypassing the normalizer and pre-tokenizer.

    Those steps have a predictable effect on plain words, but track offsets and cost three times
    as much as the model. A word's lowercased letters and trailing punctuation are cached
    separately, so all case and punctuation variants share one cache entry.
    """

    def _encode_spellings(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        base_words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = _take_runs(
            *super()._encode_spellings(parts.dictionary), interleaved_indices
        )
        return ids, offsets[::2]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = texts.to_numpy(zero_copy_only=False).tolist()
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        byte_level_text, _ = codecs.charmap_decode(
            " ".join(parts).encode(), "strict", _BYTE_CHARACTERS
        )
        byte_level_parts = byte_level_text.split(_BYTE_CHARACTERS[ord(" ")])
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        return _flatten_runs(
            (
                map(get_id, tokenize(byte_level_part))
                if use_fast_path
                else self._ids_of(part)
            )
            for part, byte_level_part, use_fast_path in zip(
                parts, byte_level_parts, is_plain.tolist()
            )
        )


def _flatten_runs(sequences: Iterable[Iterable[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten id sequences into a single array and the offsets that delimit them."""
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets, np.int64)


def _take_runs(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and offsets of the sequences at ``indices``, in that order."""
    lengths = np.diff(offsets)[indices]
    return ids[span_indices(offsets[indices], lengths)], lengths_to_offsets(lengths)
