"""Simple-8b encoding (Anh and Moffat, 2010) of 32-bit ids, vectorised across blocks.

Each 64-bit word stores a selector in its lowest four bits. The selector gives the number and bit
width of the codes in the other 60 bits, which are packed starting from the least significant bit.
Selectors 0 and 1 represent runs of the code 1.

Each block consists of two word streams. The main stream encodes an id as ``id + 1`` and reserves
code 0 as an escape, which refers to the next value in the outlier stream. Escapes prevent a few
large ids from increasing the bit width of neighbouring codes. Streams are word-aligned, so a block
can be decoded from its offsets alone, and no step loops over individual ids or words.
"""

from __future__ import annotations

import numpy as np

from aerosift.llm.tasks import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_NUM_SELECTORS = len(COUNTS)
_MIN_SELECTOR_BY_WIDTH = np.searchsorted(WIDTHS, np.maximum(np.arange(61), 1)).astype(
    np.uint8
)
_MIN_SELECTOR_BY_COUNT = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
    np.uint8
)


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of the given positive lengths. Return the words and each stream's size."""
    codes = ids.astype(np.uint64) + 1
    min_selectors = _densest_selectors(codes)
    block_indices = np.repeat(np.arange(len(lengths)), lengths)
    outlier_indices = np.flatnonzero(
        min_selectors
        > np.repeat(_escape_limits(min_selectors, block_indices, lengths), lengths)
    )
    outliers = codes[outlier_indices]
    outlier_words, outlier_sizes = _pack(
        outliers,
        min_selectors[outlier_indices],
        np.bincount(block_indices[outlier_indices], minlength=len(lengths)),
    )
    codes[outlier_indices], min_selectors[outlier_indices] = (
        0,
        _MIN_SELECTOR_BY_WIDTH[0],
    )
    words, sizes = _pack(codes, min_selectors, lengths)
    words = np.insert(words, np.repeat(np.cumsum(sizes), outlier_sizes), outlier_words)
    return (
        words.astype("<u8", copy=False),
        np.column_stack([sizes, outlier_sizes]).ravel(),
    )


def decode(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode``, or consecutive blocks of it, into ids and block lengths."""
    is_outlier = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    codes, code_offsets = _unpack(words[~is_outlier])
    codes[codes == 0] = _unpack(words[is_outlier])[0]
    return (codes - 1).astype("<u4"), np.diff(
        code_offsets[lengths_to_offsets(sizes[::2])]
    )


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    min_selectors = _MIN_SELECTOR_BY_WIDTH[np.frexp(codes.view(np.int64))[1]]
    min_selectors[codes == 1] = 0
    return min_selectors


def _escape_limits(
    min_selectors: np.ndarray, block_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Choose each block's widest unescaped selector, minimising the expected words per id."""
    histogram = np.bincount(
        block_indices * _NUM_SELECTORS + min_selectors,
        minlength=len(lengths) * _NUM_SELECTORS,
    )
    fit_fractions = (
        histogram.reshape(-1, _NUM_SELECTORS).cumsum(axis=1) / lengths[:, None]
    )
    widest_selectors = (fit_fractions < 1).sum(axis=1, keepdims=True)
    cost = (
        1 / COUNTS
        + (1 - fit_fractions) / COUNTS[widest_selectors]
        + 1 / lengths[:, None]
    )
    # Without escapes, the cost depends on the expected number of consecutive ids that fit a word.
    cost[:, -1] = 1 / (fit_fractions**COUNTS * -np.diff(COUNTS, append=0)).sum(axis=1)
    return cost.argmin(axis=1).astype(np.uint8)


def _pack(
    codes: np.ndarray, min_selectors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack codes into words, advancing every stream by one word per iteration."""
    best_selectors = _greedy_selectors(min_selectors)
    chosen_selectors = np.full(len(codes), _NUM_SELECTORS, np.uint8)
    stream_offsets = lengths_to_offsets(lengths)
    cursors = stream_offsets[:-1]
    ends = stream_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        selectors = np.maximum(
            best_selectors[cursors],
            _MIN_SELECTOR_BY_COUNT[np.minimum(ends - cursors, COUNTS[0])],
        )
        chosen_selectors[cursors] = selectors
        cursors = cursors + COUNTS[selectors]
    code_offsets = np.flatnonzero(chosen_selectors < _NUM_SELECTORS)
    selectors = chosen_selectors[code_offsets]
    words = np.empty(len(code_offsets), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = code_offsets[word_indices]
        packed = np.full(len(word_indices), selector, np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            packed |= codes[slot:][starts] << int(4 + slot * WIDTHS[selector])
        words[word_indices] = packed
    return words, np.diff(np.searchsorted(code_offsets, stream_offsets))


def _greedy_selectors(min_selectors: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    best_selectors = np.full(len(min_selectors), _NUM_SELECTORS - 1, np.uint8)
    window_max = min_selectors.copy()
    for selector in reversed(range(_NUM_SELECTORS - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                window_max[:-offset], min_selectors[offset:], out=window_max[:-offset]
            )
        fits = (
            window_max[: max(len(min_selectors) + 1 - COUNTS[selector], 0)] <= selector
        )
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    selectors = (words & 15).astype(np.uint8)
    code_offsets = lengths_to_offsets(COUNTS[selectors])
    codes = np.ones(code_offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        starts = code_offsets[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            codes[slot:][starts] = packed >> (4 + slot * width) & (1 << width) - 1
    return codes, code_offsets
