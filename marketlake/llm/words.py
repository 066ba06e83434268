"""Vectorised word splitting and hashing for whole Arrow batches of text.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; every other character is part of a word, unchanged.
Texts are handled half a megabyte at a time, so memory follows the longest
text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20_240_501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[WHITE] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_PLACE = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: byte range and hash of each, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    """Cut a text column into runs of rows of at most ``SLICE_BYTES``, or one longer row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, to, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash all words of a slice; ``fold_case`` makes A-Z equal to a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~WHITE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edges[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), first)
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= _PLACE[place & 0xFFFF]
    sums = np.add.reduceat(codes, starts)
    return Words(data, starts, ends, mix(sums + (ends - starts).astype(np.uint64)), first)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words (the last ``length - 1`` positions have none)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(total)
