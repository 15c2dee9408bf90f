"""Vectorised splitting of whole texts into words, straight from Arrow buffers.

A word is a run of ASCII digits, letters (``A-Z`` folded to ``a-z``) and any
character from U+0080 on; every other ASCII character separates words. Because
the bytes of a non-ASCII character are all 0x80 or more in UTF-8, the rule can
be applied to bytes, without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: What each byte becomes in folded text: separators turn into spaces, capitals into small letters.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FOLDED = np.frombuffer(FOLD, dtype=np.uint8)
_VALUE = _FOLDED.astype(np.uint64)
_IS_WORD = _FOLDED != 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, 2 * _BLOCK), "down": _powers(pow(_BASE, -1, 2**64), 2 * _BLOCK)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """Some consecutive rows of a batch: their UTF-8 bytes, and where each row's text begins and ends in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def texts(column: pa.Array | pa.ChunkedArray, max_bytes: int = 4 << 20) -> Iterator[Texts]:
    """The rows of a text column in runs of about ``max_bytes``; a longer text comes alone. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1)
        yield Texts(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def _block_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``; words also end at the positions ``cuts``."""
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    starts[cuts] = inside[cuts]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    n = len(data)
    up, down = (_POWERS[k] if n <= 2 * _BLOCK else _powers(b, n) for k, b in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))))
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data] * up[:n], out=sums[1:])
        hashes = (sums[last] - sums[first]) * down[first]
    return first, mix(hashes + (last - first).astype(np.uint64))


def word_hashes(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in reading order, and the number of words before each text (one more than texts).

    Works through the bytes in blocks that end between words, so memory grows
    with the number of words rather than with the text.
    """
    data, bounds = part.data, part.bounds
    cuts = np.unique(bounds[bounds < len(data)])
    firsts, hashes, lo = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while lo < len(data):
        hi = min(lo + _BLOCK, len(data))
        while hi < len(data) and _IS_WORD[data[hi - 1]] and _IS_WORD[data[hi]]:
            gap = np.flatnonzero(~_IS_WORD[data[hi : hi + _BLOCK]])
            hi = hi + int(gap[0]) if len(gap) else min(hi + _BLOCK, len(data))
        own = cuts[np.searchsorted(cuts, lo) : np.searchsorted(cuts, hi)] - lo
        first, value = _block_words(data[lo:hi], own)
        firsts.append(first + lo)
        hashes.append(value)
        lo = hi
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), bounds)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives a single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(_block_words(data, np.zeros(1, dtype=np.int64))[1][0])


def shingles(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the number of runs before each text.

    A text of fewer words, but at least one, is one run of all its words.
    """
    counts = np.diff(before)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = np.concatenate([[0], np.cumsum(runs)])
    if not total[-1]:
        return np.zeros(0, np.uint64), total
    at = np.arange(total[-1]) + np.repeat(before[:-1] - total[:-1], runs)
    stop = np.repeat(before[1:], runs)
    value = np.zeros(total[-1], dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            here = at + k
            part = hashes[np.minimum(here, len(hashes) - 1)]
            value = value * np.uint64(0xD6E8FEB86659FD93) + np.where(here < stop, part, np.uint64(0))
    return mix(value), total
