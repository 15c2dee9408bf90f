"""Short fingerprints of texts that stay alike when the texts do.

In every window of seven bytes, six byte triplets are hashed, and the hashes are counted
in 256 buckets. A fingerprint holds the text's length, on a scale of 10% a step, and for
each bucket the quarter of all buckets that its count falls into: 2 + 128 hexadecimal
digits, whatever the text's length. Their difference is bounded, and texts need not be
at hand to compare them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.llm.words import mix

BUCKETS = 256
#: The places of each triplet in the window.
TRIPLETS = ((0, 1, 2), (0, 2, 4), (0, 3, 6), (0, 1, 6), (0, 2, 5), (0, 4, 6))
WINDOW = 7
#: A random byte for each triplet, place and byte; the three of a triplet are combined by exclusive or.
_RANDOM = (mix(np.arange(len(TRIPLETS) * 3 * 256, dtype=np.uint64)) & np.uint64(0xFF)).astype(np.uint8).reshape(len(TRIPLETS), 3, 256)
_BLOCK = 1 << 20
#: What one step of length adds to the difference, the most steps that count, and the difference at which nothing is alike.
STEP, MOST_STEPS, UNLIKE = 0.05, 24, 2.0


def triplet_counts(texts: list[bytes]) -> np.ndarray:
    """By text and bucket, the number of hashed triplets. A window starts at every byte; zeros follow a text's last one.

    Works through the bytes in blocks, so memory doesn't grow with the longest text.
    """
    gap = bytes(WINDOW - 1)
    data = np.frombuffer(gap.join(texts) + gap, np.uint8)
    # Text and gap take turns; windows that start in a gap are counted for one text too many.
    ends = np.cumsum([n for text in texts for n in (len(text), len(gap))])
    owners = np.array([n for k in range(len(texts)) for n in (k, len(texts))]) * BUCKETS
    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    for lo in range(0, len(data) - len(gap), _BLOCK):
        hi = min(lo + _BLOCK, len(data) - len(gap))
        first, last = np.searchsorted(ends, (lo, hi - 1), side="right")
        sizes = np.diff(np.concatenate([[lo], np.minimum(ends[first : last + 1], hi)]))
        start = np.repeat(owners[first : last + 1], sizes)
        least = start.min(initial=len(counts))
        for places, random in zip(TRIPLETS, _RANDOM):
            a, b, c = (table[data[lo + at : hi + at]] for at, table in zip(places, random))
            found = np.bincount(start - least + (a ^ b ^ c))
            counts[least : least + len(found)] += found
    return counts.reshape(-1, BUCKETS)[:-1]


def digests(texts: list[bytes]) -> np.ndarray:
    """One row of 65 bytes for each text: the length's step, then the buckets' quarters, four in a byte."""
    counts = triplet_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : BUCKETS - 1 : BUCKETS // 4]
    quarters = sum((counts > quartiles[:, k : k + 1]).astype(np.uint8) for k in range(3))
    packed = quarters.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = np.round(np.log1p([len(t) for t in texts]) / np.log(1.1)).clip(0, 255).astype(np.uint8)
    return np.concatenate([length[:, None], packed], axis=1)


def likenesses(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, for digests row by row: less by each step between quarters, and by each of the first steps of length."""
    shifts = np.array([6, 4, 2, 0], np.uint8)
    one, two = ((d[:, 1:, None] >> shifts & 3).reshape(len(d), -1).astype(int) for d in (a, b))
    steps = np.abs(a[:, 0].astype(int) - b[:, 0]).clip(max=MOST_STEPS)
    return 1 - np.minimum(np.abs(one - two).mean(axis=1) + STEP * steps, UNLIKE) / UNLIKE


def fingerprint(text: Column) -> Column:
    """Each text's fingerprint. Equal texts have equal ones; a null text has that of an empty one."""
    @F.arrow_udf("string")
    def find(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        return pa.array([row.tobytes().hex() for row in digests(texts)] if texts else [], pa.string())

    return find(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal ones); null if either is null."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = pc.or_(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
        rows = [np.frombuffer(bytes.fromhex("".join(x or "00" * (1 + BUCKETS // 4) for x in c.to_pylist())), np.uint8).reshape(len(c), -1) for c in (a, b)]
        return pa.array(likenesses(*rows) if len(a) else np.zeros(0), pa.float64(), mask=missing)

    return compare(one, other)
