"""Short codes for vectors of integers: each part of a vector is replaced by the number of its nearest codebook entry.

All distances are exact integers, found through dictionaries: for each dimension, the
batch's distinct integers are listed once, and their squared differences to all
entries are tabulated. The distances of a part are then sums of rows gathered from
its dimensions' tables, by the vectors' positions in the dictionaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.vectors import add_up, matrix

#: Up to this many groups, their totals are sent to every task.
FEW_GROUPS = 100_000


class Codebooks(NamedTuple):
    """The entries of all parts: one row per entry number. Part ``p`` has the columns from ``bounds[p]`` to ``bounds[p + 1]``."""

    entries: np.ndarray
    bounds: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components, joined by commas: by part, entry, and position within the part."""
        parts = [self.entries[:, lo:hi].ravel() for lo, hi in zip(self.bounds, self.bounds[1:])]
        return hashlib.sha256(",".join(str(x) for x in np.concatenate(parts)).encode()).hexdigest()

    def assign(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entries by part (of equally near ones the first), and its squared distance to them."""
        codes = np.empty((len(values), len(self.bounds) - 1), np.uint8)
        error = np.zeros(len(values), np.int64)
        for part, (lo, hi) in enumerate(zip(self.bounds, self.bounds[1:])):
            distance = np.zeros((len(values), len(self.entries)), np.int64)
            for d in range(lo, hi):
                encoded = pa.array(values[:, d]).dictionary_encode()
                squares = (encoded.dictionary.to_numpy()[:, None] - self.entries[:, d]) ** 2
                distance += squares[encoded.indices.to_numpy()]
            codes[:, part] = distance.argmin(axis=1)
            error += distance.min(axis=1)
        return codes, error


def fit_codebooks(rows: DataFrame, width: int, first: list[str], parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks of ``size`` entries (at most 256) for the ``width`` integers in ``v``, cut into ``parts`` of equal length.

    The entries start as the parts of the rows that come first by the kept columns
    ``first`` (nulls last, then by vector); with fewer rows there are fewer entries.
    In each round every row's parts go to their nearest entries, which then move to
    the rounded-down mean of their parts. Entries without parts stay. If the length
    isn't a multiple of ``parts``, the first parts are longer by one.
    """
    order = [F.asc_nulls_last(f"kept.{c}") for c in first]
    start = rows.orderBy(*order, "v").limit(size).select("v").collect()
    entries = np.array([r["v"] for r in start], np.int64).reshape(len(start), width)
    bounds = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(width), parts)])
    size = len(entries)
    for _ in range(rounds if size else 0):
        books = Codebooks(entries, bounds)

        def members(values: np.ndarray) -> np.ndarray:
            """By entry: the sums of its parts' components, then the number of parts in each codebook."""
            codes, _ = books.assign(values)
            found = np.zeros((size, width + parts), np.int64)
            for part, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                found[:, width + part] = np.bincount(codes[:, part], minlength=size)
                np.add.at(found[:, lo:hi], codes[:, part], values[:, lo:hi])
            return found

        sums = add_up(rows, members, width, (size, width + parts))
        counts = np.repeat(sums[:, width:], np.diff(bounds), axis=1)
        entries = np.where(counts > 0, sums[:, :width] // np.maximum(counts, 1), entries)
    return Codebooks(entries, bounds)


def encode_vectors(rows: DataFrame, width: int, books: Codebooks) -> DataFrame:
    """The kept columns, ``code`` (two hexadecimal digits for each part) and ``error`` (the squared distance to the entries).

    A kept column with one of these two names gives way.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = books.assign(matrix(batch["v"], width))
            digits, step = codes.tobytes().hex(), 2 * codes.shape[1]
            code = pa.array([digits[at : at + step] for at in range(0, len(digits), step)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["kept"], code, pa.array(error)], ["kept", "code", "error"])

    kept = rows.schema["kept"].dataType
    coded = rows.select("kept", "v").mapInArrow(encode, f"kept {kept.simpleString()}, code string, error bigint")
    return coded.select(*[f"kept.{c}" for c in kept.names if c not in ("code", "error")], "code", "error")


def with_group_total(rows: DataFrame, group: str, value: str, name: str, slices: int = 32) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``, as the column ``name``; nulls are a group.

    The totals go to every task if there are few. Otherwise each total is copied to
    ``slices`` tasks, among which the rows of a large group are spread.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    same = F.col(group).eqNullSafe(F.col("_group"))
    if totals.count() <= FEW_GROUPS:
        return rows.join(F.broadcast(totals), same).drop("_group")
    totals = totals.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    spread = rows.withColumn("_own", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)).cast("int"))
    return spread.join(totals, same & (F.col("_own") == F.col("_slice"))).drop("_group", "_slice", "_own")
