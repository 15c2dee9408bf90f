"""Labelled texts for training a classifier, chosen by their ids alone."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row belongs to the part that no model learns from, by the CRC-32 of its id's text. Never null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """About ``max_rows`` labelled rows outside the held-out part: the columns of ``docs`` and ``y``, 0 or 1.

    Fewer if there are fewer. Rows are taken by a hash of their id, so the choice
    doesn't depend on partitions. If an id has several labels, the largest counts;
    null ids and labels are left out.
    """
    known = (
        labels.select(F.col(id_column).alias("_key"), F.col(label).cast("int").alias("y"))
        .filter(F.col("_key").isNotNull() & F.col("y").isNotNull() & ~is_held_out(F.col("_key")))
        .groupBy("_key").agg(F.max("y").alias("y"))
    )
    share = max_rows / max(max_rows, known.count())
    chosen = known.filter(F.pmod(F.xxhash64("_key", F.lit(label)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    return docs.join(chosen, F.col(id_column) == F.col("_key")).drop("_key")


def descend(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise a function by its ``slope`` with Adam, at a rate that falls to zero."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = slope(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at -= rate * (1 - (k - 1) / steps) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    return at


def probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -500, 500)))
