"""A text-quality classifier: a factorisation machine over hashed words, structure and metadata.

Besides a weight, every feature has a short vector; the product of two features'
vectors is the weight of their appearing together. The sum over all pairs takes
linear time by

    sum over i<j of <v_i, v_j> x_i x_j  =  1/2 sum over f of (sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.labelled import descend, probability, training_texts
from crashlens.llm.words import Texts, shingles, texts, word_hashes

WORD_BUCKETS = 512
_LENGTH_STEPS = 24
#: Kinds of bytes whose shares describe a text.
_KINDS = {"small": b"abcdefghijklmnopqrstuvwxyz", "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
          "space": b" \t\r", "line": b"\n", "stop": b".,;:'\"-()", "loud": b"!?"}
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _number
_KIND[128:] = 0
N_FEATURES = WORD_BUCKETS + len(_KINDS) + 1 + 5 + _LENGTH_STEPS


class QualityModel(NamedTuple):
    intercept: float
    linear: np.ndarray
    factors: np.ndarray


def _distinct(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The number of distinct values in each run of an array."""
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(before) - 1)


def text_features(part: Texts, length: np.ndarray) -> np.ndarray:
    """One row per text: hashed words, shares of kinds of bytes, repetition, and the ``length`` the metadata state."""
    n = len(part.bounds) - 1
    hashes, before = word_hashes(part)
    counts = np.diff(before)
    owner = np.repeat(np.arange(n), counts)
    words = np.bincount(owner * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS)
    words = np.sqrt(words.reshape(n, -1) / np.maximum(counts, 1)[:, None])
    size = np.diff(part.bounds)
    kinds = len(_KINDS) + 1
    shares = np.bincount(np.repeat(np.arange(n) * kinds, size) + _KIND[part.data], minlength=n * kinds).reshape(n, -1)
    shares = shares / np.maximum(size, 1)[:, None]
    runs, total = shingles(hashes, before, 5)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    full = np.maximum(counts, 1)
    shape = [
        _distinct(hashes, before) / full,
        _distinct(runs, total) / np.maximum(np.diff(total), 1),
        np.bincount(owner, same, minlength=n) / full,
        np.minimum(size / full / 16, 1),
        counts == 0,
    ]
    steps = np.zeros((n, _LENGTH_STEPS))
    steps[np.arange(n), np.clip(np.log2(np.maximum(length, 0) + 1).astype(int), 0, _LENGTH_STEPS - 1)] = 1
    return np.hstack([words, shares, np.column_stack(shape), steps])


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    length = batch["length"].fill_null(0).to_numpy(zero_copy_only=False)
    for part in texts(batch["text"], max_bytes=1 << 20):
        yield part.first, text_features(part, length[part.first : part.first + len(part.bounds) - 1])


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", length: str | None = "n_chars", max_rows: int = 8_000,
    factors: int = 8, id_column: str = "doc_id",
) -> QualityModel:
    """Fit the machine on about ``max_rows`` labelled texts outside the held-out part.

    ``length`` names a metadata column with the texts' lengths, if there is one.
    Their features, and no texts, reach the driver. With labels of one kind only,
    the model is the intercept alone.
    """
    own = docs.select(id_column, "text", (F.col(length) if length else F.lit(0)).cast("bigint").alias("length"))
    sample = training_texts(own, labels, label, max_rows, id_column).select("text", "length", "y")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _features(batch):
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel().astype(np.float32)), N_FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([values, batch["y"].slice(first, len(rows))], ["x", "y"])

    rows = sample.mapInArrow(features, "x array<float>, y int").toArrow()
    y = rows["y"].to_numpy().astype(float)
    prior = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if not 0 < y.sum() < len(y):
        return QualityModel(prior, np.zeros(N_FEATURES), np.zeros((N_FEATURES, 1)))
    return fit_machine(rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1), y, prior, factors)


def fit_machine(x: np.ndarray, y: np.ndarray, prior: float, factors: int, penalty: float = 1e-4) -> QualityModel:
    """The factorisation machine of least log loss for the rows ``x`` with answers ``y``."""
    n = x.shape[1]
    squares = x**2

    def model(w: np.ndarray) -> QualityModel:
        return QualityModel(w[0], w[1 : n + 1], w[n + 1 :].reshape(n, factors))

    def slope(w: np.ndarray) -> np.ndarray:
        now = model(w)
        error = ((probability(machine_output(now, x)) - y) / len(y)).astype(np.float32)
        pairs = x.T @ (error[:, None] * (x @ now.factors)) - (squares.T @ error)[:, None] * now.factors
        return np.concatenate([[error.sum()], x.T @ error, pairs.ravel()]).astype(np.float32) + penalty * np.append(0, w[1:])

    start = np.random.default_rng(7).normal(0, 0.05, 1 + n * (1 + factors)).astype(np.float32)
    start[: n + 1] = 0
    start[0] = prior
    return model(descend(slope, start, steps=300, rate=0.05))


def machine_output(model: QualityModel, x: np.ndarray) -> np.ndarray:
    """The factorisation machine's value for each row, in time linear in the features."""
    together = (x @ model.factors) ** 2 - (x**2) @ (model.factors**2)
    return model.intercept + x @ model.linear + together.sum(axis=1) / 2


def score_quality(
    docs: DataFrame, model: QualityModel, length: str | None = "n_chars", id_column: str = "doc_id", column: str = "quality"
) -> DataFrame:
    """Per row of ``docs``: its id and the probability, from 0 to 1, that the whole text is good. Null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, rows in _features(batch):
                out[first : first + len(rows)] = machine_output(sent.value, rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(probability(out))], ["id", "score"])

    return (
        docs.select(F.col(id_column).alias("id"), "text", (F.col(length) if length else F.lit(0)).cast("bigint").alias("length"))
        .mapInArrow(score, f"id {kind}, score double")
        .toDF(id_column, column)
    )
