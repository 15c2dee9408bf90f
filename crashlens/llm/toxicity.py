"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

An n-gram's ratio compares the shares of toxic and of other texts that hold it.
Each text is the set of its n-grams, with the ratios as their values, and logistic
regression weighs them. N-grams whose shares differ no more than chance allows get
no weight, so a long clean text doesn't add up noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.labelled import descend, probability, training_texts

LENGTHS = (3, 4, 5)
_BITS = 21
_GAP = "\0" * max(LENGTHS)


class ToxicityModel(NamedTuple):
    """Weights of the n-gram buckets (sorted ids and their weights) and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(texts: list[str], mask: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, as pairs of text and bucket; only those in ``mask`` if given."""
    folded = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + len(_GAP) for t in folded])
    codes = np.frombuffer((_GAP.join(folded) + _GAP).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    value, found, base = codes * np.uint32(0), [], np.uint32(0x01000193)
    for n in range(1, max(LENGTHS) + 1):
        value = value[: len(codes) - n + 1] * base + codes[n - 1 :] + np.uint32(1)
        if n in LENGTHS:
            bucket = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)
            at = np.arange(len(bucket)) if mask is None else np.flatnonzero(mask[bucket])
            found.append(np.searchsorted(ends, at, side="right") << _BITS | bucket[at].astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> _BITS, pairs & ((1 << _BITS) - 1)


def _slices(column: pa.Array, max_chars: int = 1 << 18) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a column, about ``max_chars`` together; null as empty."""
    first, held, size = 0, [], 0
    for k, text in enumerate(column):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= max_chars:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def _bucket_counts(sample: DataFrame, known: np.ndarray | None) -> DataFrame:
    """In how many texts each n-gram bucket occurs; only the buckets ``known``, if given."""
    sent = sample.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = _mask(sent.value)
        seen = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for _, texts in _slices(batch["text"]):
                seen += np.bincount(_grams(texts, mask)[1], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    return sample.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def _mask(buckets: np.ndarray | None) -> np.ndarray | None:
    if buckets is None:
        return None
    mask = np.zeros(1 << _BITS, bool)
    mask[buckets] = True
    return mask


def fit_logistic(text: np.ndarray, at: np.ndarray, values: np.ndarray, y: np.ndarray, prior: float, penalty: float = 1e-3):
    """Weights and intercept of ``y`` on sparse rows: text ``text[k]`` has ``values[at[k]]`` in column ``at[k]``."""

    def slope(w: np.ndarray) -> np.ndarray:
        error = probability(w[-1] + np.bincount(text, (values * w[:-1])[at], minlength=len(y))) - y
        return np.append(np.bincount(at, error[text], minlength=len(values)) * values / len(y) + penalty * w[:-1], error.mean())

    w = descend(slope, np.append(np.zeros(len(values)), prior), steps=400, rate=0.1)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 12_000, min_texts: int = 3, min_z: float = 3.0,
    min_ratio: float = 3.0, id_column: str = "doc_id",
) -> ToxicityModel:
    """Fit the classifier on about ``max_rows`` labelled texts outside the held-out part.

    An n-gram counts if at least ``min_texts`` toxic texts hold it and its shares in
    toxic and other texts differ by ``min_z`` standard errors and by the factor
    ``min_ratio``: the common ones, whose ratios say little, stay out. Only the numbers of
    such n-grams in each sampled text reach the driver. With labels of one kind
    only, the model is the intercept alone.
    """
    sample = training_texts(docs.select(id_column, "text"), labels, label, max_rows, id_column).select("text", "y").persist()
    sizes = sample.agg(F.count("*").alias("n"), F.sum("y").alias("toxic")).head()
    toxic, clean = sizes["toxic"] or 0, sizes["n"] - (sizes["toxic"] or 0)
    prior = math.log((toxic + 0.5) / (clean + 0.5))
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior)
    if not toxic or not clean:
        return nothing
    held = _bucket_counts(sample.filter("y = 1"), None).filter(F.col("n") >= min_texts).toPandas().sort_values("bucket")
    buckets, hits = held["bucket"].to_numpy(np.int64), held["n"].to_numpy(np.int64)
    others = _bucket_counts(sample.filter("y = 0"), buckets).toPandas()
    misses = np.zeros(len(buckets), np.int64)
    misses[np.searchsorted(buckets, others["bucket"].to_numpy(np.int64))] = others["n"].to_numpy(np.int64)
    share = (hits + misses + 1) / (toxic + clean + 2)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    ratios = np.log((hits + 1) / (toxic + 2) / ((misses + 1) / (clean + 2)))
    kept = (np.abs(hits / toxic - misses / clean) >= min_z * error) & (np.abs(ratios) >= math.log(min_ratio))
    buckets, ratios = buckets[kept], ratios[kept]
    if not len(buckets):
        return nothing
    sent = docs.sparkSession.sparkContext.broadcast(buckets)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = _mask(sent.value)
        for batch in batches:
            for first, texts in _slices(batch["text"]):
                text, bucket = _grams(texts, mask)
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                at = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.searchsorted(sent.value, bucket), pa.int32()))
                yield pa.RecordBatch.from_arrays([at, batch["y"].slice(first, len(texts))], ["at", "y"])

    rows = sample.mapInArrow(features, "at array<int>, y int").toArrow()
    sample.unpersist()
    at = rows["at"].combine_chunks()
    text = np.repeat(np.arange(len(at)), np.diff(at.offsets.to_numpy()))
    weights, intercept = fit_logistic(text, at.flatten().to_numpy(), ratios, rows["y"].to_numpy(), prior)
    return ToxicityModel(buckets, weights * ratios, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic. Null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        weight = np.zeros(1 << _BITS, np.float32)
        weight[model.buckets] = model.weights
        mask = weight != 0
        for batch in batches:
            out = np.full(batch.num_rows, model.intercept)
            for first, texts in _slices(batch["text"]):
                text, bucket = _grams(texts, mask)
                out[first : first + len(texts)] += np.bincount(text, weight[bucket], minlength=len(texts))
            score = pa.array(probability(out))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, `{column}` double")
