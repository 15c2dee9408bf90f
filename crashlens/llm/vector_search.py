"""Nearest neighbours by inner product from an inverted multi-index.

Both halves of the vectors are quantised separately, so that k centroids for each
half divide the space into k * k cells. For a query, the cells are visited from the
best sum of the two halves' inner products on, by a heap that holds only the
frontier, until they hold enough entries. Those are ranked by the exact inner
product of the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


class MultiIndex(NamedTuple):
    """Centroids of the two halves, and how many different vectors each cell holds."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from a fixed start."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for j in range(len(centres)):
            if (nearest == j).any():
                centres[j] = points[nearest == j].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def best_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells from the highest sum of the two scores down, until they hold ``enough`` entries (multi-sequence algorithm)."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen, cells, held = [(-(left[a[0]] + right[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(right) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(left[a[x]] + right[b[y]]), x, y))
    return cells


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, centroids: int = 64, visit: float = 0.45, sample_rows: int = 16_384,
    block_rows: int = 16_384, slice_queries: int = 16_384, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of largest inner product for each row that ``queries`` selects, nearest first.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query isn't its own neighbour. The centroids are fitted on
    about ``sample_rows`` vectors, and every vector is indexed. Each query looks at
    the best cells that together hold the share ``visit`` of all different vectors;
    vectors in clear clusters need a far smaller share than evenly spread ones. Null ids, and vectors that are null,
    zero or not finite throughout, take no part; neither do those of another length
    than most. Repeated ids are kept as they are, but for a query's own. A task compares one
    block of about ``block_rows`` vectors with about ``slice_queries`` queries at most.
    """
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("v")))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").head()
    if widths is None:
        return spark.createDataFrame([], schema)
    width, total = widths["width"], widths["count"]
    rows = rows.filter(F.size("v") == width)
    share = int(min(1.0, sample_rows / total) * (1 << 20)) + 1
    sample = np.array([r["v"] for r in rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share).select("v").collect()] or [[0.0] * width])
    half = max(1, width // 2)
    halves = _centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids)
    sent = spark.sparkContext.broadcast(halves)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = sent.value
        for batch in batches:
            v = batch["v"].flatten().to_numpy().reshape(-1, width)
            cell = _nearest(v[:, :half], left) * len(right) + _nearest(v[:, half:], right)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["id", "v", "asks", "cell"])

    indexed = rows.mapInArrow(cells, "id bigint, v array<double>, asks boolean, cell int")
    counts = indexed.groupBy("cell").agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("v")).alias("kinds"), F.count_if("asks").alias("queries")).toPandas()
    sizes, copies = (np.zeros(len(halves[0]) * len(halves[1]), np.int64) for _ in range(2))
    sizes[counts["cell"]], copies[counts["cell"]] = counts["kinds"], counts["n"]
    # Neighbouring cells share a block; a cell with more rows than a block holds is spread over several.
    block_of = (np.cumsum(copies) - copies) // block_rows
    spread = np.maximum(1, -(-copies // block_rows))
    enough = max(int(np.ceil(visit * sizes.sum())), 64 * (k + 1))  # of few vectors, all are visited
    slices = 1 + int(counts["queries"].sum()) // slice_queries
    index = spark.sparkContext.broadcast((MultiIndex(*halves, sizes), block_of, spread))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, block_of, spread = index.value
        for batch in batches:
            cell = batch["cell"].to_numpy()
            block = block_of[cell] + batch["id"].to_numpy() % spread[cell]
            yield pa.RecordBatch.from_arrays([pa.array(block), batch["id"], batch["v"], batch["cell"]], ["block", "id", "v", "cell"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (left, right, sizes), block_of, spread = index.value
        for batch in batches:
            v = batch["v"].flatten().to_numpy().reshape(-1, width)
            found = {"block": [], "at": [], "cells": []}
            for k, q in enumerate(v):
                probed: dict[int, list[int]] = {}
                for cell in best_cells(left @ q[:half], right @ q[half:], sizes, enough):
                    for block in range(int(block_of[cell]), int(block_of[cell] + spread[cell])):
                        probed.setdefault(block, []).append(cell)
                found["block"] += probed
                found["at"] += [k] * len(probed)
                found["cells"] += probed.values()
            at = pa.array(found["at"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["block"], pa.int64()), batch["id"].take(at), batch["v"].take(at), pa.array(found["cells"], pa.list_(pa.int32()))],
                ["block", "query_id", "q", "cells"],
            )

    def rerank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(asked):
            v, ids, cell = np.stack(entries["v"]), entries["id"].to_numpy(), entries["cell"].to_numpy()
            for first in range(0, len(asked), 128):
                part = asked.iloc[first : first + 128]
                rough = np.stack(part["q"]) @ v.T
                for products, query, q, cells in zip(rough, part["query_id"], part["q"], part["cells"]):
                    visited = np.zeros(cell.max() + 1, bool)
                    visited[cells] = True
                    products[~visited[cell] | (ids == query)] = -np.inf
                    # A margin for rounding; the exact products decide.
                    least = np.partition(products, -k)[-k] if len(products) > k else -np.inf
                    margin = 1e-9 * max(1.0, abs(least)) if least > -np.inf else 0.0
                    own = np.flatnonzero((products > -np.inf) & (products >= least - margin))
                    score = (v[own] * q).sum(axis=1)
                    best = np.lexsort((ids[own], -score))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[own][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    entries = indexed.mapInArrow(place, "block bigint, id bigint, v array<double>, cell int")
    entries = entries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("block", "slice")
    asked = rows.filter("asks").select("id", "v").mapInArrow(probe, "block bigint, query_id bigint, q array<double>, cells array<int>")
    asked = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int")).groupBy("block", "slice")
    near = entries.cogroup(asked).applyInPandas(rerank, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
