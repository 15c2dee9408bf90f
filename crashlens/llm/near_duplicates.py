"""Groups of near-identical texts: consistent weighted sampling over TF-IDF shingles, banded, then verified.

A text is the bag of its five-word shingles, each weighted by its count and a
smoothed inverse document frequency. Improved consistent weighted sampling draws,
for every seed, one shingle and weight level of a text such that two texts draw the
same with a probability equal to their weighted Jaccard similarity. Texts that
agree on all draws of a band share a bucket. They are first compared with three of
its texts: the first, the last and the one of the commonest shingles, which edited
copies have in common. Where that leaves a bucket in several parts, every text outside
the largest part is compared with the whole bucket, so no link within a bucket is
missed. Only there does the work grow with the square of a group, and only if its texts
are alike but not linked. All similarities are computed from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.words import mix, shingles, texts, word_hashes
from crashlens.sources.workspace import new_attempt, work_path

_TABLE = 1 << 18  # document frequencies are counted by this many hashes, so their table has a fixed size
_BLOCK = 1 << 12
_HELD, _PASSING = 256, 1024  # texts of a bucket that one comparison holds in memory, and that stream past them


def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Draws from Gamma(2, 1) and the logarithms of others, to be looked up by 16 random bits."""
    draw = np.random.default_rng(20)
    return tuple(-np.log(1 - draw.random((2, 1 << 16))).sum(axis=0) for _ in range(2))


_R, _C = _quantiles()
_R, _LOG_C = _R.astype(np.float32), np.log(_C).astype(np.float32)


def _bags(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of consecutive texts: the first row, the distinct shingles of each, their counts, and where each text's begin."""
    for part in texts(column, max_bytes=1 << 20):
        runs, total = shingles(*word_hashes(part), width)
        found = [np.unique(runs[lo:hi], return_counts=True) for lo, hi in zip(total, total[1:])]
        ends = np.cumsum([0] + [len(f[0]) for f in found])
        yield part.first, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), ends


def rarity(docs: DataFrame, width: int, strength: float) -> np.ndarray:
    """The weight of a shingle by its hash: 1 if all texts hold it, up to 1 + ``strength`` if hardly any does."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(_TABLE, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, runs, _, _ in _bags(batch["text"], width):
                seen += np.bincount((runs % np.uint64(_TABLE)).astype(np.int64), minlength=_TABLE)
        if n:
            blocks = np.append(seen, [n] + [0] * (_BLOCK - 1)).reshape(-1, _BLOCK)
            yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "n": list(blocks)})

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        total = parts["n"].combine_chunks().flatten().to_numpy().reshape(-1, _BLOCK).sum(axis=0)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "n": [total]})

    schema = "block int, n array<bigint>"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    if not rows:
        return np.ones(_TABLE, np.float32)
    seen = np.concatenate([r["n"] for r in sorted(rows)])
    n = max(2, int(seen[_TABLE]))
    return (1 + strength * np.log((n + 1) / (np.minimum(seen[:_TABLE], n) + 1)) / np.log(n + 1)).astype(np.float32)


def draw(runs: np.ndarray, weights: np.ndarray, ends: np.ndarray, seeds: int) -> np.ndarray:
    """Consistent weighted samples of each text: one column per seed; texts without shingles have zeros."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(ends) - 1, seeds), np.uint32)
    if not len(full):
        return out
    log_weight = np.log(weights).astype(np.float32)
    for k in range(seeds):
        h = mix(runs + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        r = _R[(h & np.uint64(0xFFFF)).astype(np.int64)]
        beta = ((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(log_weight / r + beta)
        value = _LOG_C[((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64)] - r * (level - beta + 1)
        bits = value.view(np.int32)
        order = np.where(bits < 0, ~bits, bits | np.int32(-(1 << 31))).view(np.uint32)  # sorts as the values do
        name = (h >> np.uint64(20)).astype(np.uint32) ^ (level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
        out[full, k] = np.minimum.reduceat(order.astype(np.uint64) << np.uint64(32) | name, ends[full]) & np.uint64(0xFFFFFFFF)
    return out


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two bags, given as sorted shingles and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    same = np.minimum(a[1][i], b[1][j]).sum(dtype=float)
    return float(same / max(a[1].sum(dtype=float) + b[1].sum(dtype=float) - same, 1e-12))


def _verified(pairs: DataFrame, keyed: DataFrame, idf, width: int, threshold: float) -> DataFrame:
    """The pairs (leader, member) whose whole texts are similar enough.

    Members go to the task of their leader; a leader with many members is copied to
    several tasks. Rows are compared as they stream by, each with the leader before it.
    """
    spark = pairs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = pairs.groupBy("leader").agg(F.count("*").alias("n"))
    dealt = pairs.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("member"), F.ceil(F.col("n") / 256)).cast("int"))
    wanted = pairs.select(F.explode(F.array("leader", "member")).alias("key")).distinct()
    bodies = keyed.join(wanted, "key", "left_semi").dropDuplicates(["key"])
    rows = dealt.select("leader", "part", F.lit(1).alias("role"), F.col("member").alias("key")).unionByName(
        dealt.select("leader", "part").distinct().select("*", F.lit(0).alias("role"), F.col("leader").alias("key"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            roles = batch["role"].to_numpy()
            for first, runs, counts, ends in _bags(batch["text"], width):
                weights = counts * idf.value[(runs % np.uint64(_TABLE)).astype(np.int64)]
                for k, (lo, hi) in enumerate(zip(ends, ends[1:])):
                    bag = runs[lo:hi], weights[lo:hi]
                    if roles[first + k]:
                        kept[first + k] = weighted_jaccard(leader, bag) >= threshold
                    else:
                        leader = bag
            found = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([found["leader"], found["key"]], ["a", "b"])

    return (
        rows.join(bodies, "key")
        .repartition(parts, "leader", "part")
        .sortWithinPartitions("leader", "part", "role")
        .select("leader", "role", "key", "text")
        .mapInArrow(compare, "a binary, b binary")
    )


class _Crowd:
    """Bags of one bucket that others are compared with all at once, and which components proved to be linked."""

    def __init__(self, held: list[tuple[bytes, np.ndarray, np.ndarray]]):
        self.components = [h[0] for h in held]
        self.starts = np.cumsum([0] + [len(h[1]) for h in held])[:-1]
        self.runs, self.at = np.unique(np.concatenate([h[1] for h in held]), return_inverse=True)
        self.weights = np.concatenate([h[2] for h in held])
        self.totals = np.add.reduceat(self.weights, self.starts)
        self.parent: dict[bytes, bytes] = {}
        self.roots = set(self.components)

    def root(self, component: bytes) -> bytes:
        while component in self.parent:
            component = self.parent[component]
        return component

    def similarities(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        both = self.runs[at] == runs
        own = np.zeros(len(self.runs))
        own[at[both]] = weights[both]
        same = np.add.reduceat(np.minimum(self.weights, own[self.at]), self.starts)
        return same / np.maximum(self.totals + weights.sum() - same, 1e-12)

    def link(self, component: bytes, runs: np.ndarray, weights: np.ndarray, threshold: float) -> Iterator[tuple[bytes, bytes]]:
        """The links of a text that connect components not yet connected here."""
        if self.roots == {self.root(component)}:
            return
        for k in np.flatnonzero(self.similarities(runs, weights) >= threshold):
            one, two = self.root(self.components[k]), self.root(component)
            if one != two:
                self.parent[one] = two
                self.roots = {self.root(r) for r in self.roots}
                yield one, two


def _links_across(members: DataFrame, keyed: DataFrame, idf, width: int, threshold: float) -> DataFrame:
    """Links between the components that share a bucket, from ``members`` (bucket, key, component).

    Texts outside a bucket's largest component are compared with all of its texts, in
    blocks that are separate tasks' work.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others")
    )
    split = (
        members.join(sizes.filter("others > 0"), "bucket")
        .withColumn("slices", F.ceil(F.col("others") / _HELD))
        .withColumn("blocks", F.ceil(F.col("n") / _PASSING))
        .checkpoint()
    )

    def dealt(rows: DataFrame, role: int, own: str, other: str) -> DataFrame:
        rows = rows.withColumn("own", F.pmod(F.xxhash64("key"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
        block = ("own", "other") if role == 0 else ("other", "own")
        return rows.select(F.xxhash64("bucket", *block).alias("task"), F.lit(role).alias("role"), "key", "component")

    rows = dealt(split.filter("component != main"), 0, "slices", "blocks").unionByName(dealt(split, 1, "blocks", "slices"))
    bodies = keyed.join(split.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, crowd = None, [], None
        for batch in batches:
            links = []
            tasks, roles, components = batch["task"].to_numpy(), batch["role"].to_numpy(), batch["component"].to_pylist()
            for first, runs, counts, ends in _bags(batch["text"], width):
                weights = counts * idf.value[(runs % np.uint64(_TABLE)).astype(np.int64)]
                for row, (lo, hi) in enumerate(zip(ends, ends[1:]), first):
                    if tasks[row] != task:
                        task, held, crowd = tasks[row], [], None
                    if roles[row] == 0:
                        held.append((components[row], runs[lo:hi].copy(), weights[lo:hi].copy()))
                    elif held:
                        crowd = crowd or _Crowd(held)
                        links += crowd.link(components[row], runs[lo:hi], weights[lo:hi], threshold)
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)], ["a", "b"])

    return (
        rows.join(bodies, "key")
        .repartition(parts, "task")
        .sortWithinPartitions("task", "role")
        .select("task", "role", "component", "text")
        .mapInArrow(compare, "a binary, b binary")
    )


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 10, rows: int = 3, idf_strength: float = 0.05,
    id_column: str = "doc_id",
) -> DataFrame:
    """Per row of ``docs``: its id, ``class_id``, ``text_key`` and ``class_key``.

    Texts are linked if they are equal, or if the weighted Jaccard similarity of
    their ``width``-word shingles is ``threshold`` or more; a class is what links
    connect, named by its smallest id. ``text_key`` is a digest of the text, and
    ``class_key`` that of one text of the class: it tells classes apart even where ids
    are null or repeated, and is null for null texts. Two
    texts of just that similarity share a band with a probability of
    1 - (1 - threshold^rows)^bands. Null texts are each a class of their own, texts
    without words only equal their exact copies, and repeated rows stay.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    idf = spark.sparkContext.broadcast(rarity(docs, width, idf_strength))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn, rare = np.zeros((batch.num_rows, bands * rows), np.uint32), np.zeros(batch.num_rows)
            for first, runs, counts, ends in _bags(batch["text"], width):
                weights = counts * idf.value[(runs % np.uint64(_TABLE)).astype(np.int64)]
                drawn[first : first + len(ends) - 1] = draw(runs, weights, ends, bands * rows)
                total, n = (np.diff(np.append(0, np.cumsum(x))[ends]) for x in (weights, counts))
                rare[first : first + len(ends) - 1] = total / np.maximum(n, 1)
            samples = pa.FixedSizeListArray.from_arrays(pa.array(drawn.view(np.int32).ravel()), bands * rows)
            columns = [batch["id"], batch["key"], samples.cast(pa.list_(pa.int32())), pa.array(rare)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "samples", "rare"])

    keyed = docs.select(F.unhex(F.md5("text")).alias("key"), "text")
    path = new_attempt(work_path(spark, "signatures"))
    docs.select(F.col(id_column).alias("id"), F.unhex(F.md5("text")).alias("key"), "text").mapInArrow(
        sign, f"id {kind}, key binary, samples array<int>, rare double"
    ).write.parquet(path)
    signed = spark.read.parquet(path)

    drawn = signed.filter("key IS NOT NULL AND exists(samples, s -> s != 0)").groupBy("key").agg(F.first("samples").alias("samples"), F.first("rare").alias("rare"))
    banded = drawn.select(
        "key", "rare",
        F.explode(F.array(*(F.xxhash64(F.lit(b), *(F.col("samples")[b * rows + r] for r in range(rows))) for b in range(bands)))).alias("bucket"),
    )
    leaders = F.array_distinct(F.array(F.min("key"), F.max("key"), F.min_by("key", F.struct("rare", "key"))))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), leaders.alias("leaders")).filter("n > 1")
    met = banded.drop("rare").join(buckets, "bucket").checkpoint()
    pairs = (
        met.select(F.col("key").alias("member"), F.explode("leaders").alias("leader"))
        .filter("member != leader")
        .select(F.least("member", "leader").alias("leader"), F.greatest("member", "leader").alias("member"))
        .distinct()
    )
    # Pairs that agree on under half of their samples are out of reach of the threshold.
    left, right = (drawn.select(F.col("key").alias(key), F.col("samples").alias(name)) for key, name in (("leader", "one"), ("member", "two")))
    agree = F.aggregate(F.zip_with("one", "two", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    likely = pairs.join(left, "leader").join(right, "member").filter(agree >= int(bands * rows * (threshold - 0.3))).select("leader", "member")
    links = _verified(likely.checkpoint(), keyed, idf, width, threshold)
    labels = connected_components(links).select(F.col("node").alias("key"), "component")

    # All pairs of a bucket of up to three texts have been compared by now.
    crowded = met.filter("n > 3").select("bucket", "key").join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    wholes = connected_components(_links_across(crowded, keyed, idf, width, threshold)).toDF("component", "whole")

    classed = signed.select("id", "key").join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    classed = classed.join(wholes, "component", "left").select("id", "key", F.coalesce("whole", "component").alias("component"))
    names = classed.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("class_id"))
    return classed.join(names, "component", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.hex("key").alias("text_key"),
        F.hex("component").alias("class_key"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row of each class of ``docs``, that of the smallest id, with all columns; rows with null texts stay."""
    classes = near_duplicate_classes(docs, id_column=id_column, **options).filter("text_key IS NOT NULL")
    first = classes.filter(F.col(id_column).eqNullSafe(F.col("class_id"))).groupBy("class_key", "class_id").agg(F.min("text_key").alias("__text_key"))
    keyed = docs.withColumn("__text_key", F.md5("text"))
    chosen = first.select(F.col("class_id").alias("__id"), F.lower("__text_key").alias("__chosen"))
    same = keyed["__text_key"].eqNullSafe(chosen["__chosen"]) & keyed[id_column].eqNullSafe(chosen["__id"])
    kept = keyed.join(chosen, (keyed["__text_key"] == chosen["__chosen"]) & same, "left_semi")
    return kept.dropDuplicates([id_column, "__text_key"]).select(*docs.columns).unionByName(docs.filter("text IS NULL"))
