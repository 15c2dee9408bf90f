"""Finding benchmark passages in training texts with a distributed positional inverted index.

The documents of a shard (a run of a partition's rows) are indexed together: for
each term of the benchmark, the ascending places of its occurrences. The postings
are stored as a Parquet table, so that lost tasks and later searches read them
instead of the texts. A passage is then found by starting from the postings of its
rarest term, shifted by that term's place in the passage, and keeping the places
at which the next terms follow as well, rarest first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import texts, word_hashes
from crashlens.sources.workspace import new_attempt, work_path

MATCHES = "shard bigint, row int, hits array<int>, items array<string>, near_items array<string>"


class Passages(NamedTuple):
    """Runs of item words, one in each row: their hashes and places in the run, rarest first; how many words it has
    (what follows them is padding); and the items that hold run ``k``, as positions in ``names`` from
    ``ends[k]`` up to ``ends[k + 1]`` in ``owners``."""

    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    names: list[str]

    def items(self, k: int) -> list[str]:
        return [self.names[i] for i in self.owners[self.ends[k] : self.ends[k + 1]]]


class Postings(NamedTuple):
    """A shard's terms (sorted hashes) and the ascending places of each: up to ``ends`` of the term, from that of the one before."""

    terms: np.ndarray
    ends: np.ndarray
    places: np.ndarray

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given terms stand among the shard's, and whether they do."""
        if not len(self.terms):
            return np.zeros(terms.shape, np.int64), np.zeros(terms.shape, bool)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, self.terms[at] == terms

    def of(self, at: int) -> np.ndarray:
        return self.places[self.ends[at - 1] if at else 0 : self.ends[at]]


def distinct_terms(items: DataFrame) -> np.ndarray:
    """The sorted hashes of all words of the items' texts, 8 bytes each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(word_hashes(piece)[0]).view(np.int64))], ["term"])

    return np.sort(items.select("text").mapInArrow(hashed, "term bigint").distinct().toArrow()["term"].to_numpy().view(np.uint64))


def item_passages(items: pa.Table, width: int, terms: np.ndarray, counts: np.ndarray) -> Passages:
    """Every run of ``width`` words of the items' texts; a shorter text is one run.

    ``counts`` says how often each of the sorted ``terms`` occurs in the index; runs with a word that
    never does are left out.
    """
    names = sorted(set(items["item"].to_pylist()))
    number = {name: k for k, name in enumerate(names)}
    item = np.array([number[name] for name in items["item"].to_pylist()], np.int64)
    rows = [np.zeros((0, width + 2), np.uint64)]  # length, hashes, item
    for piece in texts(items["text"]):
        hashes, before = word_hashes(piece)
        for k, (lo, hi) in enumerate(zip(before, before[1:]), piece.first):
            if hi > lo:
                runs = np.lib.stride_tricks.sliding_window_view(hashes[lo:hi], min(width, hi - lo))
                row = np.zeros((len(runs), width + 2), np.uint64)
                row[:, 0], row[:, 1 : 1 + runs.shape[1]], row[:, -1] = runs.shape[1], runs, item[k]
                rows.append(row)
    held = np.unique(np.concatenate(rows), axis=0)  # sorted, so that the items of a run are neighbours
    first = np.ones(len(held), bool)
    first[1:] = (held[1:, :-1] != held[:-1, :-1]).any(axis=1)
    starts = np.flatnonzero(first)
    lengths, words = held[starts, 0].astype(np.int32), held[starts, 1:-1]
    at = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
    frequency = np.where(terms[at] == words, counts[at], 0) if len(terms) else np.zeros(words.shape, np.int64)
    frequency[np.arange(width) >= lengths[:, None]] = np.iinfo(np.int64).max  # padding goes last
    order = np.argsort(frequency, axis=1, kind="stable")
    found = frequency.min(axis=1, initial=np.iinfo(np.int64).max) > 0
    sizes = np.diff(np.append(starts, len(held)))
    return Passages(
        np.take_along_axis(words, order, axis=1)[found], order[found].astype(np.int32), lengths[found],
        np.concatenate([[0], np.cumsum(sizes[found])]), held[np.repeat(found, sizes), -1].astype(np.int32), names,
    )


def build_index(docs: DataFrame, terms: np.ndarray, gap: int, folder: str, id_column: str, shard_words: int = 1 << 22) -> DataFrame:
    """Write the postings of ``terms`` (sorted hashes) in all documents under ``folder`` and return them as a table.

    One row per shard: ``doc_ids``, ``before`` (the place of each document's first
    word, and the end), ``n_words``, ``terms``, ``ends`` (of each term's postings)
    and ``places``. Documents lie ``gap`` places apart, so that no match spans two.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    sent = spark.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, part, number = sent.value, TaskContext.get().partitionId(), 0
        keep = np.zeros(1 << 16, bool)
        keep[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        keys, counts, which, where, size = [], [], [], [], 0

        def shard() -> pa.RecordBatch:
            term, place = np.concatenate(which), np.concatenate(where)
            order = np.argsort(term, kind="stable")
            present, first = np.unique(term[order], return_index=True)
            ends = np.append(first[1:], len(order)).astype(np.int32) if len(present) else np.zeros(0, np.int32)
            n = np.asarray(counts, np.int32)
            row = {
                "shard": [part << 32 | number],
                "doc_ids": [pa.array(keys, key_type)],
                "before": [np.concatenate([[0], np.cumsum(n + gap)])],
                "n_words": [n],
                "terms": [terms[present].view(np.int64)],
                "ends": [ends],
                "places": [place[order].astype(np.int32)],
            }
            return pa.RecordBatch.from_arrays([pa.array(row[f.name], f.type) for f in schema], schema=schema)

        for batch in batches:
            key_type = batch.schema.field("id").type
            kinds = {"doc_ids": pa.list_(key_type), "before": pa.list_(pa.int64()), "terms": pa.list_(pa.int64())}
            schema = pa.schema([("shard", pa.int64())] + [(c, kinds.get(c, pa.list_(pa.int32()))) for c in ("doc_ids", "before", "n_words", "terms", "ends", "places")])
            ids = batch["id"].to_pylist()
            for piece in texts(batch["text"]):
                hashes, before = word_hashes(piece)
                n = np.diff(before)
                place = np.flatnonzero(keep[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
                at = np.minimum(np.searchsorted(terms, hashes[place]), max(0, len(terms) - 1))
                known = terms[at] == hashes[place] if len(terms) else np.zeros(len(place), bool)
                place, at = place[known], at[known]
                doc = np.searchsorted(before, place, side="right") - 1
                which.append(at)
                where.append(place + size + doc * gap)
                keys += ids[piece.first : piece.first + len(n)]
                counts += n.tolist()
                size += int(n.sum()) + gap * len(n)
                if size >= shard_words:
                    yield shard()
                    number += 1
                    keys, counts, which, where, size = [], [], [], [], 0
        if keys:
            yield shard()

    path = new_attempt(folder)
    docs.selectExpr(f"`{id_column}` AS id", "text").mapInArrow(
        index,
        f"shard bigint, doc_ids array<{kind}>, before array<bigint>, n_words array<int>, terms array<bigint>, "
        "ends array<int>, places array<int>",
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _follows(places: np.ndarray, wanted: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted place: whether a posting lies within ``slop`` of it, and whether one lies right there."""
    near = np.searchsorted(places, wanted - slop)
    close = places[np.minimum(near, len(places) - 1)]
    close = (near < len(places)) & (close <= wanted + slop)
    if not slop:
        return close, close
    exact = np.searchsorted(places, wanted)
    return close, (exact < len(places)) & (places[np.minimum(exact, len(places) - 1)] == wanted)


def find_passages(passages: Passages, postings: Postings, slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each passage found, with the places where its words stand within ``slop`` of their order, and which of these are exact."""
    left = np.arange(len(passages.lengths))
    for rank in range(passages.terms.shape[1]):  # only passages whose words all occur in the shard are looked at
        left = left[(rank >= passages.lengths[left]) | postings.find(passages.terms[left, rank])[1]]
    for k in left.tolist():
        at = postings.find(passages.terms[k, : passages.lengths[k]])[0].tolist()
        offsets = passages.offsets[k].tolist()
        start = postings.of(at[0]).astype(np.int64) - offsets[0]
        exact = np.ones(len(start), bool)
        for term, offset in zip(at[1:], offsets[1:]):
            near, same = _follows(postings.of(term), start + offset, slop)
            start, exact = start[near], (exact & same)[near]
            if not len(start):
                break
        if len(start):
            yield k, start, exact


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    slop: int = 2,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    ``n_hit`` counts the words inside exact occurrences of any ``width`` consecutive
    words of a benchmark text (all its words, if it has fewer), ``items`` lists the
    ids of these texts as sorted strings, and ``near_items`` those whose words stand
    within ``slop`` places of their order. Null texts have no words; benchmark rows
    with a null id take no part; repeated rows each get a row. The benchmark is searched
    in blocks of about ``block_bytes``, one after another against the same index, so that
    no process holds more than one block and the hashes of the benchmark's different words.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), "text").filter("item IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = 1 + int(total) // block_bytes
    in_block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    terms = distinct_terms(items)
    index = build_index(docs, terms, width + 2 * slop, work_path(spark, "postings"), id_column)

    ends = F.col("ends")
    sizes = F.transform("terms", lambda t, i: F.struct(t.alias("term"), (ends[i] - F.when(i > 0, ends[F.greatest(i - 1, F.lit(0))]).otherwise(0)).alias("n")))
    totals = index.select(F.explode(sizes).alias("t")).groupBy("t.term").agg(F.sum("t.n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[np.searchsorted(terms, totals["term"].to_numpy().view(np.uint64))] = totals["n"].to_numpy()
    matches = new_attempt(work_path(spark, "passages"))
    for k in range(blocks):
        block = items.filter(in_block == k).toArrow()
        _search(index, item_passages(block, width, terms, counts), slop, matches)
    found = spark.read.schema(MATCHES).parquet(matches)
    merged = found.groupBy("shard", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    rows = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc")).select(
        "shard", "row", F.col("doc.doc_ids").cast(kind).alias(id_column), F.col("doc.n_words").cast("bigint").alias("n_words")
    )
    none = F.array().cast("array<string>")
    return rows.join(merged, ["shard", "row"], "left").select(
        id_column,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def _search(index: DataFrame, passages: Passages, slop: int, folder: str) -> None:
    """Add to ``folder``, per document with a match: its shard and row there, the words hit, and the items found."""
    sent = index.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = sent.value
        for batch in batches:
            for k in range(batch.num_rows):
                terms, ends, places, before = (
                    batch[c][k].values.to_numpy() for c in ("terms", "ends", "places", "before")
                )
                hits, exact_items, near_items = defaultdict(list), defaultdict(set), defaultdict(set)
                for run, start, exact in find_passages(passages, Postings(terms.view(np.uint64), ends, places), slop):
                    items, length = passages.items(run), int(passages.lengths[run])
                    at = start + passages.offsets[run, 0]  # the rarest term's own place lies inside the document
                    for doc, place, same in zip((np.searchsorted(before, at, side="right") - 1).tolist(), start.tolist(), exact.tolist()):
                        near_items[doc].update(items)
                        if same:
                            exact_items[doc].update(items)
                            first = place - int(before[doc])
                            hits[doc].append((first, first + length))
                rows = sorted(near_items)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": batch["shard"].slice(k, 1).to_pylist() * len(rows),
                        "row": rows,
                        "hits": [np.unique(np.concatenate([np.arange(*h) for h in hits[d]])) if hits[d] else [] for d in rows],
                        "items": [sorted(exact_items[d]) for d in rows],
                        "near_items": [sorted(near_items[d]) for d in rows],
                    },
                    pa.schema([("shard", pa.int64()), ("row", pa.int32()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))]),
                )

    index.select("shard", "before", "terms", "ends", "places").mapInArrow(search, MATCHES).write.mode("append").parquet(folder)
    sent.destroy()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark passage, with all their columns.

    Rows with a null id are compared by their text alone: they go if any row with
    a null id and the same text is contaminated.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("text", F.col(id_column)))
    bad = match_benchmark(keyed, benchmark, id_column="__text_key", **options).filter("n_hit > 0").select("__text_key").distinct()
    return keyed.join(bad, "__text_key", "left_anti").select(*docs.columns)
