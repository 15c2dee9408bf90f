"""Packing documents into training sequences of a fixed width, in their order, with little padding.

The ids of a partition's documents form one stream. Dynamic programming chooses
where to cut it: the cost of a plan is the padding of its sequences plus a penalty
for each cut that is not at the end of a document. With f(j) the least cost up to
the possible cut j, and p its position,

    f(j) = penalty(j) + min over i of f(i) + width - (p(j) - p(i)),   p(j) - p(i) <= width,

in which the part that depends on i is f(i) + p(i). A monotone queue holds its
minimum over the moving window, so every cut is handled in constant time. A
sequence whose length is a power of two needs no padding; that is a further,
constant number of transitions.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crashlens.llm.encoding import TextEncoder, encoder

#: Costs, in padding tokens, of a cut after a sentence, of one inside a sentence, and of a short unpadded sequence.
SENTENCE_CUT, INNER_CUT, SHORT_SEQUENCE = 4, 24, 32


def best_cuts(places: list[int], penalties: list[int], width: int) -> list[int]:
    """The cheapest of the ``places`` to cut at, the first and last included; none may be over ``width`` apart."""
    cost, back = [0] * len(places), [0] * len(places)
    index = {p: i for i, p in enumerate(places)}
    shorter = [1 << k for k in range(width.bit_length()) if 1 << k < width]
    window: deque[tuple[int, int, int]] = deque()  # (f + place, place, index), rising
    for j in range(1, len(places)):
        here, value = places[j], cost[j - 1] + places[j - 1]
        while window and window[-1][0] >= value:
            window.pop()
        window.append((value, places[j - 1], j - 1))
        while here - window[0][1] > width:
            window.popleft()
        value, place, i = window[0]
        least = value + width - here
        if place + width - here > SHORT_SEQUENCE:
            for size in shorter:
                k = index.get(here - size)
                if k is not None and cost[k] + SHORT_SEQUENCE < least:
                    least, i = cost[k] + SHORT_SEQUENCE, k
        cost[j], back[j] = least + penalties[j], i
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = back[j]
        cuts.append(places[j])
    return cuts[::-1]


def sentence_marks(encode: TextEncoder) -> tuple[np.ndarray, np.ndarray]:
    """For each id: whether its text ends a sentence or line, and whether it begins with white space."""
    ends, opens = np.zeros(encode.size, bool), np.zeros(encode.size, bool)
    space, line = encode.letters[32], encode.letters[10]
    for text, k in encode.library.get_vocab(with_added_tokens=False).items():
        ends[k] = text[-1] in ".!?" or line in text
        opens[k] = text[0] in (space, line)
    return ends, opens


class _Stream:
    """The ids that aren't packed yet, with the documents they belong to."""

    def __init__(self, width: int, marks: tuple[np.ndarray, np.ndarray]):
        self.width, (self.ends, self.opens) = width, marks
        self.arrays, self.owners, self.size = [], [], 0  # owners: [id, ids of the document, offset in it, ids here]

    def add(self, key, ids: np.ndarray) -> None:
        self.arrays.append(ids)
        self.owners.append([key, len(ids), 0, len(ids)])
        self.size += len(ids)

    def _places(self, ids: np.ndarray, borders: np.ndarray, last: bool) -> tuple[list[int], list[int]]:
        penalty = np.full(len(ids) + 1, -1)
        step = max(1, self.width // 16)
        after = np.flatnonzero(self.ends[ids[:-1]] & self.opens[ids[1:]]) + 1
        known = np.unique(np.concatenate([after, borders]))
        for k in np.flatnonzero(np.diff(known) > step):  # cuts inside long sentences
            penalty[known[k] : known[k + 1] : step] = INNER_CUT
        if last:  # the end may be cut into powers of two
            penalty[max(0, len(ids) - 2 * self.width) :] = INNER_CUT
        penalty[after] = SENTENCE_CUT
        penalty[borders] = 0
        places = np.flatnonzero(penalty >= 0)
        return places.tolist(), penalty[places].tolist()

    def pack(self, last: bool) -> Iterator[tuple]:
        """Cut what is there; unless ``last``, keep the final sequences to cut them with what follows."""
        ids = np.concatenate(self.arrays)
        borders = np.concatenate([[0], np.cumsum([o[3] for o in self.owners])])
        cuts = best_cuts(*self._places(ids, borders, last), self.width)
        if not last:
            cuts = cuts[:-4]
        done, owner = cuts[-1], 0
        wide = ids.astype("<u4")
        for number, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            at = lo
            while at < hi:
                while borders[owner + 1] <= at:
                    owner += 1
                stop = min(hi, int(borders[owner + 1]))
                key, total, offset, _ = self.owners[owner]
                yield key, offset + at - int(borders[owner]), stop - at, zlib.crc32(wide[at:stop]), total, number, at - lo
                at = stop
        first = int(np.searchsorted(borders, done, side="right")) - 1
        self.owners = self.owners[first:]
        if self.owners:
            skipped = done - int(borders[first])
            self.owners[0][2] += skipped
            self.owners[0][3] -= skipped
        self.arrays, self.size = [ids[done:]], len(ids) - done
        self.made = len(cuts) - 1


_NAMES = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, width: int = 2048, id_column: str = "doc_id", buffer_ids: int = 1 << 20,
    memory: int = 15 << 16,
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``width`` ids; one row per piece of a document.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or empty
    text is packed as its end mark alone; repeated rows and null ids are packed
    each for itself. Every partition is packed where it is read, in its order and
    through a buffer of about ``buffer_ids`` ids, so nothing is shuffled. Each worker
    remembers the ids of about ``memory`` words.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, memory)
        stream, number = _Stream(width, sentence_marks(encode)), TaskContext.get().partitionId() << 40
        end, key_type = np.asarray([end_id], encode.dtype), None

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal number
            columns = [*zip(*stream.pack(last))] or [[]] * len(_NAMES)
            arrays = [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            arrays[5] = pa.array(np.asarray(columns[5], np.int64) + number)
            number += stream.made
            return pa.RecordBatch.from_arrays(arrays, _NAMES)

        for batch in batches:
            key_type = batch.schema.field("id").type
            for key, text in zip(batch["id"], batch["text"]):
                stream.add(key.as_py(), np.concatenate([encode.encode(text.as_py()), end]))
                if stream.size >= buffer_ids:
                    yield rows(last=False)
        if stream.size:
            yield rows(last=True)

    schema = f"id {kind}, " + ", ".join(f"{name} bigint" for name in _NAMES[1:])
    return docs.selectExpr(f"`{id_column}` AS id", "text").mapInArrow(pack, schema).withColumnRenamed("id", id_column)
