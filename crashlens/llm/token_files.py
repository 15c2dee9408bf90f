"""Token ids in seekable Zstandard files, of which a reader decompresses only the documents it asks for.

A file is a sequence of independent Zstandard frames, one for each document
(several for one of over 2**28 tokens), then a frame with the directory, then the
seek table of the public seekable format: the compressed size, the size and a
checksum of every frame. Ids are little-endian, two or four bytes each.
Any Zstandard tool can decompress the file as a whole.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.encoding import encoder

SKIPPABLE_MAGIC, SEEK_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_FRAME_IDS = 1 << 28


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


class TokenFileWriter:
    """Appends documents to a file; ``close`` adds the directory and the seek table."""

    def __init__(self, out, dtype: np.dtype, level: int = 3):
        self.out, self.dtype = out, np.dtype(dtype)
        self.packer = zstandard.ZstdCompressor(level=level)
        self.table: list[tuple[int, int, int]] = []
        self.keys, self.counts, self.frames = [], [], []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, key, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.counts.append(len(ids))
        self.frames.append(len(self.table))
        for k in range(0, max(1, len(ids)), _FRAME_IDS):
            self._frame(ids[k : k + _FRAME_IDS].astype(self.dtype, copy=False).tobytes())

    def close(self, key_type: pa.DataType) -> None:
        directory = pa.table(
            {"key": pa.array(self.keys, key_type), "n": pa.array(self.counts, pa.int64()), "frame": pa.array(self.frames, pa.int64())}
        ).replace_schema_metadata({"width": str(self.dtype.itemsize)})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, directory.schema) as stream:
            stream.write_table(directory)
        self._frame(sink.getvalue())
        body = b"".join(_ENTRY.pack(*row) for row in self.table) + _FOOTER.pack(len(self.table), HAS_CHECKSUMS, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)


class TokenFile:
    """Reads a file's directory; ``ids(k)`` then reads, checks and decompresses only the k-th document."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        frames, _, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{path} has no seek table")
        length = frames * _ENTRY.size
        table = np.frombuffer(self.file.read_at(length, size - _FOOTER.size - length), dtype="<u4").reshape(-1, 3)
        self.table = table.astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.unpacker = zstandard.ZstdDecompressor()
        directory = pa.ipc.open_stream(self._frame(frames - 1)).read_all()
        self.dtype = np.dtype("<u" + directory.schema.metadata[b"width"].decode())
        self.keys, self.counts = directory["key"].combine_chunks(), directory["n"].to_numpy()
        self.frames = np.append(directory["frame"].to_numpy(), frames - 1)

    def _frame(self, k: int) -> bytes:
        packed, size, check = self.table[k].tolist()
        data = self.unpacker.decompress(self.file.read_at(packed, int(self.at[k])), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, k: int) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._frame, range(self.frames[k], self.frames[k + 1]))), dtype=self.dtype)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Encode every text and write the ids, ``end_id`` last, to files under ``folder`` in ascending order of ids.

    ``folder`` must be shared by all executors. Returns one row per file in order:
    ``path``, ``n_docs``, ``n_tokens`` and ``start``, the ids in the files before.
    A null text counts as empty and null ids come first; rows that share an id are
    ordered by their text's hash. Each attempt of a task writes a file of its own
    name, and only those of the attempts that succeeded are listed.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(vocabulary), None
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/ids-{part:06d}-{uuid.uuid4().hex}.zst"
        store, inner = _store(path)
        for batch in batches:
            if batch.num_rows and writer is None:
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(inner, compression=None)
                writer, key_type = TokenFileWriter(out, encode.dtype), batch.schema.field("id").type
            for key, text in zip(batch["id"], batch["text"]):
                writer.add(key.as_py(), np.append(encode.encode(text.as_py()), np.asarray(end_id, encode.dtype)))
        if writer is not None:
            writer.close(key_type)
            out.close()
            row = {"part": [part], "path": [path], "n_docs": [len(writer.keys)], "n_tokens": [sum(writer.counts)]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(parts, "id", "tie")
        .sortWithinPartitions("id", "tie", "text")
        .select("id", "text")
    )
    files = ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint").collect()
    rows, start = [], 0
    for _, path, n_docs, n_tokens in sorted(files):
        rows.append((path, n_docs, n_tokens, start))
        start += n_tokens
    manifest = spark.createDataFrame(rows, "path string, n_docs bigint, n_tokens bigint, start bigint")
    return manifest.withColumn("key_type", F.lit(kind))


def read_token_files(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of the files that ``write_token_files`` lists: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    spark: SparkSession = manifest.sparkSession
    first = manifest.head()
    kind = first["key_type"] if first else "bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                sums = [zlib.crc32(file.ids(k).astype("<u4")) for k in range(len(file.keys))]
                starts = start + np.concatenate([[0], np.cumsum(file.counts)[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [file.keys, pa.array(starts), pa.array(file.counts), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        manifest.repartition(parts, "path")
        .mapInArrow(read, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
        .withColumnRenamed("id", id_column)
    )
