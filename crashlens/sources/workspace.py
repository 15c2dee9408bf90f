"""Where jobs keep their stages, models and outputs.

Everything a job writes lives under one shared folder that the cluster names
in ``spark.checkpoint.dir``; the same folder serves ``DataFrame.checkpoint``.
Write-once folders are never overwritten: each build writes a new attempt
folder and readers take the newest completed one.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

#: Stages are written once and hold most of what jobs write, so they are packed more tightly than by default.
STAGE_COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder; ``spark.crashlens.namespace`` separates independent workloads."""
    namespace = spark.conf.get("spark.crashlens.namespace", "default")
    return "/".join([shared_root(spark), "crashlens", namespace, *parts])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    p, fs = _hadoop_path(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with ``text`` unless it exists; whether it was created.

    Of several callers at once only one succeeds, on local disks and on HDFS. Object
    stores without an exclusive create need one caller at a time.
    """
    if "://" not in path or path.startswith("file:"):
        local = urlparse(path).path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x") as f:
                f.write(text)
        except FileExistsError:
            return False
        return True
    p, fs = _hadoop_path(spark, path)
    try:
        stream = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest of the files under ``paths``: names, sizes and modification times."""
    h = hashlib.sha1()
    for path in paths:
        listing = (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length", "modificationTime")
            .orderBy("path")
            .collect()
        )
        for r in listing:
            h.update(f"{r['path']}|{r['length']}|{r['modificationTime']}\n".encode())
    return h.hexdigest()[:16]


def new_attempt(base: str) -> str:
    """A fresh, unique folder name under ``base`` that sorts after earlier attempts."""
    return f"{base}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, base: str) -> str | None:
    done = glob_paths(spark, f"{base}/*/_SUCCESS")
    return done[-1].rsplit("/", 1)[0] if done else None


def stage(
    spark: SparkSession,
    name: str,
    key: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read the saved Parquet stage ``name`` for input ``key``, or build and save it.

    The stage is reused until ``refresh`` is requested; a refresh writes a new
    attempt, which later readers prefer.
    """
    base = work_path(spark, "stages", name, key)
    found = None if refresh else latest_complete(spark, base)
    if found is None:
        found = new_attempt(base)
        writer = build().write.mode("errorifexists").option("compression", STAGE_COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(found)
    return spark.read.parquet(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
