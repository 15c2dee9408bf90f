"""How stages are saved."""

import uuid

import pyarrow.parquet as pq

from crashlens.sources.workspace import stage


def test_stages_are_packed_tightly(spark):
    saved = stage(spark, "packed", uuid.uuid4().hex, lambda: spark.range(10))
    assert saved.count() == 10
    path = saved.inputFiles()[0].removeprefix("file://")
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"
