"""The road-risk stream equals the batch road table, also across a restart with late copies."""

import os
import tempfile

from pyspark.sql import functions as F

from crashlens.plans.roads import aggregate_roads, road_incidents
from crashlens.schema import RAW_SCHEMA
from crashlens.streaming.roads import current_roads, start_road_stream


def _rows(df):
    return sorted((r["Street"], r["State"], r["Accident_Count"], round(r["Weighted_Danger"], 9))
                  for r in df.collect())


def test_road_stream_restart_equals_batch(spark, data_root):
    src = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(data_root, "odd", "accidents.parquet"))
    parts = src.withColumn("_p", F.abs(F.hash("ID")) % 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data_dir = os.path.join(work, "in")
    table = os.path.join(data_dir, "accidents.parquet")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # First arrivals: two files; the stream runs and stops.
    for p in (0, 1):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(table, f"part{p}"))
    for p in (0, 1):
        for f in os.listdir(os.path.join(table, f"part{p}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(table, f"part{p}", f), os.path.join(table, f"a{p}-{f}"))
    start_road_stream(spark, data_dir, out, ckpt).awaitTermination()
    # Later arrivals, including copies of ids already counted; the job restarts from its checkpoint.
    late = parts.where(F.col("_p") == 2).unionByName(parts.where(F.col("_p") == 0).limit(50)).drop("_p")
    late.coalesce(1).write.parquet(os.path.join(table, "part2"))
    for f in os.listdir(os.path.join(table, "part2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(table, "part2", f), os.path.join(table, f"b2-{f}"))
    start_road_stream(spark, data_dir, out, ckpt).awaitTermination()
    batch = aggregate_roads(road_incidents(src))
    assert _rows(current_roads(spark, out)) == _rows(batch)


def test_waiting_files_are_read_together(spark, tmp_path):
    known = {"ID": F.concat(F.lit("A-"), F.col("id") % 35), "Street": F.concat(F.lit("Road "), F.col("id") % 5), "State": F.lit("CA"),
             "Severity": F.col("id") % 5 % 4 + 1, "Start_Lat": F.lit(40.5), "Start_Lng": F.lit(-100.5)}
    src = spark.range(40).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    src.repartition(4).write.parquet(str(tmp_path / "in" / "accidents.parquet"))
    out = tmp_path / "out"
    start_road_stream(spark, str(tmp_path / "in"), str(out), str(tmp_path / "ckpt")).awaitTermination()
    assert len(os.listdir(out)) == 1
    assert _rows(current_roads(spark, str(out))) == _rows(aggregate_roads(road_incidents(src)))
