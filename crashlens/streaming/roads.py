"""Keep the road-risk table current as incident records arrive.

Incidents are read as a file stream in arrival order. Repeated ids are
dropped with streaming de-duplication (the seen ids live in the checkpointed
state store, so a copy arriving in a later batch, or after a restart, is not
counted again). Per-road running sums are kept as streaming aggregation
state; after each micro-batch the whole road table is recomputed from those
sums and written as a new table version. Nothing is dropped for lateness:
there is no watermark. At scale, the id state should live in the RocksDB
state store provider.

Every micro-batch commits all state and writes the whole road table, however few
incidents it brings. So files that wait together are read together, up to a size.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import severe_flag, strip_edges
from crashlens.plans.roads import ROAD_COLUMNS
from crashlens.schema import RAW_SCHEMA
from crashlens.sources.tables import read_table_stream, table_path
from crashlens.sources.workspace import glob_paths, input_fingerprint, latest_complete, work_path


def road_sums(incidents: DataFrame) -> DataFrame:
    rows = incidents.select("ID", "Street", "State", "Start_Lat", "Start_Lng", "Severity").where(
        F.col("Street").isNotNull() & F.col("State").isNotNull() & F.col("Severity").isNotNull()
        & F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()
        & ~F.isnan("Start_Lat") & ~F.isnan("Start_Lng")
    )
    rows = rows.withColumns({"Street": strip_edges("Street"), "State": strip_edges("State")})
    rows = rows.where((F.col("Street") != "") & (F.col("State") != "")).dropDuplicates(["ID"])
    return rows.groupBy("Street", "State").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Start_Lat").alias("lat"), F.sum("Start_Lng").alias("lng"),
        F.sum(severe_flag("Severity")).alias("severe"), F.sum("Severity").alias("sev"),
    )


def finish(sums: DataFrame) -> DataFrame:
    n = F.col("n").cast("double")
    rate = F.col("severe") / n
    return sums.select(
        F.concat(F.col("Street"), F.lit(", "), F.col("State")).alias("Road_Label"), "Street", "State",
        F.col("n").cast("bigint").alias("Accident_Count"), (F.col("lat") / n).alias("Start_Lat"),
        (F.col("lng") / n).alias("Start_Lng"), rate.alias("Severe_Rate"), (F.col("sev") / n).alias("Avg_Severity"),
        (rate * F.log1p(n)).alias("Weighted_Danger"),
    ).select(*ROAD_COLUMNS)


def start_road_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the road-risk query over the incident files of ``data_dir``.

    A micro-batch takes about a gigabyte of waiting files, or ``max_files_per_trigger`` files.
    """
    stream = read_table_stream(spark, data_dir, "accidents", RAW_SCHEMA, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes another complete copy of the same table; readers take the newest.
        if glob_paths(spark, f"{out}/{batch_id:012d}-*/_SUCCESS"):
            return
        finish(batch).write.mode("errorifexists").parquet(f"{out}/{batch_id:012d}-{time.time_ns()}")

    writer = road_sums(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_roads(spark: SparkSession, out: str) -> DataFrame:
    """The newest published road table."""
    found = latest_complete(spark, out)
    if found is None:
        return spark.createDataFrame([], "Road_Label string, Street string, State string, Accident_Count bigint, "
                                         "Start_Lat double, Start_Lng double, Severe_Rate double, "
                                         "Avg_Severity double, Weighted_Danger double")
    return spark.read.parquet(found)


def run_road_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "accidents")
    key = input_fingerprint(spark, source)
    out = work_path(spark, "streams", "roads", key, "tables")
    ckpt = work_path(spark, "streams", "roads", key, "checkpoint")
    start_road_stream(spark, data_dir, out, ckpt).awaitTermination()
    return current_roads(spark, out)
