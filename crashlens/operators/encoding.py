"""Label codes, their lookup tables and standardisation statistics.

Codes follow the sorted order of the distinct values (by code point, case and
spaces kept), so a code table learnt once can be saved beside a model and
joined to new rows later. Joins to a lookup broadcast it only after its size
is checked, and fall back to a shuffled join above the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.core import melt

BROADCAST_ROW_LIMIT = 1_000_000


def label_lookup(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, label, code``: code = 0-based position of the label among the column's sorted distinct values."""
    distinct = melt(df, [], columns, "string", value="label").where(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("label")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def encode_columns(df: DataFrame, lookup: DataFrame, columns: list[str], suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) each column's code; unknown labels get null."""
    out = df
    for c in columns:
        lk = lookup.where(F.col("column") == c).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
        lk = maybe_broadcast(lk)
        out = out.join(lk, out[c] == lk["_label"], "left").drop("_label")
        out = out.withColumn(c + suffix, F.col("_code")).drop("_code") if suffix else out.drop(c).withColumnRenamed(
            "_code", c
        )
    return out


def scaler_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """``feature, mean, std`` with the population standard deviation, in one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"m_{i}"), F.stddev_pop(x).alias(f"s_{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{i}").alias("mean"), F.col(f"s_{i}").alias("std"))
               for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
