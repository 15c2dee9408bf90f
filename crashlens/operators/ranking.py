"""Ranks and positions without funnelling a table through one task.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into a single
partition. These operators keep the work spread out:

* ``global_rank`` sorts with a range-partitioned sort, materialises the
  sorted rows once, counts rows per sorted partition (a table with one row per
  partition) and adds each partition's running offset to the row's position
  inside its partition.
* ``index_within_group`` gives every row of a group a dense 0-based index in
  the order of a uniform 60-bit hash. Rows are spread over ``2**bits`` hash
  buckets per group; bucket counts give each bucket's offset, and only the
  rows of one bucket are ranked together. A group holding most of the table
  is thus split into many small, evenly sized tasks.
* ``top_n`` is an ordered limit: each task keeps its own best ``n`` rows
  before the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank (``order`` must be a total order)."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order`` (``order`` must be a total order).

    The sorted rows are checkpointed to the shared checkpoint folder so that
    the partition counts and the positions come from the same materialised
    sort, and a lost executor recomputes nothing inconsistent.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    per_part = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per sorted partition: bounded by the partition count, never by the data.
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_part", "_pos", "_first", "_offset")


def index_within_group(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    tiebreak: str,
    index_col: str = "_idx",
    bits: int = 20,
) -> DataFrame:
    """Add a dense 0-based index per group, in (``hash_col``, ``tiebreak``) order.

    ``hash_col`` must be a uniform non-negative 60-bit integer so buckets are
    evenly filled.
    """
    shift = HASH_BITS - bits
    rows = df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift))
    keys = [*group_cols, "_bucket"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_boff"))
    in_bucket = Window.partitionBy(*keys).orderBy(hash_col, tiebreak)
    ranked = rows.withColumn("_brank", F.row_number().over(in_bucket))
    joined = ranked.join(offsets, keys)
    return joined.withColumn(index_col, (F.col("_boff") + F.col("_brank") - 1).cast("bigint")).drop(
        "_bucket", "_boff", "_brank"
    )
