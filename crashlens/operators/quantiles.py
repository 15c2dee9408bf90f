"""Exact and approximate quantiles of many columns in one pass.

Exact quantiles use linear interpolation between order statistics (the
``pandas``/``numpy`` default): for ``n`` values and probability ``q`` the
position is ``h = (n - 1) q`` and the result ``v[floor h] + (h - floor h)
(v[ceil h] - v[floor h])``.

The exact method selects by value range, so no task orders a whole column. A first pass
finds, by approximate percentiles, a narrow range of values that is sure to hold each
wanted rank. A second pass counts the rows below the range and, value by value, those
within it, and only the latter are put in order: about one row in 5,000, or up to
``FEW`` rows of a short column. Both passes aggregate within each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.core import melt
from crashlens.operators.encoding import maybe_broadcast

#: The approximate percentiles are off by at most ``1 / ACCURACY`` of the rows, well within ``MARGIN`` on either side of a
#: wanted rank, even by a few rows more if there are over ``FEW``.
ACCURACY, MARGIN, FEW = 50_000, 1e-4, 100_000


def exact_quantiles_long(long_df: DataFrame, key: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``key``; null values are ignored.

    Returns ``key, q, count, value`` with one row per key and probability; a
    key whose values are all null is absent.
    """
    present = long_df.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("_v"))
    ends = [min(1.0, max(0.0, p + side)) for p in probs for side in (-MARGIN, MARGIN)]
    sizes = present.groupBy(key).agg(F.count("*").alias("count"), F.percentile_approx("_v", ends, ACCURACY).alias("_ends"))

    def end(i: int, open_end: bool, infinity: float):
        return F.when(F.lit(open_end) | (F.col("count") <= FEW), F.lit(infinity)).otherwise(F.col("_ends")[i])

    ranges = F.array(*[F.struct(
        F.lit(float(p)).alias("q"), end(2 * i, p <= MARGIN, float("-inf")).alias("lo"), end(2 * i + 1, p >= 1 - MARGIN, float("inf")).alias("hi"),
    ) for i, p in enumerate(probs)])
    wanted = sizes.select(F.col(key).alias("_key"), "count", ranges.alias("_ranges")).checkpoint()
    rows = present.join(maybe_broadcast(wanted), F.col(key) == F.col("_key")).select(key, "count", "_v", F.explode("_ranges").alias("_r"))
    # All rows below a range are counted as one value, which comes first. NaN is above all numbers.
    place = F.when(F.col("_v") >= F.col("_r.lo"), F.col("_v"))
    counts = rows.where((F.col("_v") <= F.col("_r.hi")) | (F.col("_r.hi") == float("inf"))).groupBy(
        key, F.col("_r.q").alias("q"), "count", place.alias("_v")).agg(F.count("*").alias("_c"))
    running = Window.partitionBy(key, "q").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_end", F.sum("_c").over(running)).withColumn("_start", F.col("_end") - F.col("_c"))
    h = (F.col("count") - 1) * F.col("q")

    def at(rank):
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("_v")))

    picked = ranked.groupBy(key, "q", "count").agg(at(F.floor(h)).alias("_lo"), at(F.ceil(h)).alias("_hi"))
    return picked.select(key, "q", F.col("count").cast("bigint").alias("count"), (F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))).alias("value"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles of several numeric columns: ``column, q, count, value``."""
    long_df = melt(df, [], columns, "double")
    return exact_quantiles_long(long_df, "column", "value", probs)


def exact_quantile_values(df: DataFrame, columns: list[str], q: float) -> dict[str, float | None]:
    """One exact quantile per column, returned to the caller as plain numbers (one per column)."""
    rows = exact_quantiles(df, columns, [q]).collect()
    found = {r["column"]: r["value"] for r in rows}
    return {c: found.get(c) for c in columns}


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of several columns in a single scan: ``column, q, count, value``.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``1 / accuracy`` of the count.
    """
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        aggs.append(F.count(x).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(x, [float(p) for p in probs], accuracy).alias(f"p_{c}"))
    wide = df.agg(*aggs)
    parts = []
    for c in columns:
        for i, p in enumerate(probs):
            parts.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(float(p)).alias("q"),
                    F.col(f"n_{c}").cast("bigint").alias("count"),
                    F.when(F.col(f"n_{c}") > 0, F.col(f"p_{c}")[i]).alias("value"),
                )
            )
    return wide.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
