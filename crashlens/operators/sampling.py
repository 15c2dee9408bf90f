"""Exact, repeatable sampling and splitting at any partitioning.

Every row gets a 60-bit hash of a salt and its key. Within a class, rows are
taken in hash order, so the choice depends only on the data, never on how it
is partitioned. Exact class quotas follow the largest-remainder rule. Samples and
splits compare each row with the last one of its class's quota. Where every row
needs its in-class position, it comes from ``index_within_group``, which splits a
large class into many hash buckets instead of ranking it in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.columns import stable_hash
from crashlens.operators.ranking import HASH_BITS, index_within_group

#: Each class's hashes are counted in so many (as a power of two) ranges of equal size.
RANGE_BITS = 12


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (one row per class reaches the driver)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def largest_remainder_quotas(counts: dict, total: int) -> dict:
    """Split ``total`` over classes in proportion to ``counts``: floors, then +1 for the largest
    remainders, ties to the smaller class value."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total * c) // n for k, c in counts.items()}
    rem = {k: total * c - base[k] * n for k, c in counts.items()}
    left = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def select_by_quota(df: DataFrame, label: str, key: str, quotas: dict, salt: str, flag: str = "_selected") -> DataFrame:
    """Flag the first ``quotas[class]`` rows of each class in hash order (all rows of a smaller class).

    The last row of each quota is found first: rows are counted by range of hashes, and
    only the range in which a quota ends is ranked. All other rows are just compared with that
    row, so the table itself is neither sorted nor shuffled.
    """
    hashed = df.withColumn("_h", stable_hash(salt, key))
    narrow = hashed.select(F.col(label).alias("_class"), "_h", F.col(key).alias("_key"), F.shiftright("_h", HASH_BITS - RANGE_BITS).alias("_range"))
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col("_class") == F.lit(k), F.lit(q)).otherwise(quota)
    upto = Window.partitionBy("_class").orderBy("_range")
    counts = narrow.groupBy("_class", "_range").agg(F.count("*").alias("_n")).withColumn("_before", F.sum("_n").over(upto) - F.col("_n"))
    ends = counts.where((F.col("_before") < quota) & (quota <= F.col("_before") + F.col("_n"))).collect()
    last: dict = {}
    if ends:
        own = F.lit(False)
        for r in ends:
            own = own | ((F.col("_class") == F.lit(r["_class"])) & (F.col("_range") == r["_range"]))
        place = F.row_number().over(Window.partitionBy("_class").orderBy("_h", "_key"))
        rest = {r["_class"]: quotas[r["_class"]] - r["_before"] for r in ends}
        wanted = F.lit(0)
        for k, n in rest.items():
            wanted = F.when(F.col("_class") == F.lit(k), F.lit(n)).otherwise(wanted)
        last = {r["_class"]: r for r in narrow.where(own).withColumn("_place", place).where(F.col("_place") == wanted).collect()}
    chosen = F.lit(False)
    for k, q in quotas.items():
        if k in last:
            h, name = F.lit(last[k]["_h"]), F.lit(last[k]["_key"])
            within = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(key) <= name))
        else:
            within = F.lit(q > 0)
        chosen = F.when(F.col(label) == F.lit(k), within).otherwise(chosen)
    return hashed.withColumn(flag, chosen).drop("_h")


def stratified_sample(df: DataFrame, label: str, key: str, n: int, salt: str = "sample") -> DataFrame:
    """Exactly ``n`` rows (all rows if fewer) with class shares as in ``df``."""
    counts = class_counts(df, label)
    total = sum(counts.values())
    if n >= total:
        return df
    quotas = largest_remainder_quotas(counts, n)
    return select_by_quota(df, label, key, quotas, salt).where("_selected").select(*df.columns)


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, salt: str = "split",
                     counts: dict | None = None) -> DataFrame:
    """Every row with ``split`` 'train' or 'test'; the test total is ceil(test_share * N)."""
    counts = counts or class_counts(df, label)
    total = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(test_share * total - 1e-9))
    flagged = select_by_quota(df, label, key, quotas, salt, "_test")
    return flagged.select(*df.columns, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def fold_column(df: DataFrame, label: str, key: str, folds: int, salt: str = "fold") -> DataFrame:
    """Stratified fold number 0..folds-1: the in-class hash position modulo ``folds``."""
    hashed = df.withColumn("_h", stable_hash(salt, key))
    indexed = index_within_group(hashed, [label], "_h", key)
    return indexed.withColumn("fold", (F.col("_idx") % folds).cast("int")).drop("_h", "_idx")


def upsample(df: DataFrame, label: str, key: str, salt: str = "upsample") -> DataFrame:
    """Draw every class with replacement up to the largest class size.

    Output: ``label, draw (1..m), key``. Draw ``d`` of class ``c`` picks the
    row at in-class position ``hash(c, d) mod n_c``; draws and rows meet in an
    equi-join on (class, position), so no class is gathered into one task.
    """
    counts = class_counts(df, label)
    if not counts:
        return df.select(label, F.lit(0).alias("draw"), key).limit(0)
    m = max(counts.values())
    spark = df.sparkSession
    indexed = index_within_group(df.select(label, key).withColumn("_h", stable_hash(salt, key)), [label], "_h", key)
    sizes = F.lit(0)
    for k, c in counts.items():
        sizes = F.when(F.col(label) == F.lit(k), F.lit(c)).otherwise(sizes)
    classes = F.array(*[F.lit(k) for k in sorted(counts)])
    draws = spark.range(1, m + 1).select(F.col("id").cast("int").alias("draw"), F.explode(classes).alias(label))
    draws = draws.withColumn(
        "_idx", F.pmod(stable_hash(f"{salt}-draw", F.concat_ws(":", F.col(label).cast("string"),
                                                                  F.col("draw").cast("string"))), sizes)
    )
    return draws.join(indexed.select(label, "_idx", key), [label, "_idx"]).select(label, "draw", key)
