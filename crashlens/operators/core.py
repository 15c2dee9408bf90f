"""Generic DataFrame operators used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_per_key(df: DataFrame, key: str = "ID") -> DataFrame:
    """Keep one row per key. Rows sharing a key are copies, so which one is kept does not matter.

    Project before calling: the shuffle then carries only the needed columns.
    """
    return df.dropDuplicates([key])


def one_per_seldom_repeated_key(df: DataFrame, key: str = "ID", most: int = 5_000_000) -> DataFrame:
    """``one_per_key`` for wide rows, few of which are copies: only rows that may have copies are exchanged.

    A first pass over the keys alone finds the hashes that occur more than once. Keys that
    share a hash by chance are still told apart. With over ``most`` such hashes, too many for
    every executor to hold, all rows are exchanged.
    """
    key_hash = F.xxhash64(key)
    repeated = df.groupBy(key_hash.alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash").checkpoint()
    if repeated.count() > most:
        return one_per_key(df, key)
    match = key_hash == F.col("_hash")
    alone, copies = (df.join(F.broadcast(repeated), match, how) for how in ("left_anti", "left_semi"))
    return alone.unionByName(one_per_key(copies, key))


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns; booleans are not numbers here."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType))
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def boolean_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]


def nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating columns (all of them by default)."""
    cols = floating_columns(df) if columns is None else columns
    if not cols:
        return df
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})


def melt(df: DataFrame, ids: list[str], columns: list[str], value_type: str, name: str = "column",
         value: str = "value") -> DataFrame:
    """Long form: one row per (id columns, column name, value); values cast to ``value_type``."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast(value_type).alias(value)) for c in columns]
    return df.select(*ids, F.explode(F.array(*pairs)).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")


def share(counts: DataFrame, count_col: str, total: Column | None = None) -> Column:
    """count / total as a fraction; ``total`` defaults to the sum over all rows of ``counts``."""
    from pyspark.sql import Window

    denom = total if total is not None else F.sum(count_col).over(Window.partitionBy())
    return F.try_divide(F.col(count_col).cast("double"), denom)
