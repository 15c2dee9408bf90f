"""Preparation stages of the incident table: raw -> cleaned -> features.

* **raw**: the feed under its declared schema, one row per incident id, start
  and end times parsed strictly, NaN as null.
* **cleaned**: unused columns dropped, impossible weather values nulled,
  precipitation filled with 0, every other number with its exact median (taken
  after the nulling and before rows are dropped), text with ``Unknown``,
  flags as 0/1 tinyint; rows without a valid start or end time dropped.
* **features**: 17 calendar, rush-hour, duration and cyclical features; rows
  with a negative duration or one above the exact 99th percentile dropped.
* **features_full**: six more (quarter, ISO week, part of day, night,
  business hours, season) over the same rows.

Each stage is written once as Parquet under the shared work folder, keyed by
a fingerprint of the input files, and reused by every job that needs it;
``refresh=True`` rebuilds. Statistics learnt on the way (fill values, the
duration cutoff) are saved beside the stages.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.calendar import cyclical, flag, part_of_day, season, weekday_index
from crashlens.functions.columns import minutes_between, parse_time
from crashlens.operators.core import (
    boolean_columns,
    floating_columns,
    numeric_columns,
    one_per_key,
    one_per_seldom_repeated_key,
    string_columns,
)
from crashlens.operators.quantiles import exact_quantile_values
from crashlens.schema import CLEAN_DROP_COLUMNS, OUT_OF_RANGE_BOUNDS, RAW_COLUMNS, TIME_COLUMNS
from crashlens.sources.tables import read_accidents, read_accidents_csv, table_path
from crashlens.sources.workspace import input_fingerprint, shared_root, stage

log = logging.getLogger("crashlens.prepare")

BASE_FEATURES = [
    "start_year", "start_month", "start_day", "start_hour", "start_minute", "start_dayofweek",
    "is_weekend", "is_morning_rush", "is_evening_rush", "is_rush_hour", "duration_min",
    "hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos", "month_sin", "month_cos",
]
FULL_EXTRA_FEATURES = ["start_quarter", "start_weekofyear", "part_of_day", "is_night", "is_business_hours", "season"]


def typed_incidents(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the two event times and turn NaN into null, keeping every other value as stored."""
    floating = set(floating_columns(raw))
    cols = []
    for c in raw.columns:
        if c in TIME_COLUMNS:
            cols.append(parse_time(c, strict).alias(c))
        elif c in floating:
            cols.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def ingest(raw: DataFrame, strict: bool = True, distinct: Callable[[DataFrame], DataFrame] = one_per_key) -> DataFrame:
    """Typed raw stage: one row per incident id, as ``distinct`` finds them."""
    return distinct(typed_incidents(raw.select(*RAW_COLUMNS), strict))


def ingest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed raw stage from the feed's CSV files under ``path``; saved as Parquet, once for the same files."""
    return stage(spark, "raw_csv", input_fingerprint(spark, path), lambda: ingest(read_accidents_csv(spark, path)))


def null_out_of_range(df: DataFrame, bounds=OUT_OF_RANGE_BOUNDS) -> DataFrame:
    """Set values outside ``[lo, hi]`` to null (bounds inclusive; ``None`` means unbounded). Rows stay."""
    updates = {}
    for c, lo, hi in bounds:
        x = F.col(c)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (x >= lo)
        if hi is not None:
            ok = ok & (x <= hi)
        updates[c] = F.when(ok, x)
    return df.withColumns(updates)


def pre_fill(raw: DataFrame) -> DataFrame:
    """Cleaning up to the point where fill values are learnt."""
    df = raw.drop(*CLEAN_DROP_COLUMNS)
    df = null_out_of_range(df)
    return df.fillna({"Precipitation_in": 0.0})


def learn_fill_values(df: DataFrame) -> DataFrame:
    """Exact median of every numeric column of ``df`` as a small table ``column, value``."""
    cols = numeric_columns(df)
    medians = exact_quantile_values(df, cols, 0.5)
    rows = [(c, medians[c]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, value double")


def apply_fill(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Fill missing values, then drop rows without a valid start or end time."""
    return fill_missing(df, fill_values).dropna(subset=TIME_COLUMNS)


def fill_missing(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Fill numbers with the learnt values (integers rounded down) and text with ``Unknown``; flags become 0/1 tinyint."""
    int_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))}
    numeric = {}
    for c, v in fill_values.items():
        if v is None or c not in df.columns:
            continue
        numeric[c] = int(math.floor(v)) if c in int_cols else float(v)
    out = df.fillna(numeric)
    out = out.fillna("Unknown", subset=string_columns(out))
    return out.withColumns({c: F.coalesce(F.col(c).cast("tinyint"), F.lit(0).cast("tinyint")) for c in boolean_columns(out)})


def time_features(df: DataFrame) -> DataFrame:
    """Add the 17 base features from ``Start_Time`` and ``End_Time``."""
    ts = F.col("Start_Time")
    df = df.withColumns(
        {
            "start_year": F.year(ts),
            "start_month": F.month(ts),
            "start_day": F.dayofmonth(ts),
            "start_hour": F.hour(ts),
            "start_minute": F.minute(ts),
            "start_dayofweek": weekday_index(ts),
        }
    )
    hour, dow, month = F.col("start_hour"), F.col("start_dayofweek"), F.col("start_month")
    df = df.withColumns(
        {
            "is_weekend": flag(dow.isin(5, 6)),
            "is_morning_rush": flag(hour.between(7, 9)),
            "is_evening_rush": flag(hour.between(16, 18)),
        }
    )
    hs, hc = cyclical(hour, 24)
    ds, dc = cyclical(dow, 7)
    ms, mc = cyclical(month, 12)
    return df.withColumns(
        {
            "is_rush_hour": flag((F.col("is_morning_rush") == 1) | (F.col("is_evening_rush") == 1)),
            "duration_min": minutes_between("Start_Time", "End_Time"),
            "hour_sin": hs,
            "hour_cos": hc,
            "dayofweek_sin": ds,
            "dayofweek_cos": dc,
            "month_sin": ms,
            "month_cos": mc,
        }
    )


def full_features(features: DataFrame) -> DataFrame:
    """Add quarter, ISO week, part of day (night 21-4), night flag (20-5), business hours (9-17) and season."""
    ts, hour = F.col("Start_Time"), F.col("start_hour")
    return features.withColumns(
        {
            "start_quarter": F.quarter(ts),
            "start_weekofyear": F.weekofyear(ts),
            "part_of_day": part_of_day(hour),
            "is_night": flag(hour.between(20, 23) | hour.between(0, 5)),
            "is_business_hours": flag(hour.between(9, 17)),
            "season": season(F.col("start_month")),
        }
    )


def missing_cells(df: DataFrame) -> Column:
    """How many of a row's values are null, or NaN in floating columns."""
    floating = set(floating_columns(df))
    missing = [(F.col(f"`{c}`").isNull() | F.isnan(F.col(f"`{c}`")) if c in floating else F.col(f"`{c}`").isNull()).cast("int") for c in df.columns]
    return sum(missing[1:], missing[0])


def _no_report() -> DataFrame:
    raise RuntimeError("the stage was written without its report; rebuild it with refresh=True")


def stage_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: stage, rows, columns, missing_cells (null, or NaN in floating columns)."""
    floating = set(floating_columns(df))
    missing = [
        F.count_if(F.col(f"`{c}`").isNull() | F.isnan(F.col(f"`{c}`")) if c in floating else F.col(f"`{c}`").isNull())
        for c in df.columns
    ]
    total = missing[0]
    for m in missing[1:]:
        total = total + m
    return df.agg(F.count(F.lit(1)).alias("rows"), total.alias("missing_cells")).select(
        F.lit(name).alias("stage"),
        "rows",
        F.lit(len(df.columns)).alias("columns"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
    )


class Preparation:
    """The preparation stages of one accidents table, built on first use and then reused."""

    def __init__(self, spark: SparkSession, data_dir: str, refresh: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.refresh = refresh
        self.key = input_fingerprint(spark, table_path(data_dir, "accidents"))

    def _stage(self, name, build, partition_by=None):
        return stage(self.spark, name, self.key, build, refresh=self.refresh, partition_by=partition_by)

    def _reported_stage(self, name: str, build: Callable[[Observation], DataFrame]) -> DataFrame:
        """A stage whose builder counts rows in passing; the counts are saved beside it."""
        seen = Observation()
        built = []

        def make() -> DataFrame:
            built.append(name)
            return build(seen)

        df = self._stage(name, make)
        if built:
            counts = [(name, k, float(v)) for k, v in seen.get.items() if v is not None]
            self._stage(f"{name}_report", lambda: self.spark.createDataFrame(counts, "stage string, measure string, value double").coalesce(1))
        return df

    def report(self) -> DataFrame:
        """What the stages counted when they were written: ``stage, measure, value``."""
        self.features()
        reports = [self._stage(f"{name}_report", _no_report) for name in ("raw", "cleaned", "features")]
        return reports[0].unionByName(reports[1]).unionByName(reports[2])

    def raw(self) -> DataFrame:
        def build(seen: Observation) -> DataFrame:
            unreadable = F.count_if(F.col("Start_Time").isNull() | F.col("End_Time").isNull())
            shared_root(self.spark)
            rows = ingest(read_accidents(self.spark, self.data_dir), distinct=one_per_seldom_repeated_key)
            return rows.observe(seen, F.count("*").alias("rows"), unreadable.alias("unreadable_times"))

        return self._reported_stage("raw", build)

    def fill_values(self) -> dict[str, float | None]:
        table = self._stage("fill_values", lambda: learn_fill_values(pre_fill(self.raw())))
        return {r["column"]: r["value"] for r in table.collect()}

    def cleaned(self) -> DataFrame:
        def build(seen: Observation) -> DataFrame:
            fills = self.fill_values()
            log.info("cleaning fill values: %s", fills)
            raw = self.raw()
            # What will be dropped is counted before it goes, so that one observation serves both sides.
            timed = F.col("Start_Time").isNotNull() & F.col("End_Time").isNotNull()
            before = raw.observe(seen, F.count("*").alias("rows_before"), F.sum(missing_cells(raw)).alias("missing_cells_before"),
                                 F.count_if(timed).alias("rows_after"))
            return apply_fill(pre_fill(before), fills)

        return self._reported_stage("cleaned", build)

    def duration_cutoff(self) -> float | None:
        def build():
            timed = time_features(self.cleaned()).where(F.col("duration_min") >= 0)
            p99 = exact_quantile_values(timed, ["duration_min"], 0.99)["duration_min"]
            return self.spark.createDataFrame([(p99,)], "cutoff double")

        return self._stage("duration_cutoff", build).first()["cutoff"]

    def features(self) -> DataFrame:
        def build(seen: Observation) -> DataFrame:
            cutoff = self.duration_cutoff()
            kept = (F.col("duration_min") >= 0) & (F.col("duration_min") <= F.lit(cutoff))
            dropped = F.count("*") - F.count_if(kept)
            timed = time_features(self.cleaned()).observe(
                seen, F.count("*").alias("rows_before"), dropped.alias("rows_dropped"), F.max(F.lit(cutoff).cast("double")).alias("duration_cutoff"))
            log.info("duration cutoff %s", cutoff)
            return timed.where(kept)

        return self._reported_stage("features", build)

    def features_full(self) -> DataFrame:
        return full_features(self.features())

    def audit(self) -> DataFrame:
        """Rows, columns, rows removed and missing cells after each stage."""
        parts = [
            stage_summary(self.raw(), "raw"),
            stage_summary(self.cleaned(), "cleaned"),
            stage_summary(self.features(), "features"),
            stage_summary(self.features_full(), "features_full"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        order = F.when(F.col("stage") == "raw", 0).when(F.col("stage") == "cleaned", 1).when(
            F.col("stage") == "features", 2
        ).otherwise(3)
        from pyspark.sql import Window

        w = Window.orderBy(order)
        return out.select(
            "stage",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("columns").cast("int").alias("columns"),
            F.coalesce(F.lag("rows").over(w) - F.col("rows"), F.lit(0)).cast("bigint").alias("rows_removed"),
            "missing_cells",
        )
