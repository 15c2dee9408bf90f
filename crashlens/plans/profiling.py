"""Profiling and data-quality reports of the raw incident table.

Every report is one or two wide aggregations over the table (one column of
output per input column), then reshaped to one row per column, so the scan
count does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.columns import parse_time, plain_number_text
from crashlens.operators.core import (
    boolean_columns,
    floating_columns,
    melt,
    nan_as_null,
    numeric_columns,
    one_per_key,
    string_columns,
)
from crashlens.operators.quantiles import approx_quantiles, exact_quantiles


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def _missing(df: DataFrame) -> dict[str, F.Column]:
    floating = set(floating_columns(df))
    return {c: (_q(c).isNull() | F.isnan(_q(c))) if c in floating else _q(c).isNull() for c in df.columns}


def _rows_from(wide: DataFrame, structs: list[F.Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type, non-null count (NaN counts as present), table rows."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_q(c)).alias(f"nn_{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"nn_{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_from(wide, structs)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing (null or NaN) values per column, most missing first."""
    miss = _missing(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(m).alias(f"m_{i}") for i, m in enumerate(miss.values())])
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"m_{i}").cast("bigint").alias("missing"),
            (F.lit(100.0) * F.col(f"m_{i}") / F.col("_rows")).alias("missing_pct"),
        )
        for i, c in enumerate(miss)
    ]
    long = _rows_from(wide, structs)
    # One row per column of the schema: the window holds a schema-sized table.
    w = Window.orderBy(F.desc("missing"), F.asc("column"))
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "column", "missing", "missing_pct")


def missing_by_year(df: DataFrame) -> DataFrame:
    """Missing share of every column per start year (rows without a valid start time are left out)."""
    with_year = df.withColumn("_ts", parse_time("Start_Time")).where(F.col("_ts").isNotNull())
    miss = _missing(df)
    miss["Start_Time"] = F.lit(False)
    grouped = with_year.groupBy(F.year("_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(m).alias(f"m_{i}") for i, m in enumerate(miss.values())]
    )
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            (F.lit(100.0) * F.col(f"m_{i}") / F.col("rows")).alias("missing_pct"),
        )
        for i, c in enumerate(miss)
    ]
    return grouped.select("year", "rows", F.explode(F.array(*structs)).alias("r")).select(
        F.col("year").cast("int").alias("year"), "r.column", F.col("rows").cast("bigint").alias("rows"), "r.missing_pct"
    )


def duplicate_report(df: DataFrame, key: str = "ID") -> DataFrame:
    """Repeated whole rows and repeated ids, counted as occurrences after the first; nothing removed.

    Grouping on every column treats nulls (and NaNs) as equal to each other.
    The id count is taken from the distinct rows, which are far fewer.
    """
    distinct_rows = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(key).agg(F.sum("_n").alias("_n"))
    totals = per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    distinct_count = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"))
    t = totals.first()
    d = distinct_count.first()
    spark = df.sparkSession
    rows = int(t["rows"])
    return spark.createDataFrame(
        [(rows, rows - int(d["distinct_rows"]), rows - int(t["distinct_ids"]), int(t["distinct_ids"]))],
        "rows bigint, duplicate_rows bigint, duplicate_ids bigint, distinct_ids bigint",
    )


def class_distribution(df: DataFrame, label: str = "Severity", key: str = "ID") -> DataFrame:
    """Incidents per class (each id once) and their percentage of all labelled incidents."""
    labelled = one_per_key(df.select(key, label)).where(F.col(label).isNotNull())
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    # One row per class: the window holds a class-sized table.
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.select(label, "incidents", (F.lit(100.0) * F.col("incidents") / total).alias("pct"))


def numeric_summary(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column (NaN missing)."""
    cols = numeric_columns(df)
    clean = nan_as_null(df.select(*cols))
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = clean.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n_{i}").cast("bigint").alias("count"),
            F.col(f"mean_{i}").alias("mean"),
            F.when(F.col(f"n_{i}") >= 2, F.col(f"sd_{i}")).alias("std"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    moments = _rows_from(wide, structs)
    quarts = exact_quantiles(clean, cols, [0.25, 0.5, 0.75])
    wideq = quarts.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )
    return moments.join(wideq, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def value_counts_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, count`` for every non-null value of the given columns (one shuffle for all)."""
    long = melt(df, [], columns, "string").where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def commonest_values(counts: DataFrame, k: int, slices: int = 64) -> DataFrame:
    """Per column of ``value_counts_long``: its ``k`` commonest values by ``rank``, ties to the smallest, and how many there are.

    Each of ``slices`` groups of a column's values is ranked by itself, and only the first
    ``k`` of each meet, so no task orders all values of a column.
    """
    own = Window.partitionBy("column", "_slice")
    order = [F.desc("count"), F.asc("value")]
    first = counts.withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(slices))).select(
        "column", "value", "count", F.row_number().over(own.orderBy(*order)).alias("_place"), F.count("*").over(own).alias("_values"),
    ).where(F.col("_place") <= k)
    whole = Window.partitionBy("column")
    return first.select(
        "column", F.row_number().over(whole.orderBy(*order)).cast("int").alias("rank"), "value", "count",
        F.sum(F.when(F.col("_place") == 1, F.col("_values"))).over(whole).cast("bigint").alias("distinct"),
    ).where(F.col("rank") <= k)


def categorical_summary(df: DataFrame, exclude: tuple[str, ...] = ("ID", "Description"), k: int = 5) -> DataFrame:
    """Per text column: distinct non-null values and the ``k`` most frequent values with counts."""
    cols = [c for c in string_columns(df) if c not in exclude]
    return commonest_values(value_counts_long(df.select(*cols), cols), k)


def date_range(df: DataFrame, column: str = "Start_Time") -> DataFrame:
    """Earliest and latest valid time and the whole days elapsed between them."""
    ts = parse_time(column)
    span = df.agg(F.min(ts).alias("first_start"), F.max(ts).alias("last_start"))
    micros = F.timestamp_diff("MICROSECOND", F.col("first_start"), F.col("last_start"))
    return span.select("first_start", "last_start", F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("span_days"))


def distinct_values(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct non-null values in code-point order with their 1-based position."""
    from crashlens.operators.ranking import global_rank

    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return global_rank(values, [F.asc(column)], position).select(position, column)


def binary_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly two distinct present values, with each value's row count.

    Two scans and no shuffle: the first finds each column's smallest and
    largest present value; the second checks that no value lies strictly
    between them and counts both.
    """
    clean = nan_as_null(df)
    cols = clean.columns
    bounds = clean.agg(*[F.min(_q(c)).alias(f"lo_{i}") for i, c in enumerate(cols)],
                       *[F.max(_q(c)).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    candidates = [(i, c) for i, c in enumerate(cols)
                  if bounds[f"lo_{i}"] is not None and bounds[f"lo_{i}"] != bounds[f"hi_{i}"]]
    if not candidates:
        return df.sparkSession.createDataFrame([], "column string, value string, count bigint")
    aggs = []
    for i, c in candidates:
        lo, hi = F.lit(bounds[f"lo_{i}"]), F.lit(bounds[f"hi_{i}"])
        x = _q(c)
        aggs += [
            F.count_if(x == lo).alias(f"nlo_{i}"),
            F.count_if(x == hi).alias(f"nhi_{i}"),
            F.count_if((x != lo) & (x != hi)).alias(f"mid_{i}"),
        ]
    counts = clean.agg(*aggs).first()
    types = {f.name: f.dataType for f in clean.schema.fields}
    rows = []
    for i, c in candidates:
        if counts[f"mid_{i}"] != 0:
            continue
        for side in ("lo", "hi"):
            v = bounds[f"{side}_{i}"]
            rows.append((c, v, counts[f"n{side}_{i}"], types[c]))
    spark = df.sparkSession
    out = []
    for c, v, n, dt in rows:
        if isinstance(dt, T.BooleanType):
            text = "true" if v else "false"
        elif isinstance(dt, T.StringType):
            text = v
        else:
            text = None
        out.append((c, text, float(v) if text is None else None, int(n)))
    table = spark.createDataFrame(out, "column string, text string, num double, count bigint")
    return table.select("column", F.coalesce("text", plain_number_text("num")).alias("value"), "count")


def type_report(df: DataFrame) -> DataFrame:
    """Narrowest storage type per column from its observed values."""
    clean = nan_as_null(df)
    num = set(numeric_columns(clean))
    aggs = []
    for i, c in enumerate(clean.columns):
        if c in num:
            aggs += [F.min(_q(c)).cast("double").alias(f"lo_{i}"), F.max(_q(c)).cast("double").alias(f"hi_{i}")]
    wide = clean.agg(*aggs).first() if aggs else None
    dist = {r["column"]: r["distinct"] for r in
            value_counts_long(clean, clean.columns).groupBy("column").agg(F.count(F.lit(1)).alias("distinct")).collect()}
    out = []
    for i, f in enumerate(clean.schema.fields):
        cur = f.dataType.simpleString()
        lo = hi = None
        if f.name in num:
            lo, hi = wide[f"lo_{i}"], wide[f"hi_{i}"]
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            sug = cur
            if lo is not None:
                for name, bound in (("tinyint", 2**7), ("smallint", 2**15), ("int", 2**31), ("bigint", 2**63)):
                    if -bound <= lo and hi <= bound - 1:
                        sug = name
                        break
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            sug = "float"
        elif isinstance(f.dataType, T.StringType):
            sug = "category" if dist.get(f.name, 0) < 100 else "string"
        else:
            sug = cur
        out.append((f.name, cur, sug, lo, hi, int(dist.get(f.name, 0))))
    return df.sparkSession.createDataFrame(
        out, "column string, current string, suggested string, min_value double, max_value double, distinct bigint"
    )


def approx_numeric_quantiles(df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    return approx_quantiles(nan_as_null(df.select(*cols)), cols, [0.25, 0.5, 0.75, 0.99])


def approx_distinct_counts(df: DataFrame, rsd: float = 0.005, exact_below: int = 100) -> DataFrame:
    """Approximate distinct non-null values of every text column (HyperLogLog++).

    The table is reshaped to (column, value) so that each column gets its own
    sketch per task. Columns whose estimate is small are then counted exactly
    in a second pass, which only touches those columns.
    """
    cols = string_columns(df)
    long = melt(df, [], cols, "string").where(F.col("value").isNotNull())
    est = {r["column"]: int(r["estimate"]) for r in
           long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("estimate")).collect()}
    small = [c for c in cols if est.get(c, 0) <= 2 * exact_below]
    exact = {}
    if small:
        exact = {r["column"]: int(r["n"]) for r in
                 long.where(F.col("column").isin(small)).groupBy("column")
                 .agg(F.count_distinct("value").alias("n")).collect()}
    out = [(c, exact.get(c, est.get(c, 0))) for c in cols]
    return df.sparkSession.createDataFrame(out, "column string, estimate bigint")


def impute_values(df: DataFrame, key: str = "ID") -> DataFrame:
    """Fill values: exact median of each numeric column, most frequent value (ties to smallest) of each text column."""
    unique = nan_as_null(one_per_key(df))
    num = [c for c in numeric_columns(unique)]
    txt = [c for c in string_columns(unique) if c != key]
    med = exact_quantiles(unique, num, [0.5]).select("column", F.col("value").alias("num_value"))
    modes = commonest_values(value_counts_long(unique.select(*txt), txt), 1).select("column", F.col("value").alias("text_value"))
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(c, "median") for c in num] + [(c, "mode") for c in txt], "column string, kind string"
    )
    return (
        names.join(med, "column", "left")
        .join(modes, "column", "left")
        .select("column", "kind", "num_value", "text_value")
    )


# Reference SQL (DuckDB): incidents per severity class and their share.
CLASS_DISTRIBUTION_SQL = r"""
WITH rows AS (SELECT DISTINCT ON (ID) ID, Severity FROM accidents WHERE Severity IS NOT NULL)
SELECT Severity, count(*) AS incidents, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM rows GROUP BY Severity
"""

# Reference SQL (DuckDB): earliest and latest valid start and whole days between.
DATE_RANGE_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(Start_Time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              AND substr(Start_Time, 12, 2) < '24' THEN TRY_CAST(Start_Time AS TIMESTAMP) END AS ts
  FROM accidents
)
SELECT min(ts) AS first_start, max(ts) AS last_start,
       CAST(floor(epoch_us(max(ts)) / 86400000000.0 - epoch_us(min(ts)) / 86400000000.0) AS BIGINT) AS span_days
FROM t
"""

# Reference SQL (DuckDB): distinct states in code-point order.
DISTINCT_STATES_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY State) AS INTEGER) AS position, State
FROM (SELECT DISTINCT State FROM accidents WHERE State IS NOT NULL)
"""

# Reference SQL (DuckDB): the five commonest values of each text column, and the number of its distinct values.
CATEGORICAL_SUMMARY_SQL = r"""
WITH long AS (
  UNPIVOT (
    SELECT Source, Start_Time, End_Time, Street, City, County, State, Zipcode, Country, Timezone, Airport_Code, Weather_Timestamp,
           Wind_Direction, Weather_Condition, Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight
    FROM accidents)
  ON COLUMNS(*) INTO NAME "column" VALUE "value"
), counts AS (SELECT "column", "value", count(*) AS "count" FROM long GROUP BY ALL)
SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY "count" DESC, "value") AS INTEGER) AS rank,
       "value", "count", count(*) OVER (PARTITION BY "column") AS "distinct"
FROM counts QUALIFY rank <= 5
"""
