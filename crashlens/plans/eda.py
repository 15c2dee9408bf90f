"""Exploratory summaries of prepared incidents: counts and mean severity by
time dimensions and road flags, top values, histograms and the density grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.calendar import day_name
from crashlens.functions.columns import minutes_between, parse_time, severe_flag
from crashlens.operators.core import one_per_key
from crashlens.operators.ranking import top_n
from crashlens.schema import PROFILE_FIELDS, REPORT_ROAD_FLAGS, SEVERITY_CLASSES, WEATHER_PRESENCE_FIELDS


def counts_by_dimensions(df: DataFrame, dims: list[tuple[str, str]], measure: str | None = None) -> DataFrame:
    """One row per (dimension, value): rows, and the mean of ``measure`` when given.

    All dimensions are counted in a single aggregation over the expanded rows.
    """
    pairs = [F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value")) for name, c in dims]
    cols = [F.explode(F.array(*pairs)).alias("d")]
    if measure:
        cols.append(F.col(measure).alias("_m"))
    long = df.select(*cols).select("d.dimension", "d.value", *(["_m"] if measure else []))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("incidents")]
    if measure:
        aggs.append(F.avg("_m").alias("mean_severity"))
    return long.groupBy("dimension", "value").agg(*aggs)


def counts_by_time(features_full: DataFrame) -> DataFrame:
    return counts_by_dimensions(
        features_full,
        [("year", "start_year"), ("month", "start_month"), ("hour", "start_hour"),
         ("dayofweek", "start_dayofweek"), ("part_of_day", "part_of_day")],
    )


def mean_severity_by_period(features_full: DataFrame) -> DataFrame:
    return counts_by_dimensions(
        features_full, [("hour", "start_hour"), ("part_of_day", "part_of_day"), ("season", "season")], "Severity"
    )


def weekday_weekend_profile(features: DataFrame) -> DataFrame:
    """Incidents per day and the severe share, by hour, on weekdays (Monday to Friday) and at weekends.

    ``days`` counts the dates of that kind with any incident, whatever the hour.
    """
    daily = features.groupBy(
        (F.weekday("Start_Time") < 5).cast("tinyint").alias("is_weekday"), "start_hour", F.to_date("Start_Time").alias("_date")
    ).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("Severity") >= 3).alias("_severe"))
    days = daily.groupBy("is_weekday").agg(F.count_distinct("_date").alias("days"))
    hours = daily.groupBy("is_weekday", "start_hour").agg(F.sum("_n").alias("incidents"), F.sum("_severe").alias("_severe"))
    return hours.join(days, "is_weekday").select(
        "is_weekday", F.col("start_hour").cast("int").alias("start_hour"), "days", "incidents",
        (F.col("incidents") / F.col("days")).alias("incidents_per_day"),
        (F.col("_severe") / F.col("incidents")).alias("severe_rate"),
    )


def mean_severity_by_flag(features: DataFrame, flags: list[str] = REPORT_ROAD_FLAGS) -> DataFrame:
    """Rows and mean severity with each flag 0 and 1, in one aggregation; ranked by the mean at 1."""
    aggs = []
    for i, f in enumerate(flags):
        on, off = F.col(f) == 1, F.col(f) == 0
        aggs += [
            F.count_if(off).alias(f"n0_{i}"),
            F.avg(F.when(off, F.col("Severity"))).alias(f"m0_{i}"),
            F.count_if(on).alias(f"n1_{i}"),
            F.avg(F.when(on, F.col("Severity"))).alias(f"m1_{i}"),
        ]
    wide = features.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("flag"),
            F.col(f"n0_{i}").cast("bigint").alias("rows_0"),
            F.col(f"m0_{i}").alias("mean_0"),
            F.col(f"n1_{i}").cast("bigint").alias("rows_1"),
            F.col(f"m1_{i}").alias("mean_1"),
        )
        for i, f in enumerate(flags)
    ]
    long = wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    # One row per flag: a fixed, seven-row window.
    w = Window.orderBy(F.asc_nulls_last("mean_1"), F.asc("flag"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values(df: DataFrame, column: str, n: int = 15, count_name: str = "incidents") -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    return top_n(counts, [F.desc(count_name), F.asc(column)], n).select("rank", column, count_name)


def severity_crosstab(raw: DataFrame, row: str = "State", label: str = "Severity") -> DataFrame:
    """Incidents per ``row`` value and class 1-4, zero-filled, with their total (each id once)."""
    rows = one_per_key(raw.select("ID", row, label)).where(F.col(row).isNotNull() & F.col(label).isNotNull())
    aggs = [F.count_if(F.col(label) == k).cast("bigint").alias(f"severity_{k}") for k in SEVERITY_CLASSES]
    out = rows.groupBy(row).agg(*aggs)
    total = sum((F.col(f"severity_{k}") for k in SEVERITY_CLASSES), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes the maximum; empty bins included.

    Only the two bounds reach the driver; counting is one aggregation.
    """
    b = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    spark = df.sparkSession
    lo, hi = b["lo"], b["hi"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    x = F.col(column)
    if width == 0:
        idx = F.lit(1)
    else:
        idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bound = (lambda k: F.lit(lo) + (k) * F.lit(width)) if width else (lambda k: F.lit(lo))
    return grid.join(counts, "bin", "left").select(
        "bin",
        bound(F.col("bin") - 1).cast("double").alias("lower"),
        bound(F.col("bin")).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def density_grid(raw: DataFrame, nx: int = 70, ny: int = 42) -> DataFrame:
    """Incident counts on an ``nx`` by ``ny`` grid of equal longitude and latitude cells (each id once)."""
    pts = one_per_key(raw.select("ID", "Start_Lat", "Start_Lng")).where(
        F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()
        & ~F.isnan("Start_Lat") & ~F.isnan("Start_Lng")
    )
    b = pts.agg(F.min("Start_Lng").alias("x0"), F.max("Start_Lng").alias("x1"),
                F.min("Start_Lat").alias("y0"), F.max("Start_Lat").alias("y1")).first()

    def cell(c, lo, hi, n):
        if lo is None or hi == lo:
            return F.lit(1)
        w = (hi - lo) / n
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)) + 1, F.lit(n)).cast("int")

    return pts.groupBy(
        cell("Start_Lng", b["x0"], b["x1"], nx).alias("lng_cell"),
        cell("Start_Lat", b["y0"], b["y1"], ny).alias("lat_cell"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def duration_window(cleaned: DataFrame, lo: float = 0.0, hi: float = 1440.0) -> DataFrame:
    """Incidents whose duration in minutes lies in [lo, hi] (the first analysis's 24-hour cap)."""
    d = minutes_between("Start_Time", "End_Time")
    return cleaned.select("ID", d.alias("duration_min")).where(F.col("duration_min").between(lo, hi))


def approx_duration_trim(cleaned: DataFrame, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Rows with a non-negative duration, an approximate ``q`` cutoff, and rows at or below it."""
    d = cleaned.select(minutes_between("Start_Time", "End_Time").alias("d")).where(F.col("d") >= 0)
    c = d.agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("d", q, accuracy).alias("cutoff")).first()
    k = d.where(F.col("d") <= F.lit(c["cutoff"])).count() if c["cutoff"] is not None else 0
    return d.sparkSession.createDataFrame([(int(c["rows"]), c["cutoff"], int(k))], "rows bigint, cutoff double, kept bigint")


def dashboard_overview(raw: DataFrame) -> DataFrame:
    """Headline figures: incidents, first and last day, severe share and rows missing weather data."""
    cols = ["ID", "Start_Time", "Severity", *WEATHER_PRESENCE_FIELDS]
    rows = one_per_key(raw.select(*cols))
    ts = parse_time("Start_Time")
    missing = None
    for c in WEATHER_PRESENCE_FIELDS:
        m = F.col(c).isNull() | (F.isnan(c) if c != "Weather_Condition" else F.lit(False))
        missing = m if missing is None else (missing | m)
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.to_date(F.min(ts)).alias("first_day"),
        F.to_date(F.max(ts)).alias("last_day"),
        F.try_divide(F.sum(severe_flag("Severity")).cast("double"), F.count(F.lit(1))).alias("severe_share"),
        F.count_if(missing).cast("bigint").alias("weather_missing_rows"),
    )


def profile_extract(raw: DataFrame, fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """The dashboard's base table: catalogued fields as stored (time parsed, NaN null), plus Hour,
    Month, Weekday and Severe; no row dropped."""
    from crashlens.operators.core import nan_as_null

    rows = one_per_key(raw.select("ID", *fields))
    rows = nan_as_null(rows).withColumn("Start_Time", parse_time("Start_Time"))
    ts = F.col("Start_Time")
    return rows.select(
        "ID", *fields,
        F.hour(ts).alias("Hour"),
        F.month(ts).alias("Month"),
        day_name(ts).alias("Weekday"),
        F.coalesce(F.col("Severity") >= 3, F.lit(False)).alias("Severe"),
    )


# Reference SQL (DuckDB): incidents per state and class 1-4, each id once.
STATE_SEVERITY_CROSSTAB_SQL = r"""
WITH rows AS (SELECT DISTINCT ON (ID) ID, State, Severity FROM accidents
              WHERE State IS NOT NULL AND Severity IS NOT NULL)
SELECT State, count(*) FILTER (WHERE Severity = 1) AS severity_1, count(*) FILTER (WHERE Severity = 2) AS severity_2,
       count(*) FILTER (WHERE Severity = 3) AS severity_3, count(*) FILTER (WHERE Severity = 4) AS severity_4,
       count(*) FILTER (WHERE Severity BETWEEN 1 AND 4) AS total
FROM rows GROUP BY State
"""

# Reference SQL (DuckDB): the dashboard's headline figures.
DASHBOARD_OVERVIEW_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (ID) *,
    CASE WHEN regexp_full_match(Start_Time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              AND substr(Start_Time, 12, 2) < '24' THEN TRY_CAST(Start_Time AS TIMESTAMP) END AS ts
  FROM accidents
)
SELECT count(*) AS rows, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
       avg(CASE WHEN Severity >= 3 THEN 1.0 ELSE 0.0 END) AS severe_share,
       count(*) FILTER (WHERE Wind_Chill_F IS NULL OR isnan(Wind_Chill_F) OR Pressure_in IS NULL OR isnan(Pressure_in)
                        OR Visibility_mi IS NULL OR isnan(Visibility_mi) OR Precipitation_in IS NULL
                        OR isnan(Precipitation_in) OR Weather_Condition IS NULL) AS weather_missing_rows
FROM rows
"""
