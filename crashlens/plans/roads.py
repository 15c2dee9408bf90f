"""Road risk: one row per (street, state) with accident count, severe rate,
mean severity and weighted danger, plus the filters, rankings and summaries
served from that table.

``Weighted_Danger = Severe_Rate * ln(1 + Accident_Count)`` favours roads that
are both often severe and busy. The road table is computed with one
aggregation (partial per task, so a road holding a large share of all rows
costs no more than any other) and saved for reuse until a refresh is asked
for; the filters and rankings then run on the small road table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import severe_flag, strip_edges
from crashlens.operators.core import one_per_key
from crashlens.operators.ranking import global_rank, top_n
from crashlens.sources.tables import read_accidents, table_path, write_csv
from crashlens.sources.workspace import input_fingerprint, new_attempt, stage, work_path

ROAD_COLUMNS = [
    "Road_Label", "Street", "State", "Accident_Count", "Start_Lat", "Start_Lng", "Severe_Rate", "Avg_Severity",
    "Weighted_Danger",
]
METRICS = ["Weighted_Danger", "Severe_Rate", "Accident_Count", "Avg_Severity"]


def road_incidents(raw: DataFrame) -> DataFrame:
    """One row per incident with a usable road: street and state stripped of edge spaces and non-empty."""
    rows = raw.select("ID", "Street", "State", "Start_Lat", "Start_Lng", "Severity").where(
        F.col("Street").isNotNull()
        & F.col("State").isNotNull()
        & F.col("Severity").isNotNull()
        & F.col("Start_Lat").isNotNull()
        & F.col("Start_Lng").isNotNull()
        & ~F.isnan("Start_Lat")
        & ~F.isnan("Start_Lng")
    )
    rows = rows.withColumns({"Street": strip_edges("Street"), "State": strip_edges("State")})
    rows = rows.where((F.col("Street") != "") & (F.col("State") != ""))
    return one_per_key(rows)


def aggregate_roads(incidents: DataFrame) -> DataFrame:
    per_road = incidents.groupBy("Street", "State").agg(
        F.count(F.lit(1)).cast("bigint").alias("Accident_Count"),
        F.avg("Start_Lat").alias("Start_Lat"),
        F.avg("Start_Lng").alias("Start_Lng"),
        F.avg(severe_flag("Severity")).alias("Severe_Rate"),
        F.avg("Severity").alias("Avg_Severity"),
    )
    return per_road.withColumns(
        {
            "Road_Label": F.concat(F.col("Street"), F.lit(", "), F.col("State")),
            "Weighted_Danger": F.col("Severe_Rate") * F.log1p(F.col("Accident_Count").cast("double")),
        }
    ).select(*ROAD_COLUMNS)


def road_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The saved road table for this accidents table; computed on first use or on ``refresh``."""
    key = input_fingerprint(spark, table_path(data_dir, "accidents"))
    return stage(
        spark, "road_risk", key, lambda: aggregate_roads(road_incidents(read_accidents(spark, data_dir))),
        refresh=refresh,
    )


def filter_roads(roads: DataFrame, states: list[str] | None = None, min_count: int = 1) -> DataFrame:
    """Roads in ``states`` (empty or None: all) with at least ``min_count`` accidents."""
    kept = roads.where(F.col("Accident_Count") >= min_count)
    if states:
        kept = kept.where(F.col("State").isin(list(states)))
    return kept


def ranking_order(metric: str) -> list[Column]:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    return [F.desc(metric), F.asc("Road_Label"), F.asc("Street"), F.asc("State")]


def rank_roads(roads: DataFrame, metric: str = "Weighted_Danger") -> DataFrame:
    return global_rank(roads, ranking_order(metric))


def top_roads(roads: DataFrame, metric: str = "Weighted_Danger", n: int = 10) -> DataFrame:
    best = top_n(roads, ranking_order(metric), n)
    return best.select(
        "rank", "Road_Label", "State", "Accident_Count", "Severe_Rate", "Avg_Severity", "Weighted_Danger"
    )


def road_summary(roads: DataFrame, metric: str = "Weighted_Danger") -> DataFrame:
    """How many roads, accidents covered, plain mean of road severe rates, and the top road's label."""
    m = F.col(metric).cast("double")
    top = F.min_by(F.col("Road_Label"), F.struct(-m, F.col("Road_Label"), F.col("Street"), F.col("State")))
    return roads.agg(
        F.count(F.lit(1)).cast("bigint").alias("roads"),
        F.coalesce(F.sum("Accident_Count"), F.lit(0)).cast("bigint").alias("accidents"),
        F.coalesce(F.avg("Severe_Rate"), F.lit(0.0)).alias("avg_severe_rate"),
        top.alias("top_road"),
    )


def map_layer(roads: DataFrame, metric: str = "Weighted_Danger") -> DataFrame:
    """Ranked road points with the plain mean of their coordinates as the map centre."""
    centre = roads.agg(F.avg("Start_Lat").alias("lat"), F.avg("Start_Lng").alias("lng")).first()
    ranked = rank_roads(roads, metric)
    return ranked.select(
        "Road_Label",
        "State",
        "Start_Lat",
        "Start_Lng",
        F.col(metric).cast("double").alias("value"),
        "rank",
        F.lit(centre["lat"]).cast("double").alias("center_lat"),
        F.lit(centre["lng"]).cast("double").alias("center_lng"),
    )


def export_ranked(roads: DataFrame, path: str, metric: str = "Weighted_Danger") -> DataFrame:
    """Write every road, ranked, as CSV files whose names and rows are in rank order; return the ranked table.

    Each task writes its range of ranks, so few roads make one file.
    """
    ranked = rank_roads(roads, metric).select("rank", *ROAD_COLUMNS)
    write_csv(ranked.orderBy("rank"), path)
    return ranked


def new_export_path(spark: SparkSession) -> str:
    return new_attempt(work_path(spark, "exports", "roads"))


# Reference SQL (DuckDB) for the road table over the ``accidents`` table, used to test ``aggregate_roads``.
ROAD_RISK_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (ID) ID,
    regexp_replace(Street, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Street,
    regexp_replace(State, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS State,
    Start_Lat, Start_Lng, Severity
  FROM accidents
  WHERE Street IS NOT NULL AND State IS NOT NULL AND Severity IS NOT NULL
    AND Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL AND NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)
), roads AS (
  SELECT Street, State, count(*) AS Accident_Count, avg(Start_Lat) AS Start_Lat, avg(Start_Lng) AS Start_Lng,
         avg(CASE WHEN Severity >= 3 THEN 1 ELSE 0 END) AS Severe_Rate, avg(Severity) AS Avg_Severity
  FROM rows WHERE Street <> '' AND State <> '' GROUP BY Street, State
)
SELECT Street || ', ' || State AS Road_Label, Street, State, Accident_Count, Start_Lat, Start_Lng, Severe_Rate,
       Avg_Severity, Severe_Rate * ln(1 + Accident_Count) AS Weighted_Danger
FROM roads
"""

# Reference SQL (DuckDB): the ten most dangerous roads with at least ten accidents.
TOP_ROADS_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (ID) ID,
    regexp_replace(Street, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Street,
    regexp_replace(State, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS State,
    Start_Lat, Start_Lng, Severity
  FROM accidents
  WHERE Street IS NOT NULL AND State IS NOT NULL AND Severity IS NOT NULL
    AND Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL AND NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)
), roads AS (
  SELECT Street || ', ' || State AS Road_Label, Street, State, count(*) AS Accident_Count,
         avg(CASE WHEN Severity >= 3 THEN 1 ELSE 0 END) AS Severe_Rate, avg(Severity) AS Avg_Severity
  FROM rows WHERE Street <> '' AND State <> '' GROUP BY Street, State
), scored AS (
  SELECT *, Severe_Rate * ln(1 + Accident_Count) AS Weighted_Danger FROM roads WHERE Accident_Count >= 10
)
SELECT CAST(row_number() OVER (ORDER BY Weighted_Danger DESC, Road_Label, Street, State) AS INTEGER) AS rank,
       Road_Label, State, Accident_Count, Severe_Rate, Avg_Severity, Weighted_Danger
FROM scored ORDER BY rank LIMIT 10
"""
