"""Where a model fails: its hold-out quality by state, year and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import parse_time
from crashlens.operators.core import one_per_key
from crashlens.schema import SEVERITY_CLASSES


def evaluate_by_segment(predictions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rows, accuracy, weighted F1 and recall of severe incidents by run, dimension and value.

    Values are taken as stored; what is null, unreadable or unknown counts as ``Missing``.
    All figures are sums of counts, which every task adds up for itself first.
    """
    known = one_per_key(incidents.select("ID", "State", "Weather_Condition", "Start_Time")).select(
        "ID", F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
            ("state", F.col("State")), ("weather", F.col("Weather_Condition")), ("year", F.year(parse_time("Start_Time")).cast("string")),
        )]).alias("_segments"),
    )
    nowhere = F.array(*[F.struct(F.lit(name).alias("dimension"), F.lit(None).cast("string").alias("value")) for name in ("state", "weather", "year")])
    rows = predictions.join(known, "ID", "left").select(
        "run_id", "Severity", "predicted_severity", F.explode(F.coalesce("_segments", nowhere)).alias("_segment")
    )
    true, found = F.col("Severity"), F.col("predicted_severity")
    counts = rows.groupBy("run_id", F.col("_segment.dimension").alias("dimension"), F.coalesce("_segment.value", F.lit("Missing")).alias("value")).agg(
        F.count("*").alias("rows"), F.count_if(true == found).alias("_right"),
        F.count_if(true >= 3).alias("_severe"), F.count_if((true >= 3) & (found >= 3)).alias("_caught"),
        *[F.count_if(true == k).alias(f"_true{k}") for k in SEVERITY_CLASSES],
        *[F.count_if(found == k).alias(f"_found{k}") for k in SEVERITY_CLASSES],
        *[F.count_if((true == k) & (found == k)).alias(f"_both{k}") for k in SEVERITY_CLASSES],
    )
    f1 = [F.coalesce(F.try_divide(2 * F.col(f"_both{k}"), F.col(f"_true{k}") + F.col(f"_found{k}")), F.lit(0.0)) * F.col(f"_true{k}") for k in SEVERITY_CLASSES]
    return counts.select(
        "run_id", "dimension", "value", "rows", (F.col("_right") / F.col("rows")).alias("accuracy"),
        (sum(f1[1:], f1[0]) / F.col("rows")).alias("weighted_f1"), F.try_divide("_caught", "_severe").alias("severe_recall"),
    )


#: The same figures in DuckDB's SQL.
EVALUATE_BY_SEGMENT_SQL = r"""
WITH known AS (
    SELECT ID, any_value(State) AS state, any_value(Weather_Condition) AS weather,
           any_value(CASE WHEN regexp_full_match(Start_Time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                     THEN year(try_cast(left(Start_Time, 19) AS TIMESTAMP)) END) AS year
    FROM accidents GROUP BY ID
), rows AS (
    SELECT run_id, Severity AS t, predicted_severity AS p, 'state' AS dimension, coalesce(state, 'Missing') AS value
    FROM test_predictions LEFT JOIN known USING (ID)
    UNION ALL SELECT run_id, Severity, predicted_severity, 'weather', coalesce(weather, 'Missing')
    FROM test_predictions LEFT JOIN known USING (ID)
    UNION ALL SELECT run_id, Severity, predicted_severity, 'year', coalesce(CAST(year AS VARCHAR), 'Missing')
    FROM test_predictions LEFT JOIN known USING (ID)
), classes AS (
    SELECT run_id, dimension, value, k, count(*) FILTER (t = k) AS s,
           2 * count(*) FILTER (t = k AND p = k) / nullif(count(*) FILTER (t = k) + count(*) FILTER (p = k), 0) AS f1
    FROM rows, (SELECT unnest([1, 2, 3, 4]) AS k) GROUP BY ALL
), weighted AS (
    SELECT run_id, dimension, value, sum(s * coalesce(f1, 0)) / sum(s) AS weighted_f1 FROM classes GROUP BY ALL
), counts AS (
    SELECT run_id, dimension, value, count(*) AS rows, count(*) FILTER (t = p) / count(*) AS accuracy,
           count(*) FILTER (t >= 3 AND p >= 3) / nullif(count(*) FILTER (t >= 3), 0) AS severe_recall
    FROM rows GROUP BY ALL
)
SELECT run_id, dimension, value, rows, accuracy, weighted_f1, severe_recall
FROM counts JOIN weighted USING (run_id, dimension, value)
"""
