"""Tracked training runs and the model registry, kept as append-only tables.

A run records its name, parameters (string map), metrics (double map) and
model path. Promotion picks the best run by a metric and, when it reaches a
threshold, registers a new version carrying the ``production`` alias; the
alias is removed from every other version. Only the threshold is compared,
never the current production model's score.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.workspace import create_once, glob_paths, new_attempt, work_path

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, model_type string, status string, "
    "params map<string,string>, metrics map<string,double>, model_path string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz"
)


def metric_value(metric: str):
    """A logged metric as a double; absent or NaN gives null."""
    v = F.col("metrics")[metric]
    return F.when(~F.isnan(v), v)


def leaderboard(runs: DataFrame, experiment: str = "accident-severity-models", metric: str = "weighted_f1") -> DataFrame:
    """Runs of one experiment ranked by ``metric`` (nulls last), then earlier start, then run id."""
    rows = runs.where(F.col("experiment") == experiment).select(
        "run_id", "run_name", "status", metric_value(metric).alias(metric), "model_path", "started_at"
    )
    # One row per tracked run of the experiment: a run-log-sized window.
    w = Window.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last("started_at"), F.asc("run_id"))
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "run_name", "status", metric,
                       "model_path")


def promotion(runs: DataFrame, registry: DataFrame, model_name: str = "accident-severity-model",
              metric: str = "weighted_f1", threshold: float = 0.75,
              experiment: str = "accident-severity-models") -> DataFrame:
    """The new registry version for the best run if its metric is at least ``threshold``; else no rows."""
    best = leaderboard(runs, experiment, metric).where(
        (F.col("rank") == 1) & F.col(metric).isNotNull() & (F.col(metric) >= threshold)
    )
    latest = registry.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0] or 0
    return best.select(
        F.lit(model_name).alias("model_name"),
        F.lit(int(latest) + 1).cast("int").alias("version"),
        "run_id",
        F.col(metric).alias(metric),
        F.lit("production").alias("alias"),
    )


def registry_after(registry: DataFrame, promoted: DataFrame) -> DataFrame:
    """The registry with the promoted version appended and ``production`` moved to it."""
    if promoted.isEmpty():
        return registry
    new = promoted.select(
        "model_name", "version", "run_id", "alias", F.localtimestamp().cast("timestamp").alias("registered_at")
    )
    names = [r["model_name"] for r in promoted.select("model_name").distinct().collect()]
    old = registry.withColumn(
        "alias", F.when(F.col("model_name").isin(names) & (F.col("alias") == "production"), F.lit(None))
        .otherwise(F.col("alias"))
    )
    return old.unionByName(new.select(*registry.columns), allowMissingColumns=False)


def write_table(df: DataFrame, spark: SparkSession, name: str) -> str:
    """Write a new version of a small tracking table; readers take the newest version."""
    path = new_attempt(work_path(spark, "tracking", name))
    df.write.mode("errorifexists").parquet(path)
    return path


def log_run(spark: SparkSession, run_name: str, model_type: str, params: dict[str, str], metrics: dict[str, float],
            model_path: str | None, experiment: str = "accident-severity-models", started: float | None = None,
            folder: str = "runs") -> str:
    """Append one finished run to the run table in ``folder`` and return its id."""
    run_id = uuid.uuid4().hex
    end = dt.datetime.now()
    begin = dt.datetime.fromtimestamp(started) if started else end
    row = [(run_id, experiment, run_name, model_type, "FINISHED",
            {k: str(v) for k, v in params.items()}, {k: float(v) for k, v in metrics.items() if v is not None},
            model_path, begin, end)]
    df = spark.createDataFrame(row, RUN_SCHEMA)
    path = work_path(spark, "tracking", folder, f"{time.time_ns():020d}-{run_id[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return run_id


class Ledger:
    """A run table and a model registry that grow from two given tables and are never rewritten.

    New runs are logged in folders of their own. A version is registered by creating
    the file of its number, which only one caller can do, so no number is given twice.
    ``name`` tells ledgers apart.
    """

    VERSION_SCHEMA = "model_name string, version int, run_id string, registered_at timestamp"

    def __init__(self, spark: SparkSession, runs: DataFrame, registry: DataFrame, name: str):
        self.spark, self.given_runs, self.given_registry = spark, runs, registry
        self.run_folder, self.versions = f"ledgers/{name}/runs", work_path(spark, "tracking", "ledgers", name, "versions")

    def runs(self) -> DataFrame:
        """The given runs and those logged since."""
        done = glob_paths(self.spark, work_path(self.spark, "tracking", self.run_folder, "*", "_SUCCESS"))
        if not done:
            return self.given_runs
        logged = self.spark.read.schema(RUN_SCHEMA).parquet(*[p.rsplit("/", 1)[0] for p in done])
        return self.given_runs.unionByName(logged.select(*[F.col(c).cast(t) for c, t in self.given_runs.dtypes]))

    def registry(self) -> DataFrame:
        """All versions. The last one registered here has the alias ``production``, alone of its model's."""
        if not glob_paths(self.spark, f"{self.versions}/*"):
            return self.given_registry
        added = self.spark.read.schema(self.VERSION_SCHEMA).json(self.versions)
        latest = added.groupBy("model_name").agg(F.max("version").alias("_latest"))
        every = self.given_registry.unionByName(added.withColumn("alias", F.lit(None).cast("string")).select(*[F.col(c).cast(t) for c, t in self.given_registry.dtypes]))
        replaced = (F.col("alias") == "production") & F.col("_latest").isNotNull()
        alias = F.when(F.col("version") == F.col("_latest"), "production").when(~F.coalesce(replaced, F.lit(False)), F.col("alias"))
        return every.join(latest, "model_name", "left").withColumn("alias", alias).select(*self.given_registry.columns)

    def register(self, model_name: str, run_id: str) -> int:
        """Register a run as the model's next version and return its number."""
        version = 1 + (self.registry().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0] or 0)
        while True:
            now = dt.datetime.now(dt.timezone.utc).isoformat()
            entry = {"model_name": model_name, "version": version, "run_id": run_id, "registered_at": now}
            if create_once(self.spark, f"{self.versions}/{model_name}-{version:06d}.json", json.dumps(entry)):
                return version
            version += 1


def standings(runs: DataFrame, registry: DataFrame, new: list[str], model_name: str) -> DataFrame:
    """The leaderboard, with the runs named in ``new`` marked and each run's highest version of the model."""
    own = registry.where(F.col("model_name") == model_name).groupBy("run_id").agg(F.max_by(F.struct("version", "alias"), "version").alias("_v"))
    return leaderboard(runs).join(own, "run_id", "left").select(
        "rank", "run_id", "run_name", "weighted_f1", F.col("run_id").isin(new).alias("is_new"),
        F.col("_v.version").cast("int").alias("version"), F.col("_v.alias").alias("alias"),
    )


# Reference SQL (DuckDB): runs of the severity experiment ranked by logged weighted F1.
RUN_LEADERBOARD_SQL = r"""
WITH r AS (
  SELECT run_id, run_name, status, model_path, started_at,
         CASE WHEN isnan(metrics['weighted_f1']) THEN NULL ELSE metrics['weighted_f1'] END AS weighted_f1
  FROM model_runs WHERE experiment = 'accident-severity-models'
)
SELECT CAST(row_number() OVER (ORDER BY weighted_f1 DESC NULLS LAST, started_at ASC NULLS LAST, run_id) AS INTEGER)
       AS rank, run_id, run_name, status, weighted_f1, model_path
FROM r
"""
