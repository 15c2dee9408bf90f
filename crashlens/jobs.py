"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``accidents.parquet``, ``test_predictions.parquet``, ...) and returns
a DataFrame. Jobs that write stages, models or files put them under the
shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import metrics as M
from crashlens.operators.core import one_per_key
from crashlens.operators.encoding import scaler_stats
from crashlens.operators.sampling import stratified_sample, stratified_split, upsample
from crashlens.plans import dashboard, eda, profiling, registry, reports, roads, segments
from crashlens.plans.prepare import Preparation
from crashlens.plans.reports import ReportingExtract
from crashlens.schema import SEVERITY_CLASSES
from crashlens.sources.tables import first_rows, read_accidents, read_table, table_path
from crashlens.sources.workspace import input_fingerprint, shared_root, stage

# ---------------------------------------------------------------- preparation


def ingest_raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw stage: one row per incident, strict times, NaN as null; saved as Parquet."""
    return Preparation(spark, data_dir).raw()


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stage (40 columns, no nulls); saved as Parquet."""
    return Preparation(spark, data_dir).cleaned()


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature stage (57 columns): calendar, rush-hour, duration and cyclical features, p99 duration trim."""
    return Preparation(spark, data_dir).features()


def engineer_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature stage plus quarter, ISO week, part of day, night, business hours and season (63 columns)."""
    return Preparation(spark, data_dir).features_full()


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Preparation(spark, data_dir).audit()


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the preparation stages counted: unreadable times, rows and missing values before and after, rows dropped."""
    return Preparation(spark, data_dir).report()


def duration_cap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.duration_window(Preparation(spark, data_dir).cleaned())


def approx_duration_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.approx_duration_trim(Preparation(spark, data_dir).cleaned())


def first_rows_extract(spark: SparkSession, data_dir: str, n: int = 120_000) -> DataFrame:
    """The first ``n`` raw rows in file order, as the dashboard sample does (the prefix is the feature)."""
    return first_rows(read_accidents(spark, data_dir), n)


# -------------------------------------------------------------------- profile


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(read_table(spark, data_dir, "accidents"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_report(read_accidents(spark, data_dir))


def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_by_year(read_accidents(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_report(read_accidents(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(read_accidents(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(read_accidents(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.categorical_summary(read_accidents(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_range(read_accidents(spark, data_dir))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(read_accidents(spark, data_dir), "State")


def binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.binary_columns(read_accidents(spark, data_dir))


def type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.type_report(read_accidents(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_numeric_quantiles(read_accidents(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(read_accidents(spark, data_dir))


def impute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.impute_values(read_accidents(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (k * n_class) over incidents with a severity (each id once)."""
    rows = one_per_key(read_accidents(spark, data_dir).select("ID", "Severity")).where(F.col("Severity").isNotNull())
    counts = rows.groupBy("Severity").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    from pyspark.sql import Window

    # One row per class: a class-sized window.
    whole = Window.partitionBy()
    return counts.select(
        "Severity", "rows",
        (F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))).alias("weight"),
    )


# ------------------------------------------------------------------ dashboard


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.dashboard_overview(read_accidents(spark, data_dir))


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's base table; saved once, as each of its tests reads it."""
    key = input_fingerprint(spark, table_path(data_dir, "accidents"))
    return stage(spark, "profile", key, lambda: eda.profile_extract(read_accidents(spark, data_dir)))


def field_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.field_guide(read_table(spark, data_dir, "field_catalogue"), read_accidents(spark, data_dir))


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypothesis tests of every catalogued field against the severe flag, strongest first."""
    return dashboard.feature_screen(profile_extract(spark, data_dir), read_table(spark, data_dir, "field_catalogue"))


def signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.signal_ranking(feature_screen(spark, data_dir))


def significance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.significance_counts(feature_screen(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pca_variance(profile_extract(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.density_grid(read_accidents(spark, data_dir))


def state_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.severity_crosstab(read_accidents(spark, data_dir))


# ------------------------------------------------------------ feature reports


def counts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.counts_by_time(Preparation(spark, data_dir).features_full())


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.weekday_weekend_profile(Preparation(spark, data_dir).features())


def mean_severity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.mean_severity_by_period(Preparation(spark, data_dir).features_full())


def mean_severity_by_road_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.mean_severity_by_flag(Preparation(spark, data_dir).features())


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.top_values(Preparation(spark, data_dir).features(), "State")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.top_values(Preparation(spark, data_dir).features(), "City")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.histogram(Preparation(spark, data_dir).features(), "duration_min", 50)


# -------------------------------------------------------------------- reports


def master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReportingExtract(spark, data_dir).extract()


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counts_by_hour(master_extract(spark, data_dir))


def counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counts_by_month(master_extract(spark, data_dir))


def hour_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_by_severity(master_extract(spark, data_dir))


def weather_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_by_severity(master_extract(spark, data_dir))


def daynight_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daynight_by_severity(master_extract(spark, data_dir))


def source_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_by_severity(master_extract(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_summary(master_extract(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_correlation(master_extract(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.map_sample(master_extract(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = master_extract(spark, data_dir)
    return reports.export_reports(spark, extract, reports.new_report_folder(spark))


# ---------------------------------------------------------------------- roads


def road_risk(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return roads.road_table(spark, data_dir, refresh)


def road_filter(spark: SparkSession, data_dir: str, states: list[str] | None = None, min_count: int = 1) -> DataFrame:
    return roads.filter_roads(road_risk(spark, data_dir), states, min_count)


def top_roads(spark: SparkSession, data_dir: str, states: list[str] | None = None, min_count: int = 10,
              metric: str = "Weighted_Danger") -> DataFrame:
    return roads.top_roads(roads.filter_roads(road_risk(spark, data_dir), states, min_count), metric)


def ranked_road_export(spark: SparkSession, data_dir: str, states: list[str] | None = None, min_count: int = 1,
                       metric: str = "Weighted_Danger") -> DataFrame:
    filtered = roads.filter_roads(road_risk(spark, data_dir), states, min_count)
    return roads.export_ranked(filtered, roads.new_export_path(spark), metric)


def road_summary_strip(spark: SparkSession, data_dir: str, states: list[str] | None = None, min_count: int = 10,
                       metric: str = "Weighted_Danger") -> DataFrame:
    return roads.road_summary(roads.filter_roads(road_risk(spark, data_dir), states, min_count), metric)


def road_map_layer(spark: SparkSession, data_dir: str, states: list[str] | None = None, min_count: int = 10,
                   metric: str = "Weighted_Danger") -> DataFrame:
    return roads.map_layer(roads.filter_roads(road_risk(spark, data_dir), states, min_count), metric)


# ------------------------------------------------------------------ sampling


def stratified_sample_job(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    rows = Preparation(spark, data_dir).features().select("ID", "Severity")
    return stratified_sample(rows, "Severity", "ID", n)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Preparation(spark, data_dir).features().select("ID", "Severity")
    return stratified_split(rows, "Severity", "ID")


def upsample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stratified_split_job(spark, data_dir).where(F.col("split") == "train")
    return upsample(train, "Severity", "ID")


# ------------------------------------------------------------------ encoding


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes of the six text model features, saved beside the models for scoring."""
    from crashlens.plans.modeling import saved_lookup

    return saved_lookup(spark, Preparation(spark, data_dir))


def prepare_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import model_table

    return model_table(spark, Preparation(spark, data_dir))


def standard_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.schema import MODEL_FEATURES

    return scaler_stats(prepare_model_table(spark, data_dir), MODEL_FEATURES)


# ------------------------------------------------------------------ evaluation


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_predictions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(_predictions(spark, data_dir), "run_id", "Severity", "predicted_severity",
                              SEVERITY_CLASSES)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_metrics(_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_predictions(spark, data_dir))


def severe_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_curve(_predictions(spark, data_dir))


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.evaluate_by_segment(_predictions(spark, data_dir), read_accidents(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out F1 per run beside its logged training time and sample size; the best run marked."""
    scores = M.per_class_f1(_predictions(spark, data_dir), SEVERITY_CLASSES)
    runs = read_table(spark, data_dir, "model_runs").select(
        "run_id", "run_name", "started_at",
        registry.metric_value("train_time_sec").alias("train_time_sec"),
        registry.metric_value("sample_size").alias("sample_size"),
    )
    joined = scores.join(runs, "run_id", "left")
    from pyspark.sql import Window

    # One row per evaluated run: a run-sized window.
    w = Window.orderBy(F.desc_nulls_last("weighted_f1"), F.asc_nulls_last("started_at"), F.asc("run_id"))
    return joined.select(
        "run_id", "run_name", "weighted_f1", *[f"f1_severity_{k}" for k in SEVERITY_CLASSES],
        "train_time_sec", "sample_size", (F.row_number().over(w) == 1).alias("is_best"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.leaderboard(read_table(spark, data_dir, "model_runs"))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best run when its weighted F1 reaches 0.75; the updated registry is written as a new version."""
    runs = read_table(spark, data_dir, "model_runs")
    reg = read_table(spark, data_dir, "model_registry")
    promoted = registry.promotion(runs, reg)
    saved = spark.read.parquet(registry.write_table(promoted, spark, "promotions"))
    registry.write_table(registry.registry_after(reg, saved), spark, "model_registry")
    return saved



# -------------------------------------------------------------------- models


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import training_report

    return training_report(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import training_report

    return training_report(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import training_report

    return training_report(spark, data_dir, "boosted_trees")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import training_report

    return training_report(spark, data_dir, "mlp")


def tune_severity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import tune_all

    return tune_all(spark, data_dir)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import retrain_and_promote as retrain

    return retrain(spark, data_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import feature_importance as importance

    return importance(spark, data_dir)


# ------------------------------------------------------------------- scoring


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.scoring import validate_requests as validate

    return validate(read_table(spark, data_dir, "score_requests"))


def apply_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.modeling import saved_lookup
    from crashlens.plans.scoring import apply_encoders as encode
    from crashlens.plans.scoring import validate_requests as validate

    # Written first: filtering would otherwise copy the checks of all fields into one huge expression.
    shared_root(spark)
    valid = validate(read_table(spark, data_dir, "score_requests")).checkpoint().where(F.col("valid"))
    return encode(valid, saved_lookup(spark, Preparation(spark, data_dir)))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved boosted-tree model; predictions are written to a table."""
    from crashlens.plans.scoring import score_requests, serving_model
    from crashlens.sources.workspace import new_attempt, work_path

    model, lookup, _ = serving_model(spark, data_dir)
    out = new_attempt(work_path(spark, "predictions", "batch"))
    score_requests(read_table(spark, data_dir, "score_requests"), model, lookup).write.parquet(out)
    return spark.read.parquet(out)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.streaming.scoring import run_scoring_stream

    return run_scoring_stream(spark, data_dir)


def score_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity that the saved boosted-tree model expects of every raw incident; written to a table."""
    from crashlens.plans.scoring import score_incidents as score
    from crashlens.plans.scoring import serving_model
    from crashlens.sources.workspace import new_attempt, work_path

    model, lookup, path = serving_model(spark, data_dir)
    fills = {r["column"]: r["value"] for r in spark.read.parquet(f"{path}/fill_values").collect()}
    out = new_attempt(work_path(spark, "predictions", "incidents"))
    score(read_accidents(spark, data_dir), model, lookup, fills).write.parquet(out)
    return spark.read.parquet(out)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.scoring import save_reload_check

    return save_reload_check(spark, data_dir)


def road_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.streaming.roads import run_road_stream

    return run_road_stream(spark, data_dir)


def severe_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.baseline import baseline_report

    return baseline_report(spark, data_dir)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.baseline import yearly_backtest as backtest

    return backtest(read_accidents(spark, data_dir))


def grouped_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.plans.baseline import grouped_importance as grouped

    return grouped(spark, data_dir)
