"""Severity models: label codes, the model table, training, evaluation and saving.

Every learner follows the same path: a class-stratified sample of the
prepared rows, a stratified 80/20 split (test size rounded up), class weights
``n / (4 n_class)`` from the training rows, a grid search scored by mean
weighted F1 over stratified folds, a refit on all training rows, and scores on
the test rows. Labels 1-4 are modelled as 0-3.

Learnt state is saved together: the fitted model (a ``PipelineModel``, whose first
stages hold any scaling, or one of the library's own models), the label-code lookup and the feature order. Runs
are logged to the run table with their parameters and metrics, and test-set
predictions are written with the run id.

Boosted trees come from ``crashlens.operators.boosting``: hundreds of rounds take
Spark ML's learner several jobs for each tree level. Their leaf limits of 31 and 63
are depth limits of 5 and 6. Random forests come from ``crashlens.operators.forest``,
which grows a fold's forest once for all sizes that are tried. The neural network comes from
``crashlens.operators.perceptron``: Spark ML's has neither mini-batches nor early stopping.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import metrics as M
from crashlens.operators.boosting import ROWS_AT_ONCE, ROWS_PER_PART, BoostedTrees, Growth, bin_edges, fit_boosted_trees
from crashlens.operators.encoding import encode_columns, label_lookup, scaler_stats
from crashlens.operators.forest import Forest, Planting, fit_forest
from crashlens.operators.perceptron import Perceptron, Training, fit_perceptron, fit_scale
from crashlens.operators.sampling import class_counts, fold_column, stratified_sample, stratified_split, upsample
from crashlens.plans.prepare import Preparation
from crashlens.plans.registry import Ledger, leaderboard, log_run, standings
from crashlens.schema import MODEL_FEATURES, MODEL_TEXT_COLUMNS, SEVERITY_CLASSES
from crashlens.sources.tables import table_path, write_csv
from crashlens.sources.workspace import input_fingerprint, latest_complete, new_attempt, path_exists, stage, work_path

RESULT_SCHEMA = (
    "model string, best_params string, cv_weighted_f1 double, weighted_f1 double, f1_severity_1 double, "
    "f1_severity_2 double, f1_severity_3 double, f1_severity_4 double, sample_rows bigint, train_rows bigint, "
    "test_rows bigint, train_time_sec double, run_id string, model_path string"
)
RESULT_COLUMNS = [
    "model", "best_params", "cv_weighted_f1", "weighted_f1", "f1_severity_1", "f1_severity_2", "f1_severity_3",
    "f1_severity_4", "sample_rows", "train_rows", "test_rows", "train_time_sec",
]


# ----------------------------------------------------------------- tables


def saved_lookup(spark: SparkSession, prep: Preparation) -> DataFrame:
    """Label codes of the six text features over the prepared rows, saved per text column."""
    return stage(spark, "label_lookup", prep.key,
                 lambda: label_lookup(prep.features(), MODEL_TEXT_COLUMNS), partition_by=["column"]).select(
        "column", "label", F.col("code").cast("int").alias("code"))


def model_rows(spark: SparkSession, prep: Preparation) -> DataFrame:
    """Encoded prepared rows: ``ID``, the 37 features in model order, ``Severity``."""
    def build():
        feats = prep.features()
        enc = encode_columns(feats, saved_lookup(spark, prep), MODEL_TEXT_COLUMNS)
        return enc.select("ID", *MODEL_FEATURES, "Severity")

    return stage(spark, "model_rows", prep.key, build)


def model_table(spark: SparkSession, prep: Preparation) -> DataFrame:
    """The 37-feature training table with Severity last; also written once as header CSV."""
    table = model_rows(spark, prep).drop("ID")
    base = work_path(spark, "stages", "model_table_csv", prep.key)
    if latest_complete(spark, base) is None:
        write_csv(table, new_attempt(base))
    return table


# ---------------------------------------------------------------- learners


def _population_scaler(train: DataFrame, columns: list[str]) -> SQLTransformer:
    """Standardise with the training mean and population deviation (0 where the deviation is 0).

    The learnt constants live in the transformer's statement, so they are
    saved and reloaded with the pipeline.
    """
    stats = {r["feature"]: (r["mean"], r["std"]) for r in scaler_stats(train, columns).collect()}
    exprs = []
    for c in columns:
        m, s = stats[c]
        m = 0.0 if m is None else float(m)
        if not s:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `{c}_z`")
        else:
            exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({float(s)!r}) AS `{c}_z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _assembler(scaled: bool = False) -> VectorAssembler:
    cols = [f"{c}_z" for c in MODEL_FEATURES] if scaled else MODEL_FEATURES
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


LEARNERS = {
    "logistic_regression": {"folds": 3, "run_name": "LogisticRegression", "type": "logistic"},
    "random_forest": {"folds": 3, "run_name": "RandomForest", "type": "forest"},
    "boosted_trees": {"folds": 2, "run_name": "BoostedTrees", "type": "boosting"},
    "mlp": {"folds": 0, "run_name": "MLP", "type": "neural_network"},
}


def boosting_candidates(rounds: int = 200) -> dict[str, Growth]:
    """The learning rates and tree sizes to choose from, by their description."""
    return {
        f"learning_rate={rate}, num_leaves={leaves} (max_depth={depth})": Growth(rounds, rate, depth)
        for rate in (0.05, 0.1) for leaves, depth in ((31, 5), (63, 6))
    }


def _tune_boosting(
    folded: DataFrame, n_train: int, folds: int, rounds: int, evaluator: MulticlassClassificationEvaluator
) -> tuple[BoostedTrees, str, float | None]:
    """The candidate with the best mean score over the folds, refitted to all rows; its description and score.

    Without folds, the last candidate and no score.
    """
    edges = bin_edges(folded, MODEL_FEATURES)
    candidates = boosting_candidates(rounds)

    def fit(rows: DataFrame, n: int, how: Growth) -> BoostedTrees:
        parts = 1 if n <= ROWS_AT_ONCE else 1 + n // ROWS_PER_PART
        return fit_boosted_trees(rows, MODEL_FEATURES, edges, len(SEVERITY_CLASSES), how, parts)

    def score(trial: tuple[str, int]) -> float:
        label, fold = trial
        model = fit(folded.where(F.col("fold") != fold), n_train * (folds - 1) // folds, candidates[label])
        return evaluator.evaluate(model.transform(folded.where(F.col("fold") == fold)))

    if not folds:
        last = list(candidates)[-1]
        return fit(folded, n_train, candidates[last]), last, None
    trials = [(label, fold) for label in candidates for fold in range(folds)]
    with ThreadPoolExecutor(len(trials)) as pool:
        scores = dict(zip(trials, pool.map(score, trials)))
    means = {label: sum(scores[label, fold] for fold in range(folds)) / folds for label in candidates}
    best = max(means, key=means.get)
    return fit(folded, n_train, candidates[best]), best, means[best]


def _tune_forest(
    folded: DataFrame, counts: dict[int, int], folds: int, evaluator: MulticlassClassificationEvaluator
) -> tuple[Forest, str, float | None]:
    """The size with the best mean score over the folds, fitted to all rows; its description and score.

    A forest of fewer trees and levels is part of the largest one, so each fold grows one forest
    for all sizes. Without folds, the largest size and no score.
    """
    n = sum(counts.values())
    weights = [n / (len(SEVERITY_CLASSES) * counts[k]) if counts.get(k) else 1.0 for k in SEVERITY_CLASSES]
    sizes = {f"n_estimators={t}, max_depth={d}": (t, d) for t in (100, 200) for d in (10, 15)}

    def fit(rows: DataFrame, n_rows: int, trees: int = 200, depth: int = 15) -> Forest:
        return fit_forest(rows, MODEL_FEATURES, weights, Planting(trees, depth), n_rows)

    def score(fold: int) -> list[float]:
        largest = fit(folded.where(F.col("fold") != fold), n * (folds - 1) // folds)
        held_out = folded.where(F.col("fold") == fold)
        return [evaluator.evaluate(largest.part(*size).transform(held_out)) for size in sizes.values()]

    if not folds:
        return fit(folded, n), list(sizes)[-1], None
    with ThreadPoolExecutor(folds) as pool:
        means = {size: sum(s) / folds for size, s in zip(sizes, zip(*pool.map(score, range(folds))))}
    best = max(means, key=means.get)
    return fit(folded, n, *sizes[best]), best, means[best]


def _train_network(train: DataFrame, counts: dict[int, int]) -> tuple[Perceptron, str]:
    """The network trained on equally many rows of every class, and its description."""
    how = Training()
    draws = upsample(train.select("ID", "Severity"), "Severity", "ID").select("ID", "draw")
    rows = draws.join(train, "ID").withColumn("label", F.col("Severity") - 1)
    n_rows = max(counts.values(), default=0) * len(counts)
    model = fit_perceptron(rows, MODEL_FEATURES, len(SEVERITY_CLASSES), fit_scale(train, MODEL_FEATURES), how, n_rows, "ID", "draw")
    return model, f"hidden_layers={how.hidden}, learning_rate={how.rate}, max_epochs={how.epochs}, epochs={len(model.accuracy)}"


def _estimator(name: str, train: DataFrame, n_train: int):
    """The pipeline, the parameter grid and its descriptions, of a learner of Spark ML."""
    if name == "logistic_regression":
        lr = LogisticRegression(family="multinomial", elasticNetParam=0.0, maxIter=500, standardization=False,
                                weightCol="weight", labelCol="label")
        pipe = Pipeline(stages=[_population_scaler(train, MODEL_FEATURES), _assembler(scaled=True), lr])
        grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n_train) for c in (0.1, 1.0)]).build()
        labels = [f"C={c}" for c in (0.1, 1.0)]
        return pipe, grid, labels
    raise ValueError(f"unknown learner {name}")


def _with_weights(df: DataFrame, counts: dict) -> DataFrame:
    n = sum(counts.values())
    w = F.lit(1.0)
    for k, c in counts.items():
        w = F.when(F.col("Severity") == F.lit(k), F.lit(n / (len(SEVERITY_CLASSES) * c))).otherwise(w)
    return df.withColumns({"weight": w, "label": (F.col("Severity") - 1).cast("double")})


def _severe_score() -> F.Column:
    """P(severity 3 or 4)."""
    p = vector_to_array(F.col("probability"))
    return p[2] + p[3]


def training_split(spark: SparkSession, prep: Preparation, sample_rows: int | None = None) -> DataFrame:
    """The prepared rows, or a sample of them, marked as ``train`` or ``test``; saved on first use."""
    def build():
        rows = model_rows(spark, prep)
        rows = stratified_sample(rows, "Severity", "ID", sample_rows) if sample_rows else rows
        return stratified_split(rows, "Severity", "ID")

    return stage(spark, f"split_{sample_rows or 'all'}", prep.key, build)


def training_parts(n_rows: int, cores: int) -> int:
    """Into how many parts training rows are dealt.

    Training passes over them hundreds of times, and each pass starts a task for every part. So
    there is one for each core, fewer for few rows, and more only where parts would exceed 500,000 rows.
    """
    return min(1 + n_rows // 25_000, cores * (1 + n_rows // (500_000 * cores)))


def train_severity_model(
    spark: SparkSession, data_dir: str, name: str, sample_rows: int | None = None, rounds: int = 200,
    tuned: bool = True, run_name: str | None = None, run_folder: str = "runs",
) -> dict:
    """Sample, split, tune, refit, evaluate, save and log one learner; returns the result row as a dict.

    All rows take part, or a class-stratified sample of ``sample_rows``; ``rounds`` is for boosting.
    Unless ``tuned``, the last of the learner's candidates is fitted without trying the others.
    """
    cfg = LEARNERS[name] | ({} if tuned else {"folds": 0})
    prep = Preparation(spark, data_dir)
    split = training_split(spark, prep, sample_rows)
    sample_rows = split.count()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    counts = class_counts(train, "Severity")
    n_train = sum(counts.values())
    started = time.time()
    fit_rows = _with_weights(train, counts)
    evaluator = MulticlassClassificationEvaluator(metricName="f1", labelCol="label")
    cv_score = None
    if name != "mlp":
        parts = training_parts(n_train, spark.sparkContext.defaultParallelism)
        fit_rows = fold_column(fit_rows, "Severity", "ID", cfg["folds"] or 1).repartition(parts, "ID").persist()
    if name == "mlp":
        model, chosen = _train_network(train, counts)
    elif name == "boosted_trees":
        model, chosen, cv_score = _tune_boosting(fit_rows, n_train, cfg["folds"], rounds, evaluator)
    elif name == "random_forest":
        model, chosen, cv_score = _tune_forest(fit_rows, counts, cfg["folds"], evaluator)
    else:
        pipe, grid, labels = _estimator(name, train, n_train)
        best = len(grid) - 1
        if cfg["folds"]:
            cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold",
                                numFolds=cfg["folds"], parallelism=4, seed=42)
            cv_model = cv.fit(fit_rows)
            best = max(range(len(grid)), key=lambda i: cv_model.avgMetrics[i])
            cv_score, model = float(cv_model.avgMetrics[best]), cv_model.bestModel
        else:
            model = pipe.fit(fit_rows, grid[best] or None)
        chosen = labels[best]
    fit_rows.unpersist()
    elapsed = time.time() - started
    pred = model.transform(_with_weights(test, counts))
    pred = pred.select(
        "ID", "Severity", (F.col("prediction") + 1).cast("int").alias("predicted_severity"),
        _severe_score().alias("prob_severe"),
    )
    model_path = new_attempt(work_path(spark, "models", name))
    save_model(spark, model, model_path, saved_lookup(spark, prep))
    fills = [(c, v) for c, v in prep.fill_values().items()]
    spark.createDataFrame(fills, "column string, value double").coalesce(1).write.parquet(f"{model_path}/fill_values")
    scores = M.per_class_f1(pred.withColumn("run_id", F.lit("x")), SEVERITY_CLASSES).first()
    metrics = {"weighted_f1": scores["weighted_f1"], "train_time_sec": elapsed, "sample_size": float(sample_rows)}
    metrics.update({f"f1_severity_{k}": scores[f"f1_severity_{k}"] for k in SEVERITY_CLASSES})
    run_id = log_run(spark, run_name or cfg["run_name"], cfg["type"], {"params": chosen, "cv_folds": str(cfg["folds"])},
                     metrics, model_path, started=started, folder=run_folder)
    pred.select(F.lit(run_id).alias("run_id"), "*").write.parquet(work_path(spark, "tracking", "test_predictions",
                                                                           run_id))
    if name == "boosted_trees":
        save_importances(spark, model, model_path)
    return {
        "model": name, "best_params": chosen, "cv_weighted_f1": cv_score,
        "weighted_f1": scores["weighted_f1"],
        **{f"f1_severity_{k}": scores[f"f1_severity_{k}"] for k in SEVERITY_CLASSES},
        "sample_rows": sample_rows, "train_rows": n_train, "test_rows": sample_rows - n_train,
        "train_time_sec": elapsed, "run_id": run_id, "model_path": model_path,
    }


def trained(spark: SparkSession, data_dir: str, name: str, refresh: bool = False) -> DataFrame:
    """The saved training result of a learner for this input, training it on first use."""
    prep_key = Preparation(spark, data_dir).key

    def build():
        r = train_severity_model(spark, data_dir, name)
        return spark.createDataFrame([tuple(r[c.split()[0]] for c in RESULT_SCHEMA.split(", "))], RESULT_SCHEMA)

    return stage(spark, f"fitted_{name}", prep_key, build, refresh=refresh)


def training_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return trained(spark, data_dir, name).select(*RESULT_COLUMNS)


def tune_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four learners side by side; the best weighted F1 marked (ties to the first listed)."""
    training_split(spark, Preparation(spark, data_dir))  # saved once, before the learners need it
    with ThreadPoolExecutor(len(LEARNERS)) as pool:
        results = list(pool.map(lambda name: trained(spark, data_dir, name).first(), LEARNERS))
    best_i = max(range(len(results)), key=lambda i: (results[i]["weighted_f1"] or -1.0, -i))
    rows = [(r["model"], r["weighted_f1"], r["f1_severity_1"], r["f1_severity_2"], r["f1_severity_3"],
             r["f1_severity_4"], r["train_time_sec"], r["sample_rows"], i == best_i) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "model string, weighted_f1 double, f1_severity_1 double, f1_severity_2 double, "
                                       "f1_severity_3 double, f1_severity_4 double, train_time_sec double, "
                                       "sample_rows bigint, is_best boolean")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, model_name: str = "accident-severity-model", threshold: float = 0.75, rounds: int = 200
) -> DataFrame:
    """Train the four learners anew, log the runs beside the folder's earlier ones, and register the best run.

    The best of all runs becomes the model's next version, with the alias ``production``, if
    its weighted F1 is at least ``threshold``; otherwise the registry stays as it is. The next
    call goes on from this one's runs and versions. Returns the leaderboard, with each run's version.
    """
    tables = [table_path(data_dir, name) for name in ("model_runs", "model_registry")]
    ledger = Ledger(spark, *map(spark.read.parquet, tables), input_fingerprint(spark, *tables))
    training_split(spark, Preparation(spark, data_dir))  # saved once, before the learners need it

    def train(name: str) -> str:
        return train_severity_model(spark, data_dir, name, rounds=rounds, tuned=False, run_name=name, run_folder=ledger.run_folder)["run_id"]

    with ThreadPoolExecutor(len(LEARNERS)) as pool:
        new = list(pool.map(train, LEARNERS))
    best = leaderboard(ledger.runs()).where("rank = 1").first()
    if best and best["weighted_f1"] is not None and best["weighted_f1"] >= threshold:
        ledger.register(model_name, best["run_id"])
    return standings(ledger.runs(), ledger.registry(), new, model_name)


# ------------------------------------------------------------ persistence


#: The folder in which each of the library's own models is saved; Spark ML's go to ``pipeline``.
OWN_MODELS = {"trees": BoostedTrees, "forest": Forest, "network": Perceptron}


def save_model(spark: SparkSession, model: PipelineModel | BoostedTrees | Forest | Perceptron, path: str, lookup: DataFrame) -> None:
    """Save the fitted model with its label lookup and feature order."""
    own = next((folder for folder, kind in OWN_MODELS.items() if isinstance(model, kind)), None)
    if own:
        model.save(spark, f"{path}/{own}")
    else:
        model.write().save(f"{path}/pipeline")
    lookup.write.parquet(f"{path}/lookup")
    spark.createDataFrame([(json.dumps(MODEL_FEATURES),)], "feature_order string").write.parquet(f"{path}/order")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel | BoostedTrees | Forest | Perceptron, DataFrame, list[str]]:
    own = next((folder for folder in OWN_MODELS if path_exists(spark, f"{path}/{folder}")), None)
    model = OWN_MODELS[own].load(spark, f"{path}/{own}") if own else PipelineModel.load(f"{path}/pipeline")
    lookup = spark.read.parquet(f"{path}/lookup")
    order = json.loads(spark.read.parquet(f"{path}/order").first()["feature_order"])
    return model, lookup, order


def save_importances(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Each feature's share of the splits' gain, averaged over the classes' trees."""
    shares = model.gain / (model.gain.sum(axis=1, keepdims=True) + 1e-300)
    total = shares.sum() or 1.0
    rows = [(f, float(s / total)) for f, s in zip(MODEL_FEATURES, shares.sum(axis=0))]
    spark.createDataFrame(rows, "feature string, importance double").write.parquet(f"{path}/importances")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most important features of the boosted-tree model, rank 1 largest, ties by name."""
    from crashlens.operators.ranking import top_n

    path = trained(spark, data_dir, "boosted_trees").first()["model_path"]
    imp = spark.read.parquet(f"{path}/importances")
    return top_n(imp, [F.desc("importance"), F.asc("feature")], top).select("rank", "feature", "importance")
