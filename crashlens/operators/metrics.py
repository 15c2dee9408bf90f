"""Classifier evaluation over any table of labels and predictions, grouped by run.

All metrics derive from per-run confusion counts, one small aggregation of
the prediction table. A zero denominator gives 0, as scikit-learn reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame, run: str, actual: str, predicted: str, classes: list[int]) -> DataFrame:
    """Rows per (run, actual, predicted), zero-filled over ``classes`` for every run present."""
    counts = pred.groupBy(run, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in classes for p in classes])
    full = pred.select(run).distinct().select(run, F.explode(grid).alias("g")).select(run, "g.actual", "g.predicted")
    return full.join(counts, [run, "actual", "predicted"], "left").select(
        run, "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(pred: DataFrame, run: str = "run_id", actual: str = "Severity",
                          predicted: str = "predicted_severity") -> DataFrame:
    """Per run: precision, recall, F1, support per class present, plus macro and weighted averages and accuracy."""
    per_actual = pred.groupBy(run, F.col(actual).alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col(actual) == F.col(predicted)).alias("tp")
    )
    per_pred = pred.groupBy(run, F.col(predicted).alias("label")).agg(F.count(F.lit(1)).alias("npred"))
    per_class = per_actual.join(per_pred, [run, "label"], "full").fillna(0, subset=["support", "tp", "npred"])
    per_class = per_class.where(F.col("label").isNotNull())
    prec = _ratio(F.col("tp"), F.col("npred"))
    rec = _ratio(F.col("tp"), F.col("support"))
    cls = per_class.select(
        run, F.col("label").cast("string").alias("label"), prec.alias("precision"), rec.alias("recall"),
        F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)).alias("f1"),
        F.col("support").cast("bigint").alias("support"), F.col("tp"),
    )
    totals = cls.groupBy(run).agg(
        F.sum("support").alias("_rows"), F.sum("tp").alias("_tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    avgs = totals.select(
        run, F.explode(F.array(
            F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                     F.col("mf").alias("f1")),
            F.struct(F.lit("weighted avg").alias("label"), (F.col("wp") / F.col("_rows")).alias("precision"),
                     (F.col("wr") / F.col("_rows")).alias("recall"), (F.col("wf") / F.col("_rows")).alias("f1")),
        )).alias("a"), F.col("_rows").cast("bigint").alias("support")
    ).select(run, "a.label", "a.precision", "a.recall", "a.f1", "support")
    acc = totals.select(run, (F.col("_tp") / F.col("_rows")).alias("accuracy"))
    return cls.drop("tp").unionByName(avgs).join(acc, run)


def binary_metrics(pred: DataFrame, run: str = "run_id", actual: str = "Severity",
                   predicted: str = "predicted_severity", threshold: int = 3) -> DataFrame:
    """Severe (>= threshold) against mild: accuracy, precision, recall, F1 and the four counts per run."""
    a, p = F.col(actual) >= threshold, F.col(predicted) >= threshold
    c = pred.groupBy(run).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(a & p).cast("bigint").alias("tp"), F.count_if(~a & p).cast("bigint").alias("fp"),
        F.count_if(a & ~p).cast("bigint").alias("fn"), F.count_if(~a & ~p).cast("bigint").alias("tn"),
    )
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        run, "rows", _ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"),
        F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)).alias("f1"), "tp", "fp", "fn", "tn",
    )


def threshold_curve(pred: DataFrame, run: str = "run_id", label: str = "Severity", score: str = "prob_severe",
                    threshold: int = 3, ranges: int = 4096) -> DataFrame:
    """Precision, recall and F1 of each run at every distinct score from 0 to 1, the best F1 marked (ties to the highest).

    Counts accumulate within each of ``ranges`` ranges of scores, on top of the
    totals of the ranges above, so no task orders all scores of a run.
    """
    severe = F.col(label) >= threshold
    by_score = pred.groupBy(run, F.col(score).alias("threshold")).agg(
        F.count_if(severe).alias("_p"), F.count_if(~severe).alias("_n")
    ).withColumn("_range", F.floor(F.col("threshold") * ranges))
    above = Window.partitionBy(run).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = by_score.groupBy(run, "_range").agg(F.sum("_p").alias("_tp"), F.sum("_n").alias("_fp")).select(
        run, "_range", F.coalesce(F.sum("_tp").over(above), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum("_fp").over(above), F.lit(0)).alias("_fp"), F.sum("_tp").over(Window.partitionBy(run)).alias("_severe"),
    )
    within = Window.partitionBy(run, "_range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    counted = by_score.join(totals, [run, "_range"]).select(
        run, "threshold", (F.col("_tp") + F.sum("_p").over(within)).alias("tp"),
        (F.col("_fp") + F.sum("_n").over(within)).alias("fp"), "_severe",
    )
    called = F.col("tp") + F.col("fp")
    curve = counted.select(
        run, "threshold", "tp", "fp", _ratio(F.col("tp"), called).alias("precision"),
        _ratio(F.col("tp"), F.col("_severe")).alias("recall"), (2 * F.col("tp") / (called + F.col("_severe"))).alias("f1"),
    )
    best = curve.groupBy(run).agg(F.max(F.struct("f1", "threshold"))["threshold"].alias("_best"))
    return curve.join(best, run).select(*curve.columns, (F.col("threshold") == F.col("_best")).alias("is_best"))


THRESHOLD_CURVE_SQL = """
WITH counts AS (
    SELECT run_id, prob_severe AS threshold, count(*) FILTER (Severity >= 3) AS p, count(*) FILTER (Severity < 3) AS n
    FROM test_predictions GROUP BY ALL
), sums AS (
    SELECT run_id, threshold, CAST(sum(p) OVER above AS BIGINT) AS tp, CAST(sum(n) OVER above AS BIGINT) AS fp,
           sum(p) OVER (PARTITION BY run_id) AS s
    FROM counts WINDOW above AS (PARTITION BY run_id ORDER BY threshold DESC)
), curve AS (
    SELECT run_id, threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN s = 0 THEN 0 ELSE tp / s END AS recall,
           2 * tp / (tp + fp + s) AS f1
    FROM sums
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM curve
"""


def roc_auc(pred: DataFrame, run: str = "run_id", label: str = "Severity", score: str = "prob_severe",
            threshold: int = 3, ranges: int = 4096) -> DataFrame:
    """Exact ROC AUC per run: share of (positive, negative) pairs ranked correctly, ties counting half.

    Rows are first reduced to counts per (run, distinct score). The negatives below each
    score are those of the lower ones of ``ranges`` ranges of scores and the lower scores
    of its own range, so no task orders all scores of a run, and no pair is ever made.
    """
    pos = F.col(label) >= threshold
    by_score = pred.groupBy(run, score).agg(
        F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n")
    ).withColumn("_range", F.coalesce(F.floor(F.col(score) * ranges), F.lit(-1)))  # null scores come first
    lower = Window.partitionBy(run).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = by_score.groupBy(run, "_range").agg(F.sum("_n").alias("_own")).select(run, "_range", F.coalesce(F.sum("_own").over(lower), F.lit(0)).alias("_lower"))
    below = Window.partitionBy(run, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = by_score.join(totals, [run, "_range"]).withColumn("_nbelow", F.col("_lower") + F.coalesce(F.sum("_n").over(below), F.lit(0)))
    agg = with_below.groupBy(run).agg(
        F.sum("_p").cast("bigint").alias("positives"),
        F.sum("_n").cast("bigint").alias("negatives"),
        F.sum(F.col("_p") * (F.col("_nbelow") + 0.5 * F.col("_n"))).alias("_u"),
    )
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        run, "positives", "negatives",
        F.when(ok, F.col("_u") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def per_class_f1(pred: DataFrame, classes: list[int], run: str = "run_id", actual: str = "Severity",
                 predicted: str = "predicted_severity") -> DataFrame:
    """Wide per-run table: weighted F1 and the F1 of each class in ``classes`` (0 when absent)."""
    rep = classification_report(pred, run, actual, predicted)
    aggs = [F.max(F.when(F.col("label") == "weighted avg", F.col("f1"))).alias("weighted_f1")]
    aggs += [F.coalesce(F.max(F.when(F.col("label") == str(k), F.col("f1"))), F.lit(0.0)).alias(f"f1_severity_{k}")
             for k in classes]
    return rep.groupBy(run).agg(*aggs)


# Reference SQL (DuckDB): zero-filled confusion counts per run over classes 1-4.
CONFUSION_MATRIX_SQL = r"""
WITH grid AS (SELECT r.run_id, a.actual, p.predicted
              FROM (SELECT DISTINCT run_id FROM test_predictions) r,
                   (SELECT unnest([1, 2, 3, 4]) AS actual) a, (SELECT unnest([1, 2, 3, 4]) AS predicted) p),
     c AS (SELECT run_id, Severity AS actual, predicted_severity AS predicted, count(*) AS n
           FROM test_predictions GROUP BY ALL)
SELECT g.run_id, g.actual, g.predicted, coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN c USING (run_id, actual, predicted)
"""

# Reference SQL (DuckDB): severe-versus-mild scores per run.
BINARY_METRICS_SQL = r"""
WITH c AS (
  SELECT run_id, count(*) AS rows,
         count(*) FILTER (WHERE Severity >= 3 AND predicted_severity >= 3) AS tp,
         count(*) FILTER (WHERE Severity < 3 AND predicted_severity >= 3) AS fp,
         count(*) FILTER (WHERE Severity >= 3 AND predicted_severity < 3) AS fn,
         count(*) FILTER (WHERE Severity < 3 AND predicted_severity < 3) AS tn
  FROM test_predictions GROUP BY run_id
), r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM c
)
SELECT run_id, rows, (tp + tn) / rows AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, tp, fp, fn, tn
FROM r
"""

# Reference SQL (DuckDB): exact ROC AUC per run by pair counting over distinct scores.
ROC_AUC_SQL = r"""
WITH s AS (
  SELECT run_id, prob_severe, count(*) FILTER (WHERE Severity >= 3) AS p, count(*) FILTER (WHERE Severity < 3) AS n
  FROM test_predictions GROUP BY run_id, prob_severe
), c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY prob_severe
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM s
)
SELECT run_id, sum(p) AS positives, sum(n) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + 0.5 * n)) / (sum(p) * sum(n)) END AS roc_auc
FROM c GROUP BY run_id
"""
