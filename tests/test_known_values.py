"""Operators on small rows built here, with answers worked out by hand."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.functions.calendar import day_name, month_name, part_of_day, time_bin, weekday_index
from crashlens.functions.columns import minutes_between, parse_time, stable_hash, strip_edges
from crashlens.operators import metrics as M
from crashlens.operators.quantiles import exact_quantiles
from crashlens.operators.ranking import global_rank, index_within_group
from crashlens.operators.sampling import largest_remainder_quotas, select_by_quota, stratified_sample, stratified_split, upsample
from crashlens.operators.stats import chi_square_table, pairwise_correlation, two_proportion_z, welch_from_moments
from crashlens.plans.prepare import Preparation, null_out_of_range, stage_summary
from crashlens.plans.registry import promotion
from crashlens.plans.roads import aggregate_roads


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_out_of_range_values_become_null(spark):
    df = spark.createDataFrame([(-81.0, -1.0), (-80.0, 200.0), (140.0, 201.0), (141.0, None)],
                               "Temperature_F double, Wind_Speed_mph double")
    out = null_out_of_range(df, [("Temperature_F", -80.0, 140.0), ("Wind_Speed_mph", None, 200.0)]).collect()
    assert [r[0] for r in out] == [None, -80.0, 140.0, None]
    assert [r[1] for r in out] == [-1.0, 200.0, None, None]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], [0.5, 0.99]).collect()}
    assert close(got[0.5], 2.5) and close(got[0.99], 9.79)


def test_strict_and_lenient_time_parsing(spark):
    df = spark.createDataFrame([("2016-02-08 05:46:00",), ("2016-02-08 05:46:00.000000000",), ("junk",),
                                ("2016",), ("2016-02-30 01:00:00",), ("2016-02-08 24:00:00",)], "s string")
    strict = [r[0] for r in df.select(parse_time("s", strict=True)).collect()]
    assert [x is not None for x in strict] == [True, True, False, False, False, False]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2021-01-03 00:00:00",)], "s string").select(parse_time("s").alias("t"))
    r = df.select(weekday_index("t"), F.weekofyear("t"), day_name("t"), month_name("t")).first()
    assert tuple(r) == (6, 53, "Sunday", "January")
    hours = spark.createDataFrame([(5,), (20,)], "h int").select(part_of_day("h"), time_bin("h")).collect()
    assert [tuple(r) for r in hours] == [("Morning", "Night"), ("Evening", "Evening")]


def test_duration_is_wall_clock(spark):
    df = spark.createDataFrame([("2021-03-14 01:30:00", "2021-03-14 03:30:30")], "a string, b string")
    assert df.select(minutes_between(parse_time("a"), parse_time("b"))).first()[0] == 120.5


def test_strip_keeps_inner_spacing(spark):
    df = spark.createDataFrame([("\t Oak St  ",), ("OAK ST",)], "s string")
    assert [r[0] for r in df.select(strip_edges("s")).collect()] == ["Oak St", "OAK ST"]


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, None, 7.0), (3.0, 5.0, 7.0), (4.0, 4.0, 7.0)],
                               "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert close(got[("a", "b")], 0.785714) and got[("a", "c")] is None and got[("b", "a")] == got[("a", "b")]


def test_one_road(spark):
    df = spark.createDataFrame([("Oak St", "OH", 40.0, -80.0, s) for s in (2, 3, 4)],
                               "Street string, State string, Start_Lat double, Start_Lng double, Severity int")
    r = aggregate_roads(df).first()
    assert close(r["Severe_Rate"], 2 / 3) and close(r["Avg_Severity"], 3.0)
    assert close(r["Weighted_Danger"], 0.924196)


def test_welch_and_cohens_d(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 8.0, 10.0]
    df = spark.createDataFrame([(x, True) for x in a] + [(x, False) for x in b], "x double, g boolean")
    g = F.col("g")
    m = df.agg(F.count(F.when(g, F.col("x"))).alias("n1"), F.avg(F.when(g, F.col("x"))).alias("m1"),
               F.var_samp(F.when(g, F.col("x"))).alias("v1"), F.count(F.when(~F.col("g"), F.col("x"))).alias("n2"),
               F.avg(F.when(~F.col("g"), F.col("x"))).alias("m2"), F.var_samp(F.when(~F.col("g"), F.col("x"))).alias("v2"))
    w = welch_from_moments(*(F.col(c).cast("double") for c in ("n1", "m1", "v1", "n2", "m2", "v2")))
    r = m.select(w["t"], w["dof"], w["p"], w["d"]).first()
    assert close(r[0], -2.251436) and close(r[1], 5.520788) and close(r[2], 0.069134) and close(r[3], -1.380419)


def test_two_proportion_z(spark):
    z = two_proportion_z(F.lit(20.0), F.lit(30.0), F.lit(10.0), F.lit(30.0))
    r = spark.range(1).select(z["z"], z["p"]).first()
    assert close(r[0], 2.581989) and close(r[1], 0.009823)


def test_chi_square_with_yates(spark):
    cells = spark.createDataFrame([("g", "a", "x", 20), ("g", "a", "y", 10), ("g", "b", "x", 10), ("g", "b", "y", 20)],
                                  "grp string, r string, c string, n bigint")
    r = chi_square_table(cells, ["grp"], "r", "c").first()
    assert close(r["chi2"], 5.4) and close(r["p"], 0.020137) and close(r["cramers_v"], 0.3)


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([("r", 1, 0.1), ("r", 1, 0.5), ("r", 3, 0.5), ("r", 3, 0.9)],
                               "run_id string, Severity int, prob_severe double")
    assert close(M.roc_auc(df).first()["roc_auc"], 0.875)


def test_largest_remainder_quotas():
    # Exact shares 0.5, 1 and 1.5: the one seat left goes to the tied remainder of the smaller class.
    assert largest_remainder_quotas({1: 1, 2: 2, 3: 3}, 3) == {1: 1, 2: 1, 3: 1}
    assert sum(largest_remainder_quotas({1: 7, 2: 806, 3: 150, 4: 37}, 100).values()) == 100


def _labelled(spark, counts):
    rows = [(f"A-{c}-{i}", c) for c, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "ID string, Severity int")


def test_stratified_sample_is_exact_and_layout_free(spark):
    df = _labelled(spark, {1: 9, 2: 300, 3: 61, 4: 13})
    a = {r["ID"] for r in stratified_sample(df, "Severity", "ID", 100).collect()}
    b = {r["ID"] for r in stratified_sample(df.repartition(7), "Severity", "ID", 100).collect()}
    assert len(a) == 100 and a == b
    per = stratified_sample(df, "Severity", "ID", 100).groupBy("Severity").count().collect()
    assert {r[0]: r[1] for r in per} == largest_remainder_quotas({1: 9, 2: 300, 3: 61, 4: 13}, 100)


def test_stratified_split_disjoint_and_exhaustive(spark):
    df = _labelled(spark, {1: 5, 2: 50, 3: 11})
    out = stratified_split(df, "Severity", "ID").collect()
    assert len(out) == 66 and len({r["ID"] for r in out}) == 66
    assert sum(r["split"] == "test" for r in out) == math.ceil(0.2 * 66)


def test_upsample_draws_every_class_to_the_largest(spark):
    df = _labelled(spark, {1: 5, 2: 2, 3: 1})
    out = upsample(df, "Severity", "ID")
    sizes = {r[0]: r[1] for r in out.groupBy("Severity").count().collect()}
    assert sizes == {1: 5, 2: 5, 3: 5}
    ids = {r["ID"] for r in out.where("Severity = 3").collect()}
    assert ids == {"A-3-0"}


def test_index_within_group_is_dense(spark):
    df = _labelled(spark, {1: 40, 2: 3}).withColumn("h", F.abs(F.xxhash64("ID")) % (1 << 60))
    got = index_within_group(df, ["Severity"], "h", "ID", bits=3).groupBy("Severity").agg(
        F.min("_idx"), F.max("_idx"), F.count_distinct("_idx")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 39, 40), (2, 0, 2, 3)]


def test_global_rank_matches_sort(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(50)], "v int, k string").repartition(5)
    ranked = global_rank(df, [F.desc("v"), F.asc("k")]).orderBy("rank").collect()
    expect = sorted([(i % 7, f"k{i:03d}") for i in range(50)], key=lambda t: (-t[0], t[1]))
    assert [(r["v"], r["k"]) for r in ranked] == expect and [r["rank"] for r in ranked] == list(range(1, 51))


@pytest.mark.parametrize("best,promoted", [(0.75, True), (0.7499, False), (None, False)])
def test_promotion_threshold(spark, best, promoted):
    schema = ("run_id string, experiment string, run_name string, status string, metrics map<string,double>, "
              "model_path string, started_at timestamp")
    runs = [] if best is None else [("r1", "accident-severity-models", "m", "FINISHED", {"weighted_f1": best}, "p",
                                     None)]
    reg = spark.createDataFrame([("accident-severity-model", 2, "r0", "production")],
                                "model_name string, version int, run_id string, alias string")
    out = promotion(spark.createDataFrame(runs, schema), reg).collect()
    assert (len(out) == 1) == promoted
    if promoted:
        assert out[0]["version"] == 3 and out[0]["alias"] == "production"


def test_quantiles_by_value_range_equal_a_full_sort(spark, monkeypatch):
    """Many equal values, few of one column, negative zero and infinities; the short columns' way is switched off."""
    monkeypatch.setattr("crashlens.operators.quantiles.FEW", 10_000)
    draw = np.random.default_rng(2)
    table = pd.DataFrame({
        "spread": np.exp(5 * draw.normal(size=30_000)), "whole": draw.integers(-3, 4, 30_000).astype(float),
        "hot": np.where(draw.random(30_000) < 0.7, 0.0, draw.normal(size=30_000)), "few": [1.0, 2.0, 4.0] + [None] * 29_997,
    })
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    found = {(r["column"], r["q"]): r["value"] for r in exact_quantiles(spark.createDataFrame(table), list(table), probs).collect()}
    for c in table:
        assert [found[c, p] for p in probs] == pytest.approx(table[c].quantile(probs).tolist(), rel=1e-12), c


def test_quotas_take_the_first_rows_in_hash_order(spark):
    rows = spark.range(5000).selectExpr("concat('A-', id) AS ID", "CAST(IF(id % 50 = 0, 3, id % 2) AS int) AS Severity")
    quotas = {0: 700, 1: 0, 3: 10_000}
    found = select_by_quota(rows, "Severity", "ID", quotas, "any")
    assert found.columns == ["ID", "Severity", "_selected"]
    ranked = index_within_group(rows.withColumn("_h", stable_hash("any", "ID")), ["Severity"], "_h", "ID").collect()
    assert {r.ID for r in found.where("_selected").collect()} == {r.ID for r in ranked if r._idx < quotas[r.Severity]}
    assert select_by_quota(rows.limit(0), "Severity", "ID", quotas, "any").count() == 0


def test_preparation_stages_report_what_they_counted(spark, data_root):
    stages = Preparation(spark, f"{data_root}/odd")
    found = {(r.stage, r.measure): r.value for r in stages.report().collect()}
    raw, cleaned, features = stages.raw(), stages.cleaned(), stages.features()
    assert found["raw", "rows"] == found["cleaned", "rows_before"] == raw.count()
    assert found["raw", "unreadable_times"] == raw.where("Start_Time IS NULL OR End_Time IS NULL").count() > 0
    assert found["cleaned", "missing_cells_before"] == stage_summary(raw, "raw").first()["missing_cells"] > 0
    assert found["cleaned", "rows_after"] == found["features", "rows_before"] == cleaned.count()
    assert found["features", "rows_dropped"] == cleaned.count() - features.count() > 0
    assert found["features", "duration_cutoff"] == stages.duration_cutoff()
