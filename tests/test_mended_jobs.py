"""Request checks, report files, sampling columns and component shares, on small rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from crashlens.operators.core import one_per_seldom_repeated_key
from crashlens.operators.sampling import stratified_sample, stratified_split
from crashlens.plans.modeling import boosting_candidates
from crashlens.schema import RAW_COLUMNS, RAW_SCHEMA
from crashlens.sources.tables import read_accidents_csv, write_csv


def test_boosting_candidates_differ():
    assert len(set(boosting_candidates(rounds=2).values())) == 4


def test_csv_keeps_edge_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("CA ", 1), (" FL", 2), (None, 3)], "State string, n int")
    write_csv(rows, str(tmp_path / "out"), single_file=True)
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert {r.State for r in back.collect()} == {"CA ", " FL", None}


def test_feed_headers_find_their_columns(spark, tmp_path):
    found = {"Temperature(F)": "71.5", "ID": "A-1", "Humidity(%)": "40", "Distance(mi)": "0.2"}
    rest = [c for c in RAW_COLUMNS if c not in ("Temperature_F", "ID", "Humidity_pct", "Distance_mi", "City")]
    (tmp_path / "feed.csv").write_text(",".join([*found, "City", *rest]) + "\n" + ",".join(found.values()) + "," * (len(rest) + 1) + "\n")
    row = read_accidents_csv(spark, str(tmp_path)).head()
    assert (row.ID, row.Temperature_F, row.Humidity_pct, row.Distance_mi, row.City) == ("A-1", 71.5, 40.0, 0.2, None)
    (tmp_path / "feed.csv").write_text(",".join([*found, *rest]) + "\n")
    with pytest.raises(ValueError, match="City"):
        read_accidents_csv(spark, str(tmp_path))


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    """Awkward descriptions, made up for the test; only marks of missing values become null."""
    texts = ["plain", " edges ", 'a "quoted" word', '"', "back\\slash\\", '\\"', "one\ntwo", "one\r\ntwo", "one\rtwo", "a,b", "größe \xa0", "NA", "n/a ", "", None, "\t", "#no comment", "\n"]
    rows = [tuple(f"A-{k}" if c == "ID" else t if c == "Description" else None for c in RAW_COLUMNS) for k, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(2), str(tmp_path / "feed"))
    back = {r.ID: r.Description for r in read_accidents_csv(spark, str(tmp_path / "feed")).collect()}
    assert [back[f"A-{k}"] for k in range(len(texts))] == [None if t in ("NA", "") else t for t in texts]


def test_samples_keep_the_column_order(spark):
    rows = spark.range(100).selectExpr("concat('A-', id) AS ID", "CAST(1 + id % 4 AS int) AS Severity")
    for n in (10, 1000):
        assert stratified_sample(rows, "Severity", "ID", n).columns == ["ID", "Severity"]
    assert stratified_split(rows, "Severity", "ID").columns == ["ID", "Severity", "split"]


@pytest.mark.parametrize("most", [0, 100])
def test_one_row_per_key_with_few_copies(spark, most):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1), (None, 3), ("c", 4), (None, 3)], "ID string, n int")
    found = one_per_seldom_repeated_key(rows, most=most).collect()
    assert sorted((r.ID or "", r.n) for r in found) == [("", 3), ("a", 1), ("b", 2), ("c", 4)]


def test_rows_without_copies_are_not_exchanged(spark):
    """Incidents without copies stay in their task: their wide rows need no exchange."""
    few = spark.range(300).select(F.concat(F.lit("A-"), F.col("id") % 290).alias("ID"), F.lit("x" * 50).alias("Description"))
    plan = one_per_seldom_repeated_key(few)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan and plan.count("Aggregate") == 1
