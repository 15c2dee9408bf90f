"""Run tables, versions, segments and the scoring of incidents, on small rows made up for the tests."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from crashlens.plans.modeling import training_parts
from crashlens.plans.registry import RUN_SCHEMA, Ledger, log_run, standings
from crashlens.plans.segments import evaluate_by_segment

MODEL = "accident-severity-model"


@pytest.fixture
def ledger(spark):
    runs = spark.createDataFrame([("old", "accident-severity-models", "first", "x", "FINISHED", {}, {"weighted_f1": 0.8}, None, None, None)], RUN_SCHEMA)
    versions = spark.createDataFrame([(MODEL, 3, "old", "production", None), ("other", 9, "old", "production", None)],
                                     "model_name string, version int, run_id string, alias string, registered_at timestamp")
    return Ledger(spark, runs, versions, uuid.uuid4().hex)


def test_a_promoted_run_takes_the_next_version_and_the_alias(spark, ledger):
    assert [tuple(r) for r in standings(ledger.runs(), ledger.registry(), [], MODEL).collect()] == [(1, "old", "first", 0.8, False, 3, "production")]
    new = log_run(spark, "second", "x", {}, {"weighted_f1": 0.9}, None, folder=ledger.run_folder)
    assert ledger.register(MODEL, new) == 4
    again = Ledger(spark, ledger.given_runs, ledger.given_registry, ledger.versions.split("/")[-2])  # the next call's
    found = [tuple(r) for r in standings(again.runs(), again.registry(), [new], MODEL).orderBy("rank").collect()]
    assert found == [(1, new, "second", 0.9, True, 4, "production"), (2, "old", "first", 0.8, False, 3, None)]
    assert again.register(MODEL, "old") == 5
    aliases = {(r.model_name, r.version): r.alias for r in again.registry().collect()}
    assert aliases == {(MODEL, 3): None, (MODEL, 4): None, (MODEL, 5): "production", ("other", 9): "production"}


def test_long_tables_are_trained_on_in_few_parts():
    assert [training_parts(n, 12) for n in (0, 70_000, 700_000, 7_000_000, 43_000_000)] == [1, 3, 12, 24, 96]


def test_no_version_is_given_twice(ledger):
    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(lambda k: ledger.register(MODEL, str(k)), range(6))) == [4, 5, 6, 7, 8, 9]


def test_segments_of_known_counts(spark):
    incidents = spark.createDataFrame([("a", "CA", None, "2020-01-01 00:00:00"), ("a", "CA", None, "2020-01-01 00:00:00"), ("b", "CA ", "Fair", "2020")],
                                      "ID string, State string, Weather_Condition string, Start_Time string")
    predictions = spark.createDataFrame([("r", "a", 2, 2), ("r", "b", 3, 2), ("r", "c", 3, 4)], "run_id string, ID string, Severity int, predicted_severity int")
    found = {(r.dimension, r.value): tuple(r)[3:] for r in evaluate_by_segment(predictions, incidents).collect()}
    assert found == {
        ("state", "CA"): (1, 1.0, 1.0, None), ("state", "CA "): (1, 0.0, 0.0, 0.0), ("state", "Missing"): (1, 0.0, 0.0, 1.0),
        ("weather", "Fair"): (1, 0.0, 0.0, 0.0), ("weather", "Missing"): (2, 0.5, 0.5, 1.0),
        ("year", "2020"): (1, 1.0, 1.0, None), ("year", "Missing"): (2, 0.0, 0.0, 0.5),
    }
