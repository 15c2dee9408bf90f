"""Weekday and weekend profile on a few incidents made up for the test."""

from pyspark.sql import functions as F

from crashlens.plans.eda import weekday_weekend_profile


def test_days_count_for_all_hours(spark):
    starts = [("2021-03-01 08:00:00", 2), ("2021-03-01 08:30:00", 3), ("2021-03-02 17:00:00", 4), ("2021-03-06 08:00:00", 1)]
    rows = spark.createDataFrame(starts, "at string, Severity int").select(
        F.to_timestamp("at").alias("Start_Time"), F.hour(F.to_timestamp("at")).alias("start_hour"), "Severity"
    )
    found = {tuple(r) for r in weekday_weekend_profile(rows).collect()}
    assert found == {(1, 8, 2, 2, 1.0, 0.5), (1, 17, 2, 1, 0.5, 1.0), (0, 8, 1, 1, 1.0, 0.0)}
