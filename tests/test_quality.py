"""Repeats, revisions, record rules, unknown stations and the as-of weather fill."""

from __future__ import annotations

from datetime import datetime

import pytest

from conftest import assert_same_rows, folder
from crashlens.operators import asof, quality
from crashlens.plans import quality as jobs
from crashlens.plans.sql import expected_sql

QUERIES = ["distinct_accidents", "conflicting_ids", "validate_accidents", "unknown_airport_codes", "weather_asof_fill"]


def test_validation_job_splits_rows(spark):
    df = jobs.validate_accidents_job(spark, folder("sf0.001"))
    raw = spark.read.parquet(folder("sf0.001") + "/accidents.parquet")
    assert df.count() == jobs.validate_accidents(spark, folder("sf0.001")).count()
    assert df.count() < raw.count()


def test_distinct_rows_treats_nan_and_null_as_equal(spark):
    rows = [("a", float("nan"), None), ("a", float("nan"), None), ("a", 1.0, "x"), ("a", 1.0, "x "), ("b", 1.0, "x")]
    df = spark.createDataFrame(rows, "id string, v double, s string")
    assert quality.distinct_rows(df).count() == 4
    versions = {r.id: (r.n_rows, r.n_versions) for r in quality.id_versions(df).collect()}
    assert versions == {"a": (4, 3)}


def test_rules_in_order(spark):
    rows = [
        ("ok", datetime(2019, 1, 1, 10), datetime(2019, 1, 1, 11), 2, "CA", 30.0, -100.0, 50.0, 5.0, 40.0),
        ("late", datetime(2019, 1, 1, 10, 0, 0, 500000), datetime(2019, 1, 1, 10), 2, "CA", 30.0, -100.0, 50.0, 5.0, 40.0),
        ("many", datetime(2019, 1, 1, 10), None, 7, "ca", 95.0, -100.0, 170.6, 822.8, 40.0),
        ("nan", datetime(2019, 1, 1, 10), datetime(2019, 1, 1, 9), 2, None, 30.0, -100.0, float("nan"), 5.0, 140.5),
    ]
    schema = ("id string, start_time timestamp_ntz, end_time timestamp_ntz, severity int, state string, "
              "start_lat double, start_lng double, temperature_f double, wind_speed_mph double, humidity_pct double")
    df = spark.createDataFrame(rows, schema)
    for c in ["wind_chill_f", "pressure_in", "visibility_mi", "precipitation_in"]:
        df = df.withColumn(c, df.temperature_f * 0 + 1)
    got = {r.id: r.reasons for r in quality.with_reasons(df).collect()}
    assert got["ok"] == [] and got["late"] == []
    assert got["many"] == ["no_end", "bad_severity", "bad_state", "bad_position", "bad_reading"]
    assert got["nan"] == ["negative_duration", "bad_state", "bad_reading"]


def test_asof_matches_brute_force(spark):
    t = lambda h, m=0: datetime(2019, 5, 1, h, m)
    readings = spark.createDataFrame([
        ("K1", t(7, 53), 50.0, "Rain"),
        ("K1", t(8, 53), None, "Fog"),
        ("K1", t(8, 53), float("nan"), "Haze"),  # a second reading at the same time
        ("K1", t(9, 53), 70.0, None),
        ("K2", t(1, 0), 10.0, "Snow"),
    ], "airport_code string, obs_time timestamp_ntz, temp double, cond string")
    rows = spark.createDataFrame([
        ("a", "K1", t(9, 0), None, None),
        ("b", "K1", t(10, 0), 1.0, None),
        ("c", "K1", t(12, 0), None, None),
        ("d", "K2", t(5, 0), None, None),
        ("e", None, t(9, 0), None, None),
    ], "id string, airport_code string, t timestamp_ntz, temp double, cond string")
    out = {r.id: (r.temp, r.cond) for r in asof.asof_fill(rows, readings, "airport_code", "t", "obs_time", ["temp", "cond"], 3 * 3600).collect()}
    assert out == {"a": (50.0, "Haze"), "b": (1.0, "Haze"), "c": (70.0, None), "d": (None, None), "e": (None, None)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_weather_fill_accuracy_matches_sql(spark, data):
    assert_same_rows(jobs.weather_fill_accuracy(spark, folder(data)), folder(data), expected_sql("weather_fill_accuracy"))
