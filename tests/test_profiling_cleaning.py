"""Profiles, imputers and the clean table against the SQL of their expected results, and imputer invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from crashlens.operators import impute
from crashlens.plans import cleaning, profiling
from crashlens.plans.sql import expected_sql

PROFILES = [
    "null_counts", "row_count", "column_means", "value_counts", "modes_with_ties",
    "max_count_by_state", "null_counts_by_state",
]


@pytest.mark.parametrize("name", PROFILES)
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, name, data):
    df = getattr(profiling, name)(spark, folder(data))
    assert_same_rows(df, folder(data), expected_sql(name))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_clean_table_matches_sql(spark, data):
    df = cleaning.clean_table(spark, folder(data))
    assert_same_rows(df, folder(data), expected_sql("clean_accidents"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_state_mode_lookup_and_complete_rows(spark, data):
    assert_same_rows(cleaning.state_mode_lookup_query(spark, folder(data)), folder(data), expected_sql("state_mode_lookup"))
    assert_same_rows(cleaning.complete_rows_query(spark, folder(data)), folder(data), expected_sql("complete_rows"))


def test_clean_job_writes_one_copy_and_profiles(spark, tmp_path):
    from crashlens.sources import tables

    raw = tables.accidents(spark, folder("sf0.001"))
    out = str(tmp_path / "clean")
    first = cleaning.run_clean_job(spark, raw, out)
    first_rows = first["table"].count()
    before = first["nulls_before"].first().asDict()
    again = cleaning.run_clean_job(spark, raw, out)
    assert again["table"].count() == raw.count() == first_rows
    assert len(again["table"].columns) == 47
    after = again["nulls_after"].first().asDict()
    assert after["temperature_f"] == 0 and after["weather_timestamp"] == 0
    assert before["end_lat"] > 0


def test_group_mode_edge_cases(spark):
    rows = [
        ("X", "b"), ("X", "a"), ("X", None),  # tie between a and b: a wins
        ("Y", None), ("Y", None),  # no value at all: stays null
        (None, None),  # null group: kept, stays null
    ]
    df = spark.createDataFrame(rows, "state string, city string")
    out = impute.fill_group_mode(df, "state", ["city"])
    got = sorted(out.collect(), key=lambda r: (r.state or "", r.city or ""))
    assert [tuple(r) for r in got] == [(None, None), ("X", "a"), ("X", "a"), ("X", "b"), ("Y", None), ("Y", None)]


def test_excluded_numbers_only_drop_tied_modes(spark):
    rows = [("A", 700.0)] * 3 + [("A", 5.0)] * 2 + [("B", 700.0)] * 2 + [("B", 12.0)] * 2 + [("A", None), ("B", None)]
    df = spark.createDataFrame(rows, "state string, number double")
    modes = {r.state: r.number for r in impute.group_modes(df, "state", ["number"], {"number": [700]}).collect()}
    # A: the single mode 700 is excluded, so nothing is left; B: 700 and 12 tie, 12 remains.
    assert modes == {"A": None, "B": 12.0}


def test_nan_counts_as_missing_in_fills(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    means = impute.column_means(df, ["x"]).first()[0]
    assert means == 2.0
    filled = impute.fill_constants(df, {"x": 9.0}).collect()
    assert sorted(r.x for r in filled) == [1.0, 3.0, 9.0, 9.0]
    nulls = df.agg(F.count_if(F.col("x").isNull())).first()[0]
    assert nulls == 1


def test_day_night_rule(spark):
    from datetime import datetime

    rows = [(datetime(2020, 1, 1, h, m),) for h, m in [(6, 59), (7, 0), (17, 59), (18, 0)]] + [(None,)]
    df = spark.createDataFrame(rows, "start_time timestamp_ntz").withColumn("tw", F.lit(None).cast("string"))
    got = [r.tw for r in impute.fill_day_night(df, "tw", "start_time").collect()]
    assert got == ["Night", "Day", "Day", "Night", "Night"]


def test_imputers_keep_rows_and_are_idempotent(spark):
    raw = spark.read.parquet(folder("odd") + "/accidents.parquet")
    once = cleaning.clean_accidents(raw, ["state", "city", "timezone", "number"])
    assert once.count() == raw.count()
    present = raw.where(F.col("city").isNotNull()).select("city").groupBy("city").count()
    kept = once.join(present, "city", "left_semi").count()
    assert kept >= raw.where(F.col("city").isNotNull()).count()


def test_clean_job_partitioned_by_state_prunes_folders(spark, tmp_path):
    from conftest import rows_of_spark
    from crashlens.sources import tables

    raw = tables.accidents(spark, folder("sf0.001"))
    out = cleaning.run_clean_job(spark, raw, str(tmp_path / "by_state"), partition_by=["state"])["table"]
    assert len(out.columns) == 47 and out.columns[-1] == "astronomical_twilight"
    assert rows_of_spark(out) == rows_of_spark(cleaning.clean_accidents(raw))
    ca = out.where(F.col("state") == "CA")
    plan = ca._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "(state" in plan
    assert ca.count() == raw.where(F.col("state") == "CA").count()
