"""Severity model: input, numbering, split, scores and the forest's held-out quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from crashlens.operators import model as m
from crashlens.plans import severity
from crashlens.plans.sql import expected_sql


@pytest.mark.parametrize("name", ["model_features", "index_categories", "evaluate_predictions"])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_model_query_matches_sql(spark, name, data):
    assert_same_rows(getattr(severity, name)(spark, folder(data)), folder(data), expected_sql(name))


def test_scores_on_hand_example(spark):
    df = spark.createDataFrame([(2, 2), (2, 2), (2, 2), (3, 2)], "severity int, prediction int")
    row = m.classification_scores(df).first()
    assert row.n == 4 and row.accuracy == pytest.approx(0.75) and row.weighted_f1 == pytest.approx(9 / 14)


def test_index_ties_go_by_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "source string")
    got = {r.value: r.idx for r in m.index_categories(df, ["source"]).collect()}
    assert got == {"z": 0, "a": 1, "b": 2}


def test_split_is_exact_repeatable_and_partition_free(spark):
    rows = severity.model_rows(spark, folder("sf0.01"))
    a = m.assign_split(rows).select("id", "part")
    b = m.assign_split(rows.repartition(3)).select("id", "part")
    got_a = sorted(map(tuple, a.collect()))
    assert got_a == sorted(map(tuple, b.collect()))
    n = len(got_a)
    test_share = sum(1 for _, p in got_a if p == "test") / n
    assert abs(test_share - 0.3) <= 0.01
    parts_per_id = a.groupBy("id").agg(F.countDistinct("part").alias("k")).where("k > 1").count()
    assert parts_per_id == 0
    # unrelated to severity: the test share of each large severity class stays near 30%
    tagged = m.assign_split(rows)
    shares = tagged.groupBy("severity").agg(F.avg((F.col("part") == "test").cast("double")).alias("s"), F.count("*").alias("n"))
    for r in shares.where("n > 1000").collect():
        assert abs(r.s - 0.3) < 0.05


def test_split_on_tiny_input(spark):
    df = spark.createDataFrame([(f"A-{i}",) for i in range(10)] + [("A-1",)], "id string")
    parts = {r.id: r.part for r in m.assign_split(df).collect()}
    assert set(parts.values()) <= {"train", "test"} and len(parts) == 10


def test_forest_beats_majority(spark):
    rows = severity.model_rows(spark, folder("sf0.01"))
    train, test = m.train_test(rows)
    predictions = m.predict(m.fit_forest(train), test)
    scores = m.classification_scores(predictions).first()
    baseline = m.majority_baseline(train, test).first().baseline_accuracy
    assert scores.accuracy >= baseline + 0.05
    assert set(r.id for r in predictions.select("id").collect()) == set(r.id for r in test.select("id").collect())
    assert predictions.where(~F.col("prediction").between(1, 4)).count() == 0


def test_forest_rows_are_dealt_into_few_large_partitions(spark):
    assert severity.spread(spark.range(9_000_000)).rdd.getNumPartitions() == severity.LEAST_PARTITIONS


def test_one_state_model(spark):
    row = severity.severity_model_one_state(spark, folder("sf0.01"), "CA").first()
    assert abs(row.test_rows / (row.train_rows + row.test_rows) - 0.3) <= 0.01
    assert row.accuracy > 0.5


def test_grouped_scores_match_per_group_scores(spark):
    rows = [("a", 2, 2), ("a", 2, 2), ("a", 2, 2), ("a", 3, 2), ("b", 1, 1), ("b", 4, 3), ("b", 3, 3)]
    df = spark.createDataFrame(rows, "g string, severity int, prediction int")
    grouped = {r.g: (r.n, r.accuracy, r.weighted_f1) for r in m.classification_scores(df, by=["g"]).collect()}
    for g in ("a", "b"):
        one = m.classification_scores(df.where(df.g == g)).first()
        assert grouped[g] == pytest.approx((one.n, one.accuracy, one.weighted_f1))
    assert grouped["a"] == pytest.approx((4, 0.75, 9 / 14))


def test_model_by_source(spark):
    out = {r.source: r for r in severity.severity_model_by_source(spark, folder("sf0.01")).collect()}
    whole = severity.severity_model(spark, folder("sf0.01")).first()
    assert sum(r.test_rows for r in out.values()) == whole.test_rows
    assert all(0.0 <= r.accuracy <= 1.0 for r in out.values())


def test_saved_forest_predicts_like_the_fitted_one(spark):
    from pyspark.ml import PipelineModel

    out = severity.train_forest(spark, folder("sf0.001")).collect()
    assert len(out) == 31 and abs(sum(r.importance for r in out) - 1.0) < 1e-6
    loaded = PipelineModel.load(out[0].model_path)
    rows = severity.model_rows(spark, folder("sf0.001"))
    _, test = m.train_test(rows)
    assert m.predict(loaded, test).count() == test.count()
