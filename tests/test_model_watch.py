"""Input drift against a plain computation, and the inputs that a model relies on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from crashlens.operators import model as m
from crashlens.plans import model_watch as watch
from crashlens.plans.severity import model_rows, new_model_inputs
from crashlens.sources import csv_text, tables


def _plain(old, new, ordered):
    if ordered:
        return max(abs(np.mean(old <= v) - np.mean(new <= v)) for v in {*old, *new})
    return sum(abs(np.mean(old == v) - np.mean(new == v)) for v in {*old, *new}) / 2


def test_drift_equals_a_plain_comparison(spark):
    data = folder("sf0.001")
    new, lacks = new_model_inputs(csv_text.good_rows(csv_text.parse_csv_lines(tables.csv_lines(spark, data))), tables.accidents(spark, data))
    old, new = model_rows(spark, data).toPandas(), new.where(~lacks).toPandas()
    got = {r.input_name: r.drift for r in watch.input_drift(spark, data).collect()}
    assert len(got) == 31 and len(new)
    for c, drift in got.items():
        assert drift == pytest.approx(_plain(old[c].to_numpy(), new[c].to_numpy(), c in watch.ORDERED), abs=1e-9), c


def test_drift_of_equal_other_and_missing_rows(spark):
    rows = model_rows(spark, folder("sf0.001"))
    assert {r.drift for r in watch.distribution_drift(rows, rows.union(rows)).collect()} == {0.0}
    moved = rows.withColumn("state", F.lit("elsewhere")).withColumn("temperature_f", F.lit(999.0).cast("float"))
    assert {r.input_name for r in watch.distribution_drift(rows, moved).collect() if r.drift} == {"state", "temperature_f"}
    for pair in ((rows, rows.limit(0)), (rows.limit(0), rows), (rows.limit(0), rows.limit(0))):
        assert [r.drift for r in watch.distribution_drift(*pair).collect()] == [None] * 31


def test_only_the_input_that_decides_drives_the_model(spark):
    rows = model_rows(spark, folder("sf0.01")).withColumn(m.LABEL, F.when(F.col("humidity_pct") > 70, 3).otherwise(2))
    model = m.fit_forest(rows, m.forest_pipeline(numTrees=10, maxDepth=4, featureSubsetStrategy="all"))
    losses = {r.input_name: r for r in watch.exchange_losses(model, rows).collect()}
    assert len(losses) == 31
    assert losses["humidity_pct"].accuracy_loss > 0.2 and losses["humidity_pct"].changed_share > 0.2
    assert all(abs(r.accuracy_loss) < 0.01 for name, r in losses.items() if name != "humidity_pct")


def test_only_exchanged_values_that_differ_are_predicted_again(spark, monkeypatch):
    rows = model_rows(spark, folder("sf0.001"))
    model = m.fit_forest(rows, m.forest_pipeline(numTrees=2, maxDepth=2))
    one = rows.limit(1).toPandas()
    two = spark.createDataFrame(one, rows.schema).union(spark.createDataFrame(one.assign(humidity_pct=one.humidity_pct + 1), rows.schema))
    predicted, predict = [], m.predict
    monkeypatch.setattr(m, "predict", lambda model, df, **more: predicted.append(df.count()) or predict(model, df, **more))
    assert watch.exchange_losses(model, two).count() == 31
    assert predicted == [2, 2]
