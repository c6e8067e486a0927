"""Scores of new accidents by a saved forest, and the risk of the most severe ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import severity
from crashlens.sources.csv_text import good_rows, parse_csv_lines
from crashlens.sources.tables import csv_lines


def test_saved_forest_scores_every_good_line(spark, sf001):
    scores = severity.score_new_accidents(spark, sf001).toPandas()
    assert len(scores) == good_rows(parse_csv_lines(csv_lines(spark, sf001))).count()
    assert not scores.duplicated(["file_name", "line_no"]).any()
    known = scores.dropna(subset=["prediction"])
    assert len(known) > 0.9 * len(scores) and known.prediction.between(1, 4).all()
    most = severity.model_features(spark, sf001).groupBy("severity").count().orderBy(F.desc("count")).first().severity
    assert (known.prediction == known.severity).mean() > (known.severity == most).mean() + 0.05


def test_risk_finds_the_most_severe(spark, sf001):
    risk = severity.severe_accident_risk(spark, sf001).toPandas()
    assert len(risk) == severity.model_features(spark, sf001).where("year >= 2019").count()
    assert risk.severe_risk.between(0, 1).all()
    top = risk.nlargest(len(risk) // 10, "severe_risk")
    assert (top.severity == 4).sum() >= 0.4 * (risk.severity == 4).sum()
