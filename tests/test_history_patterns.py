"""Report history, refreshed totals and risk patterns, against SQL and on cases made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from crashlens.plans import history, patterns
from crashlens.plans.sql import expected_sql
from crashlens.sources import tables


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", [history.report_history, history.refreshed_reports, patterns.risk_patterns])
def test_matches_sql(spark, query, data):
    assert_same_rows(query(spark, folder(data)), folder(data), expected_sql(query.__name__))


def test_what_was_known_when(spark):
    reports = spark.sql("""SELECT id, n AS report_no, timestamp_ntz'2019-01-01' + make_dt_interval(0, h) AS received_at, city FROM VALUES
        ('A', 1L, 1, 'Old'), ('A', 2L, 2, 'Old'), ('A', 9L, 4, null), ('A', 3L, 4, 'Lost'), ('A', 4L, 6, 'Old') AS t(id, n, h, city)""")
    states = history.known_states(reports)
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.city) for r in states.orderBy("valid_from").collect()] == [(1, 4, "Old"), (4, 6, None), (6, None, "Old")]
    moments = spark.sql("SELECT 'A' AS id, timestamp_ntz'2019-01-01' + make_dt_interval(0, h) AS moment FROM VALUES 0, 1, 5, 6, 20 AS t(h)")
    assert {r.moment.hour: r.city for r in history.known_at(states, moments).collect()} == {1: "Old", 5: None, 6: "Old", 20: "Old"}


def test_deliveries_one_at_a_time_count_once(spark, tmp_path, monkeypatch):
    path, odd = f"{tmp_path}/totals", folder("odd")
    lines = tables.csv_lines(spark, odd)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    history.start_totals(tables.accidents(spark, odd), path)
    blank = lines.where(F.col("file_name") == names[0]).where("line_no = 1").withColumn("file_name", F.lit("only a header"))
    assert history.add_delivery(blank, path) == 1 and history.add_delivery(blank, path) == 0
    for name in reversed(names):
        file = lines.where(F.col("file_name") == name)
        # A run that stopped after its totals, before they counted.
        with monkeypatch.context() as stopped:
            stopped.setattr(history, "_store", lambda totals, path, delivery, files: totals.write.parquet(f"{path}/totals/delivery={delivery}"))
            history.add_delivery(file, path)
        assert history.add_delivery(file, path) == 1 and history.add_delivery(file, path) == 0
    assert_same_rows(history.current_totals(spark, path), odd, expected_sql("refreshed_reports"))
