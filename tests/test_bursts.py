"""Series of accidents from a stream, against SQL and with late rows after restarts."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder
from crashlens.plans.sql import expected_sql
from crashlens.streaming.bursts import accident_bursts, burst_stream, read_bursts
from crashlens.streaming.runner import file_stream, read_batches


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data):
    assert_same_rows(accident_bursts(spark, folder(data)), folder(data), expected_sql("accident_bursts"))


def test_a_late_accident_joins_two_series_after_a_restart(spark, tmp_path):
    # (id, minute, severity); 30 minutes apart still belong together, and B arrives twice.
    batches = [[("A", 0, 2), ("B", 10, 4), ("B", 10, 4), ("C", 40, 2), ("D", 101, 2), ("E", 102, 2), ("F", 131, 4)], [("G", 70, 3), ("H", 700, 3)], [("I", 71, 3)]]
    seen = []
    for batch in batches:
        rows = spark.createDataFrame(batch, "id string, minute int, severity int")
        rows.selectExpr("cast(null as string) state", "'Kent' county", "id", "timestamp_ntz'2019-01-01' + make_dt_interval(0, 0, minute) start_time", "severity") \
            .write.mode("append").parquet(f"{tmp_path}/in")
        stream = file_stream(spark, f"{tmp_path}/in", spark.read.parquet(f"{tmp_path}/in").schema)
        burst_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        found = read_bursts(read_batches(spark, f"{tmp_path}/out")).orderBy("first_start").collect()
        minute = lambda t: t.hour * 60 + t.minute
        seen.append([(minute(r.first_start), minute(r.last_start), r.accidents_count, r.severe_count) for r in found])
    assert seen == [[(0, 40, 3, 1), (101, 131, 3, 1)], [(0, 70, 4, 1), (101, 131, 3, 1)], [(0, 131, 8, 2)]]
