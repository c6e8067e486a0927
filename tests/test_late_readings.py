"""Reports filled from readings that land after them, against SQL, out of order and across restarts."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder
from crashlens.plans.sql import expected_sql
from crashlens.streaming.late_readings import passed_on, still_waiting, stream_weather_asof_fill_late_readings, waiting_fill_stream
from crashlens.streaming.runner import file_stream


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data):
    assert_same_rows(stream_weather_asof_fill_late_readings(spark, folder(data)), folder(data), expected_sql("stream_weather_asof_fill_late_readings"))


@pytest.mark.parametrize("descending", [False, True])
def test_batches_and_order_change_nothing(spark, tmp_path, descending):
    """The tables in ten files each, read one at a time by a stream that restarts, forwards or backwards in time."""
    source, path = folder("odd"), f"{tmp_path}/out"
    for n in range(10):
        part = 9 - n if descending else n
        for table in ("live_reports", "live_readings"):
            rows = spark.read.parquet(f"{source}/{table}.parquet")
            low, high = (rows.selectExpr(f"percentile_approx(unix_micros(cast(received_at as timestamp)), {k / 10}) v").first().v for k in (part, part + 1))
            at = "unix_micros(cast(received_at as timestamp))"
            rows.where(f"({at} > {low} or {part} = 0) and ({at} <= {high} or {part} = 9)").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
        if n in (3, 6, 9):
            streams = [file_stream(spark, f"{tmp_path}/{t}", spark.read.parquet(f"{source}/{t}.parquet").schema, 1) for t in ("live_reports", "live_readings")]
            waiting_fill_stream(*streams, path, f"{tmp_path}/checkpoint")
            # Reports are passed on before the stream ends.
            assert passed_on(spark, path).count() > 0
    assert_same_rows(passed_on(spark, path).unionByName(still_waiting(spark, path)), source, expected_sql("stream_weather_asof_fill_late_readings"))
