"""Current accidents from a stream of reports, against SQL and across restarts."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder
from crashlens.plans.sql import expected_sql
from crashlens.streaming.live_reports import current_accidents_stream, read_current, stream_current_accidents
from crashlens.streaming.runner import file_stream, read_batches


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data):
    assert_same_rows(stream_current_accidents(spark, folder(data)), folder(data), expected_sql("stream_current_accidents"))


def test_older_report_read_after_a_restart_only_counts(spark, tmp_path):
    schema = "id string, report_no long, received_at timestamp_ntz, city string"
    for reports in (["('A', 2L, timestamp_ntz'2019-01-01 10:00:00', null)"], ["('A', 1L, timestamp_ntz'2019-01-01 09:00:00', 'Old')"]):
        spark.sql(f"SELECT * FROM VALUES {', '.join(reports)} AS t(id, report_no, received_at, city)") \
            .selectExpr("id", "report_no", "received_at", "cast(city as string) city").write.mode("append").parquet(f"{tmp_path}/in")
        stream = file_stream(spark, f"{tmp_path}/in", spark.createDataFrame([], schema).schema)
        current_accidents_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    (row,) = read_current(read_batches(spark, f"{tmp_path}/out"), ["id", "report_no", "city"]).collect()
    assert tuple(row) == ("A", 2, None, 2)
