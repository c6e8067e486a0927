"""Streaming jobs: several batches, restarts and late headers give the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import folder, rows_of_spark
from crashlens.operators.quality import distinct_rows, split_valid
from crashlens.schema import ACCIDENT_SCHEMA, CSV_LINE_SCHEMA
from crashlens.sources.csv_text import good_rows, parse_csv_lines, quarantined_lines
from crashlens.streaming import accidents as sa
from crashlens.streaming import csv_ingest as sc
from crashlens.streaming.runner import file_stream


def _arrive(df, source_dir, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{source_dir}/{name}")


def _run_in_steps(spark, pieces, run_job):
    """Deliver ``pieces`` one at a time; after each, restart the job on the same checkpoint."""
    base = tempfile.mkdtemp(prefix="stream-")
    source = f"{base}/source"
    for i, piece in enumerate(pieces):
        _arrive(piece, source, f"part{i}")
        run_job(source, base)
    run_job(source, base)  # a restart with nothing new must not repeat anything
    return base


def test_distinct_stream_over_restarts(spark):
    raw = spark.read.parquet(folder("odd") + "/accidents.parquet")
    pieces = [raw.where(F.col("severity") == s) for s in (2, 3)] + [raw.where(~F.col("severity").isin(2, 3) | F.col("severity").isNull()), raw.limit(50)]

    def job(source, base):
        stream = file_stream(spark, source + "/*", ACCIDENT_SCHEMA)
        sa.distinct_accidents_stream(stream, f"{base}/out", f"{base}/ck")

    base = _run_in_steps(spark, pieces, job)
    got = sa.read_distinct(spark, f"{base}/out")
    assert rows_of_spark(got) == rows_of_spark(distinct_rows(raw))


def test_counts_and_quarantine_streams_over_restarts(spark):
    raw = spark.read.parquet(folder("sf0.01") + "/accidents.parquet")
    pieces = raw.randomSplit([1.0, 1.0, 1.0], seed=7)

    def job(source, base):
        def stream():
            return file_stream(spark, source + "/*", ACCIDENT_SCHEMA)

        sa.state_severity_counts_stream(stream(), f"{base}/counts", f"{base}/ck1")
        sa.hourly_counts_stream(stream(), f"{base}/hourly", f"{base}/ck2")
        sa.quarantine_stream(stream(), f"{base}/valid", f"{base}/quarantine", f"{base}/ck3")

    base = _run_in_steps(spark, pieces, job)
    counts = spark.read.parquet(f"{base}/counts")
    want = raw.groupBy("state", "severity").agg(F.count("*").alias("state_severity_count"))
    assert rows_of_spark(counts) == rows_of_spark(want)
    hourly = spark.read.parquet(f"{base}/hourly")
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz")
    brute = raw.groupBy("state", hour.alias("window_start")).agg(F.count("*").alias("accidents_count"))
    brute = brute.select("state", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "accidents_count")
    assert rows_of_spark(hourly) == rows_of_spark(brute)
    assert dict(hourly.dtypes)["window_start"] == "timestamp_ntz"
    _, bad = split_valid(raw)
    assert rows_of_spark(sa.read_quarantine(spark, f"{base}/quarantine")) == rows_of_spark(bad.select("id", "reasons"))
    valid = spark.read.parquet(f"{base}/valid").drop("batch_id")
    assert valid.count() + bad.count() == raw.count()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_csv_stream_waits_for_headers(spark, data):
    lines = spark.read.parquet(folder(data) + "/accident_csv_lines.parquet")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    early = files[: len(files) // 2]
    # data lines of half the files arrive before any header; headers come in the second piece
    pieces = [
        lines.where(F.col("file_name").isin(early) & (F.col("line_no") > 1)),
        lines.where(F.col("line_no") == 1),
        lines.where(~F.col("file_name").isin(early) & (F.col("line_no") > 1)),
    ]

    def job(source, base):
        stream = file_stream(spark, source + "/*", CSV_LINE_SCHEMA)
        sc.csv_ingest_stream(stream, f"{base}/typed", f"{base}/quarantine", f"{base}/ck")

    base = _run_in_steps(spark, pieces, job)
    parsed = parse_csv_lines(lines).cache()
    assert rows_of_spark(sc.read_typed(spark, f"{base}/typed")) == rows_of_spark(good_rows(parsed))
    assert rows_of_spark(sc.read_quarantined(spark, f"{base}/quarantine")) == rows_of_spark(quarantined_lines(parsed))


def test_stream_queries_over_whole_table(spark):
    got = sa.stream_state_severity_counts(spark, folder("sf0.001"))
    raw = spark.read.parquet(folder("sf0.001") + "/accidents.parquet")
    want = raw.groupBy("state", "severity").agg(F.count("*").alias("state_severity_count"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_distinct_stream_with_a_hot_row(spark):
    raw = spark.read.parquet(folder("sf0.001") + "/accidents.parquet")
    hot = raw.limit(1)
    copies = hot.withColumn("copy", F.explode(F.array_repeat(F.lit(1), 1000))).drop("copy")
    pieces = [copies, raw, copies.union(raw.limit(10)), copies]

    def job(source, base):
        stream = file_stream(spark, source + "/*", ACCIDENT_SCHEMA)
        sa.distinct_accidents_stream(stream, f"{base}/out", f"{base}/ck")

    base = _run_in_steps(spark, pieces, job)
    got = sa.read_distinct(spark, f"{base}/out")
    assert rows_of_spark(got) == rows_of_spark(distinct_rows(raw))


def test_weather_fill_stream_equals_batch_fill(spark):
    from crashlens.plans import quality
    from crashlens.streaming import weather_fill

    raw = spark.read.parquet(folder("odd") + "/accidents.parquet")
    pieces = raw.randomSplit([1.0, 1.0], seed=3)
    readings = folder("odd") + "/weather_obs.parquet"

    def job(source, base):
        stream = file_stream(spark, source + "/*", ACCIDENT_SCHEMA)
        weather_fill.weather_fill_stream(stream, readings, f"{base}/out", f"{base}/ck")

    base = _run_in_steps(spark, pieces, job)
    got = spark.read.parquet(f"{base}/out").drop("batch_id")
    assert rows_of_spark(got) == rows_of_spark(quality.weather_asof_fill(spark, folder("odd")))
