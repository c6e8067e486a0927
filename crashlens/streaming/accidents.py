"""Streaming jobs over arriving accident reports.

* :func:`distinct_accidents_stream` passes each distinct row on once, however
  far apart its copies arrive (state: the rows seen, with when they were first
  and last seen).
* :func:`state_severity_counts_stream` and :func:`hourly_counts_stream` keep
  running counts; every row counts however late it arrives, so no watermark
  drops state, and each batch re-emits the full (small) result.
* :func:`quarantine_stream` routes rows breaking a record rule to a
  quarantine with their reasons and passes the others on; it keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.quality import with_reasons
from crashlens.schema import ACCIDENT_SCHEMA, RAW_COLUMNS
from crashlens.session import new_run_dir
from crashlens.streaming.runner import file_stream, read_batches, run_until_caught_up, write_batch, write_snapshot

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])


def distinct_accidents_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write each distinct accident row once, one folder per micro-batch under ``out_path``.

    Deduplication is a streaming aggregation over the whole row that keeps
    the first and last micro-batch time a row was seen. Copies are combined
    in each task before the shuffle, so a row delivered very many times costs
    one partial row per task, not a hot task. In update mode a batch emits
    the rows it touched; a row is new exactly when its first and last times
    are both the batch's time. Batch times are replayed from the offset log,
    so a re-run batch emits the same rows into the same folder.
    """
    stamped = stream.withColumn("__batch_time", F.current_timestamp())
    seen = stamped.groupBy(*stream.columns).agg(
        F.min("__batch_time").alias("__first"), F.max("__batch_time").alias("__last")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.where(F.col("__first") == F.col("__last")).select(*stream.columns)
        write_batch(new_rows, out_path, batch_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(emit)
    run_until_caught_up(writer, checkpoint)


def state_severity_counts_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep running counts per (state, severity) in the table at ``out_path``."""
    counts = stream.groupBy("state", "severity").agg(F.count(F.lit(1)).alias("state_severity_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: write_snapshot(df, out_path))
    run_until_caught_up(writer, checkpoint)


def hourly_counts_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep counts per state and hourly event-time window of the start time at ``out_path``."""
    counts = stream.groupBy("state", F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("accidents_count")
    ).select(
        "state",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "accidents_count",
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: write_snapshot(df, out_path))
    run_until_caught_up(writer, checkpoint)


def quarantine_stream(stream: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Route rows breaking a record rule to ``quarantine_path`` (id, reasons) and the
    other rows to ``valid_path``, one folder per micro-batch."""

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reasons(batch).persist()
        try:
            write_batch(tagged.where(F.size("reasons") == 0).drop("reasons"), valid_path, batch_id)
            write_batch(tagged.where(F.size("reasons") > 0).select("id", "reasons"), quarantine_path, batch_id)
        finally:
            tagged.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(route), checkpoint)


def _accidents(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, f"{folder.rstrip('/')}/accidents.parquet", ACCIDENT_SCHEMA, max_files)


def read_distinct(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, ACCIDENT_SCHEMA).select(*RAW_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE_SCHEMA).select("id", "reasons")


# Each function below streams the accident table of ``folder`` from its start
# into a fresh run folder until it has caught up, and returns the result.


def stream_distinct_accidents(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each distinct accident row once, deduplicated from the streamed table."""
    run = new_run_dir(spark, "stream_distinct_accidents")
    distinct_accidents_stream(_accidents(spark, folder, max_files), f"{run}/out", f"{run}/checkpoint")
    return read_distinct(spark, f"{run}/out")


def stream_state_severity_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Running accidents per state and severity, counted from the streamed table."""
    run = new_run_dir(spark, "stream_state_severity_counts")
    state_severity_counts_stream(_accidents(spark, folder, max_files), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_hourly_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Accidents per state and hourly window of the start time, counted from the streamed table."""
    run = new_run_dir(spark, "stream_hourly_counts")
    hourly_counts_stream(_accidents(spark, folder, max_files), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_quarantine_accidents(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Rows breaking a record rule (id, reasons), routed from the streamed table."""
    run = new_run_dir(spark, "stream_quarantine_accidents")
    quarantine_stream(_accidents(spark, folder, max_files), f"{run}/valid", f"{run}/quarantine", f"{run}/checkpoint")
    return read_quarantine(spark, f"{run}/quarantine")
