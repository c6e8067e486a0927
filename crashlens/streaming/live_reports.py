"""Current state of each accident, kept up to date while reports and revisions arrive.

The state holds each accident's newest report and the number of its reports.
A batch writes only the accidents it changed; of an accident's written rows,
the one that counts most reports is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import new_run_dir
from crashlens.sources.tables import table_path
from crashlens.streaming.runner import file_stream, read_batches, run_until_caught_up, write_batch

#: The later report is the newer one; the report number decides between reports of one moment.
NEWEST = ["received_at", "report_no"]


def current_accidents_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write the accidents that each micro-batch changed to a folder of its own under ``out_path``."""
    others = [c for c in stream.columns if c not in ("id", *NEWEST)]
    newest = stream.groupBy("id").agg(
        F.max(F.struct(*NEWEST, *others)).alias("report"), F.count(F.lit(1)).alias("reports_count"))
    writer = newest.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, out_path, n))
    run_until_caught_up(writer, checkpoint)


def read_current(written: DataFrame, columns: list[str]) -> DataFrame:
    """The newest state of each accident among the rows written so far."""
    current = written.groupBy("id").agg(F.max(F.struct("reports_count", "report")).alias("last"))
    return current.select(
        *("id" if c == "id" else F.col(f"last.report.{c}").alias(c) for c in columns), F.col("last.reports_count").alias("reports_count"))


def stream_current_accidents(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each accident once, with all values of its newest report and the number of its reports."""
    path = table_path(folder, "live_reports")
    schema = spark.read.parquet(path).schema
    run = new_run_dir(spark, "stream_current_accidents")
    current_accidents_stream(file_stream(spark, path, schema, max_files), f"{run}/out", f"{run}/checkpoint")
    columns = ["id", "report_no", "received_at", *(c for c in schema.names if c not in ("id", *NEWEST))]
    return read_current(read_batches(spark, f"{run}/out"), columns)
