"""Ingest job: raw CSV extract lines to the typed accident table and a quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from crashlens.session import new_run_dir
from crashlens.sources import tables
from crashlens.sources.csv_text import OUTPUT_COLUMNS, good_rows, parse_csv_lines, quarantined_lines


def run_ingest_job(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse ``lines`` and write the typed rows and the quarantined lines as Parquet.

    Each write replaces earlier output and commits as a whole, so a rerun
    after a stop leaves exactly one complete copy. Every line is parsed once:
    the parsed lines are persisted (spilling to disk as needed) for the two
    writes, since filtering on the parse result would otherwise re-parse.
    """
    parsed = parse_csv_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good_rows(parsed).write.mode("overwrite").parquet(table_path)
        quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def ingest_accident_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the extract lines of ``folder`` into a fresh run folder; return the typed table."""
    run = new_run_dir(spark, "ingest_accident_csv")
    run_ingest_job(tables.csv_lines(spark, folder), f"{run}/accidents", f"{run}/quarantine")
    typed = spark.read.parquet(f"{run}/accidents")
    return typed.select(*OUTPUT_COLUMNS)

