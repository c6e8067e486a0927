"""Shared pieces of the streaming jobs: sources, triggers and idempotent batch sinks.

Every job keeps its progress in a checkpoint folder: a restart resumes after
the last committed micro-batch and re-runs at most the batch in flight. Sinks
are written so that re-running a batch cannot duplicate output: either
Spark's file sink, whose log records committed files, or one folder per
batch id that a re-run overwrites.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (a file or a folder).

    The file stream source takes folders or globs; a glob lets it also read a
    single file, and matching only this name keeps neighbours out.
    """
    if re.search(r"[*?\[\]{}]", path):
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving at ``path``, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Start a query checkpointed at ``checkpoint``.

    With ``until_caught_up`` it processes everything available now, in as
    many batches as the source limits allow, and stops; otherwise it keeps
    running on new data.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    query = start(writer, checkpoint, until_caught_up=True)
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing an earlier attempt.

    A batch re-run after a restart produces the same rows and overwrites the
    same folder, so each row is stored once.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (the batch id dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    try:
        df = reader.parquet(path)
    except AnalysisException:
        # No batch has written yet (the stream had no input): an empty table.
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (for results re-emitted in full)."""
    df.write.mode("overwrite").parquet(path)
