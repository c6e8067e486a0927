"""Series of accidents in quick succession in one county, noticed while they go on.

The stream keeps one small state row per accident and half hour, and writes the
rows that a batch changed. Starts within one half hour belong together in any
case, so a reader finds the series from a few rows per county and day; it can
do so after any batch. Late rows count however late they arrive, and may extend a series or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.temporal import epoch_seconds
from crashlens.session import new_run_dir
from crashlens.sources.tables import table_path
from crashlens.schema import TABLE_SCHEMAS
from crashlens.streaming.runner import file_stream, read_batches, run_until_caught_up, write_batch

#: A series goes on if the next accident starts at most so long after the last; so many accidents make it a burst.
GAP_MINUTES, BURST_ACCIDENTS = 30, 3
MOST_SEVERE = 4


def burst_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write what each micro-batch changed, per county, half hour and accident, to a folder of its own under ``out_path``."""
    slot = F.floor(epoch_seconds("start_time") / (60 * GAP_MINUTES)).alias("slot")
    starts = stream.groupBy("state", "county", slot, "id").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"), F.max(F.col("severity") == MOST_SEVERE).alias("severe"))
    writer = starts.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(batch, out_path, n))
    run_until_caught_up(writer, checkpoint)


def read_bursts(written: DataFrame, least: int = BURST_ACCIDENTS) -> DataFrame:
    """The series of at least ``least`` accidents, as far as the rows written so far tell.

    Later versions of a row only widen it, so versions need not be told apart.
    """
    times = [F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start")]
    slots = written.groupBy("state", "county", "slot").agg(*times)
    in_time = Window.partitionBy("state", "county").orderBy("slot")
    pause = F.col("first_start") - F.lag("last_start").over(in_time)
    begins = F.when(pause.isNull() | (pause > F.make_dt_interval(mins=F.lit(GAP_MINUTES))), F.col("first_start"))
    series = slots.withColumn("begins", begins).select(
        F.col("state").alias("of_state"), F.col("county").alias("of_county"), F.col("slot").alias("of_slot"),
        F.last("begins", ignorenulls=True).over(in_time).alias("series"))
    same = F.col("state").eqNullSafe(F.col("of_state")) & (F.col("county") == F.col("of_county")) & (F.col("slot") == F.col("of_slot"))
    accidents = written.join(series, same).groupBy("state", "county", "series", "id").agg(F.max("last_start").alias("last_start"), F.max("severe").alias("severe"))
    return accidents.groupBy("state", "county", F.col("series").alias("first_start")).agg(
        F.max("last_start").alias("last_start"), F.count("*").alias("accidents_count"), F.count_if("severe").alias("severe_count"),
    ).where(F.col("accidents_count") >= least)


def accident_bursts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Series of three or more accidents in one county, each at most half an hour after the one before."""
    run = new_run_dir(spark, "accident_bursts")
    stream = file_stream(spark, table_path(folder, "accidents"), TABLE_SCHEMAS["accidents"], max_files)
    burst_stream(stream, f"{run}/out", f"{run}/checkpoint")
    return read_bursts(read_batches(spark, f"{run}/out"))
