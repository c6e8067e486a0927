"""Streaming weather gap fill: arriving accidents filled from station readings.

Each micro-batch of accidents is filled with the as-of fill of the batch jobs
against the readings table as it stands when the batch runs (a stream-static
join): a reading counts if it has landed by then. The readings are pruned to
the batch's time range first, so Parquet statistics skip the rest of the
table. Output goes to one folder per batch id, so a re-run batch replaces
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.asof import asof_fill
from crashlens.schema import ACCIDENT_SCHEMA, WEATHER_FIELDS, WEATHER_OBS_SCHEMA
from crashlens.session import new_run_dir
from crashlens.sources.tables import stage
from crashlens.streaming.runner import file_stream, read_batches, run_until_caught_up, write_batch

LOOKBACK_SECONDS = 3 * 3600
OUTPUT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    *[ACCIDENT_SCHEMA[c] for c in WEATHER_FIELDS],
])


def weather_fill_stream(
    stream: DataFrame, readings_path: str, out_path: str, checkpoint: str, lookback_seconds: int = LOOKBACK_SECONDS
) -> None:
    """Fill the weather fields of arriving accidents from the readings at ``readings_path``."""
    rows = stream.select(
        "id", "airport_code", F.coalesce("weather_timestamp", "start_time").alias("t"), *WEATHER_FIELDS
    )

    def fill(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored, not held in memory: one batch can be as large as the backlog.
        batch = stage(batch, "arrivals")
        span = batch.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
        readings = spark.read.schema(WEATHER_OBS_SCHEMA).parquet(readings_path)
        if span.lo is not None:
            # Wall-clock literals: a plain one would be an instant in the session's time zone.
            first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (span.lo, span.hi))
            lo = first - F.make_dt_interval(secs=F.lit(lookback_seconds))
            readings = readings.where((F.col("obs_time") >= lo) & (F.col("obs_time") <= last))
        filled = asof_fill(batch, readings, "airport_code", "t", "obs_time", WEATHER_FIELDS, lookback_seconds)
        write_batch(filled.select("id", "t", *WEATHER_FIELDS), out_path, batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(fill), checkpoint)


def stream_weather_asof_fill(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each accident of the streamed table with its missing weather fields filled from the
    station's latest usable reading within 3 hours before the weather time."""
    run = new_run_dir(spark, "stream_weather_asof_fill")
    stream = file_stream(spark, f"{folder.rstrip('/')}/accidents.parquet", ACCIDENT_SCHEMA, max_files)
    weather_fill_stream(stream, f"{folder.rstrip('/')}/weather_obs.parquet", f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", OUTPUT_SCHEMA)
