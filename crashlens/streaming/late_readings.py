"""Streaming weather gap fill that waits for readings which land after their report.

Reports and station readings arrive as two streams. A report is held back until
something received later than its wait shows that the wait is over; then it is
filled from the readings received by that time and passed on. Which
readings count depends on when they were received alone. If files are read out of order,
and a reading turns up that a report already passed on should have had, the
report is passed on again, and the newer version counts.

Each micro-batch stores what arrived in folders of its own and derives its output from the folders
up to its own, so a batch run again after a restart replaces itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numeric import floor_div
from crashlens.functions.temporal import epoch_seconds
from crashlens.schema import ACCIDENT_SCHEMA, WEATHER_FIELDS
from crashlens.session import new_run_dir
from crashlens.sources.tables import table_path
from crashlens.streaming.runner import file_stream, run_until_caught_up, write_batch

WAIT_SECONDS = 2 * 3600
LOOKBACK_SECONDS = 3 * 3600

_WEATHER = [T.StructField(c, ACCIDENT_SCHEMA[c].dataType) for c in WEATHER_FIELDS]
_REPORT = T.StructType([
    T.StructField("report_no", T.LongType()), T.StructField("id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("airport_code", T.StringType()), T.StructField("t", T.TimestampNTZType()), *_WEATHER])
_READING = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("airport_code", T.StringType()), T.StructField("obs_time", T.TimestampNTZType()), *_WEATHER])
_CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType())])
_FILLED = ["report_no", "id", "t", *WEATHER_FIELDS]


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def _moment(time: datetime) -> Column:
    """A wall-clock literal; a plain one would be an instant in the session's time zone."""
    return F.lit(str(time)).cast("timestamp_ntz")


def _usable(field: str) -> Column:
    present = F.col(field).isNotNull()
    return present if isinstance(ACCIDENT_SCHEMA[field].dataType, T.StringType) else present & ~F.isnan(field)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything stored so far, with the ``batch_id`` it came in."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def readings_in_time(reports: DataFrame, readings: DataFrame, wait_seconds: int) -> DataFrame:
    """Each report with the readings that may fill it: of its station, taken within the look-back, received within the wait."""
    hour = lambda time: floor_div(epoch_seconds(time), F.lit(3600))
    first = F.col("t") - _seconds(LOOKBACK_SECONDS)
    wanted = reports.where("airport_code is not null and t is not null").select(
        "report_no", "t", "airport_code", F.col("received_at").alias("reported_at"), F.explode(F.sequence(hour(first), hour("t"))).alias("hour"))
    found = wanted.join(readings.withColumn("hour", hour("obs_time")), ["airport_code", "hour"])
    return found.where((F.col("obs_time") <= F.col("t")) & (F.col("obs_time") >= first) & (F.col("received_at") <= F.col("reported_at") + _seconds(wait_seconds)))


def filled_reports(reports: DataFrame, readings: DataFrame, wait_seconds: int) -> DataFrame:
    """``reports`` with each missing field taken from the latest reading in time that has it; ties go to the largest value."""
    complete = F.lit(True)
    for field in WEATHER_FIELDS:
        complete = complete & _usable(field)
    latest = readings_in_time(reports.where(~complete), readings, wait_seconds).groupBy("report_no").agg(
        *(F.max(F.when(_usable(f), F.struct("obs_time", F.col(f).alias("value")))).getField("value").alias(f"from_{f}") for f in WEATHER_FIELDS))
    joined = reports.join(latest, "report_no", "left")
    return joined.select("report_no", "id", "t", *(F.when(_usable(f), F.col(f)).otherwise(F.col(f"from_{f}")).alias(f) for f in WEATHER_FIELDS))


def _clock(spark: SparkSession, path: str, before: int | None = None) -> datetime | None:
    """The latest time at which anything had been received, before a batch or so far."""
    clock = _stored(spark, f"{path}/clock", _CLOCK)
    return (clock if before is None else clock.where(F.col("batch_id") < before)).agg(F.max("latest")).first()[0]


def _near(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """The readings taken in the time span that the reports need, so that statistics skip the files of other times."""
    first, last = reports.agg(F.min("t"), F.max("t")).first()
    if first is None:
        return readings.limit(0)
    return readings.where((F.col("obs_time") >= _moment(first) - _seconds(LOOKBACK_SECONDS)) & (F.col("obs_time") <= _moment(last)))


def waiting_fill_stream(reports: DataFrame, readings: DataFrame, path: str, checkpoint: str, wait_seconds: int = WAIT_SECONDS) -> None:
    """Fill arriving ``reports`` from arriving ``readings`` under ``path``; :func:`passed_on` reads the result.

    Both streams have the columns of the live tables.
    """
    report = F.struct(*(F.coalesce("weather_timestamp", "start_time").alias(c) if c == "t" else F.col(c) for c in _REPORT.names))
    arriving = reports.select(report.alias("report"), F.lit(None).cast(_READING).alias("reading")).unionByName(
        readings.select(F.lit(None).cast(_REPORT).alias("report"), F.struct(*_READING.names).alias("reading")))

    def pass_on(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            write_batch(batch.where("report is not null").select("report.*"), f"{path}/reports", number)
            write_batch(batch.where("reading is not null").select("reading.*"), f"{path}/readings", number)
            write_batch(batch.agg(F.max(F.coalesce("report.received_at", "reading.received_at")).alias("latest")), f"{path}/clock", number)
        finally:
            batch.unpersist()
        before, now = _clock(spark, path, number), _clock(spark, path, number + 1)
        came = F.col("batch_id")
        stored = _stored(spark, f"{path}/reports", _REPORT).where(came <= number)
        landed = _stored(spark, f"{path}/readings", _READING).where(came <= number)
        over = lambda time: F.lit(False) if time is None else F.col("received_at") <= _moment(time) - _seconds(wait_seconds)
        due = stored.where(over(now) & ((came == number) | ~over(before)))
        if before is not None:
            # Readings out of order: received before something that an earlier batch held.
            late = landed.where((came == number) & (F.col("received_at") <= _moment(before))).drop("batch_id")
            if not late.isEmpty():
                again = readings_in_time(stored.where(over(before) & (came < number)), late, wait_seconds).select("report_no").distinct()
                due = due.unionByName(stored.where(over(before) & (came < number)).join(again, "report_no", "left_semi"))
        due = due.drop("batch_id")
        write_batch(filled_reports(due, _near(landed.drop("batch_id"), due), wait_seconds), f"{path}/filled", number)

    run_until_caught_up(arriving.writeStream.foreachBatch(pass_on), checkpoint)


def passed_on(spark: SparkSession, path: str) -> DataFrame:
    """The reports whose wait is over, each in its newest version."""
    schema = T.StructType([f for f in _REPORT.fields if f.name in _FILLED])
    newest = _stored(spark, f"{path}/filled", schema).groupBy("report_no").agg(F.max(F.struct("batch_id", *_FILLED)).alias("last"))
    return newest.select(*(F.col(f"last.{c}").alias(c) for c in _FILLED))


def still_waiting(spark: SparkSession, path: str, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """The reports held back, filled from the readings that have landed so far: final once both streams have ended."""
    held = _stored(spark, f"{path}/reports", _REPORT).drop("batch_id")
    now = _clock(spark, path)
    if now is not None:
        held = held.where(F.col("received_at") > _moment(now) - _seconds(wait_seconds))
    return filled_reports(held, _near(_stored(spark, f"{path}/readings", _READING).drop("batch_id"), held), wait_seconds)


def stream_weather_asof_fill_late_readings(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each live report once, with its missing weather fields filled from the station readings of the 3 hours
    before that were received up to 2 hours after the report."""
    run = new_run_dir(spark, "stream_weather_asof_fill_late_readings")
    streams = [file_stream(spark, p, spark.read.parquet(p).schema, max_files) for p in (table_path(folder, "live_reports"), table_path(folder, "live_readings"))]
    waiting_fill_stream(*streams, f"{run}/out", f"{run}/checkpoint")
    if not spark.read.parquet(table_path(folder, "live_reports")).take(1):
        return spark.createDataFrame([], T.StructType([f for f in _REPORT.fields if f.name in _FILLED]))
    return passed_on(spark, f"{run}/out").unionByName(still_waiting(spark, f"{run}/out"))
