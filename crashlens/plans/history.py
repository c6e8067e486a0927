"""Results kept up to date as data comes in: what was known about accidents when, and totals refreshed from new files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numeric import rounded_mean_of_hundredths
from crashlens.functions.temporal import duration_hundredths
from crashlens.operators.joins import join_lookup
from crashlens.session import new_run_dir
from crashlens.sources import tables
from crashlens.sources.csv_text import good_rows, parse_csv_lines

_TOTALS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("state", T.StringType()), T.StructField("severity", T.IntegerType()),
    T.StructField("accidents", T.LongType()), T.StructField("hundredths", T.LongType()), T.StructField("durations", T.LongType()),
    T.StructField("delivery", T.LongType())])
_COUNTED = T.StructType([T.StructField("files", T.LongType()), T.StructField("delivery", T.LongType())])


def known_states(reports: DataFrame) -> DataFrame:
    """One row per period in which an accident's newest report said the same: id, valid_from, valid_to and the content.

    Content is every column of ``reports`` besides id, report_no and
    received_at. A report that repeats it starts no new period. Periods of an
    accident follow each other without gaps; the last has no valid_to.
    """
    content = [c for c in reports.columns if c not in ("id", "report_no", "received_at")]
    newest = reports.groupBy("id", "received_at").agg(F.max(F.struct("report_no", F.struct(*content).alias("content"))).getField("content").alias("content"))
    in_order = Window.partitionBy("id").orderBy("received_at")
    changes = newest.withColumn("before", F.lag("content").over(in_order)).where(~F.col("content").eqNullSafe(F.col("before")))
    return changes.select("id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"), "content.*")


def known_at(states: DataFrame, moments: DataFrame) -> DataFrame:
    """Each (id, moment) with what was known about the accident then; moments before its first report give no row."""
    inside = (F.col("valid_from") <= F.col("moment")) & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    return moments.select("id", "moment").join(states, "id").where(inside)


def _totals(rows: DataFrame) -> DataFrame:
    rows = rows.select("file_name", "state", "severity", duration_hundredths("start_time", "end_time").alias("hundredths"))
    return rows.groupBy("file_name", "state", "severity").agg(
        F.count("*").alias("accidents"), F.sum("hundredths").alias("hundredths"), F.count("hundredths").alias("durations"))


def _store(totals: DataFrame, path: str, delivery: int, files: int) -> None:
    """Store a delivery's totals, then the one row that makes them count. A run that stops in between
    leaves totals that do not count, and the next one replaces them."""
    totals.write.mode("overwrite").parquet(f"{path}/totals/delivery={delivery}")
    totals.sparkSession.range(1).select(F.lit(files).cast("long").alias("files")).write.mode("overwrite").parquet(f"{path}/counted/delivery={delivery}")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    counted = spark.read.schema(_COUNTED).parquet(f"{path}/counted").select("delivery")
    return join_lookup(spark.read.schema(_TOTALS).parquet(f"{path}/totals"), counted, on="delivery", how="left_semi")


def start_totals(accidents: DataFrame, path: str) -> None:
    """Count the accidents known before any file is delivered."""
    _store(_totals(accidents.withColumn("file_name", F.lit(None).cast("string"))), path, 0, 0)


def add_delivery(lines: DataFrame, path: str) -> int:
    """Count the good lines of newly delivered extract files; returns how many files were new.

    ``lines`` holds the delivered files as whole. Files whose name is counted already are skipped.
    """
    spark = lines.sparkSession
    counted = _stored(spark, path).where("file_name is not null").select("file_name").distinct()
    new = join_lookup(lines, counted, on="file_name", how="left_anti")
    names = new.select("file_name").distinct()
    digest = F.sum(F.pmod(F.xxhash64("file_name"), F.lit(1 << 40)))
    files, delivery = names.agg(F.count("*"), digest).first()
    if files:
        # Files without a good line are noted too, with nothing counted.
        empty = names.select("file_name", *(F.lit(0 if f.name == "accidents" else None).cast(f.dataType).alias(f.name) for f in _TOTALS.fields[1:-1]))
        _store(_totals(good_rows(parse_csv_lines(new))).unionByName(empty), path, delivery, files)
    return files


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """Accidents and mean duration per state and severity over everything counted so far."""
    totals = _stored(spark, path).where("accidents > 0").groupBy("state", "severity").agg(
        *(F.sum(c).alias(c) for c in ("accidents", "hundredths", "durations")))
    mean = F.when(F.col("durations") > 0, rounded_mean_of_hundredths(F.col("hundredths"), F.nullif("durations", F.lit(0))))
    return totals.select("state", "severity", F.col("accidents").alias("accidents_count"), mean.alias("mean_duration_hr"))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about each accident at any moment, as live reports and their revisions came in."""
    return known_states(spark.read.parquet(tables.table_path(folder, "live_reports")))


def refreshed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per state and severity of the accident table, refreshed from the extract files without recounting it."""
    path = new_run_dir(spark, "refreshed_reports")
    start_totals(tables.accidents(spark, folder), path)
    add_delivery(tables.csv_lines(spark, folder), path)
    return current_totals(spark, path)
