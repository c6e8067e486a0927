"""Data-quality jobs over the raw feeds: repeats, revisions, broken records,
unknown stations, and weather gaps filled from station readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import asof, quality
from crashlens.operators.joins import left_join_skipping_null_keys
from crashlens.plans.cleaning import CONSTANT_FILLS
from crashlens.schema import WEATHER_FIELDS
from crashlens.session import new_run_dir
from crashlens.sources import tables

# Readings older than this before the weather time are not used to fill it.
WEATHER_LOOKBACK_SECONDS = 3 * 3600


def distinct_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every accident row delivered more than once with identical content."""
    return quality.distinct_rows(tables.accidents(spark, folder))


def conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, with their row count and number of distinct versions."""
    return quality.id_versions(tables.accidents(spark, folder), "id")


def validate_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accident rows breaking a record rule: id and the codes of the rules broken."""
    _, bad = quality.split_valid(tables.accidents(spark, folder))
    return bad.select("id", "reasons")


def run_validation_job(raw: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid rows and quarantined rows (with reasons) to separate tables.

    The rules are evaluated once per row; the tagged rows are written twice
    with complementary filters, each write replacing earlier output.
    """
    tagged = quality.with_reasons(raw)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(valid_path)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)


def validate_accidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`run_validation_job` into a fresh run folder; return the quarantine's ids and reasons."""
    run = new_run_dir(spark, "validate_accidents")
    run_validation_job(tables.accidents(spark, folder), f"{run}/valid", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select("id", "reasons")


def unknown_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes of accident rows that are not known weather stations, with their row counts.

    The accident side is counted per code first, so the anti join compares
    two tables of distinct codes.
    """
    counts = (
        tables.accidents(spark, folder)
        .where(F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = tables.airports(spark, folder).select("airport_code")
    return counts.join(known, "airport_code", "left_anti")


def weather_asof_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing weather fields from the station's latest reading within 3 hours before the weather time.

    The weather time is the reading time recorded with the accident, or its
    start time when that is missing.
    """
    rows = tables.accidents(spark, folder).select(
        "id",
        "airport_code",
        F.coalesce("weather_timestamp", "start_time").alias("t"),
        *WEATHER_FIELDS,
    )
    readings = tables.weather_obs(spark, folder)
    filled = asof.asof_fill(rows, readings, "airport_code", "t", "obs_time", WEATHER_FIELDS, WEATHER_LOOKBACK_SECONDS)
    return filled.select("id", "t", *WEATHER_FIELDS)


def station_reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport station: its accidents, those with a usable temperature reading of the
    station within 3 hours before the weather time, and their percentage.

    Shows where the weather gap fill can help and where a station's feed is
    thin. Accidents without a station code are not counted.
    """
    rows = tables.accidents(spark, folder).where(F.col("airport_code").isNotNull()).select(
        "airport_code", F.coalesce("weather_timestamp", "start_time").alias("t")
    )
    readings = tables.weather_obs(spark, folder)
    latest = asof.latest_readings(rows, readings, "airport_code", "t", "obs_time", ["temperature_f"], WEATHER_LOOKBACK_SECONDS)
    per_probe = rows.groupBy("airport_code", "t").agg(F.count(F.lit(1)).alias("n"))
    joined = per_probe.join(latest, ["airport_code", "t"], "left")
    out = joined.groupBy("airport_code").agg(
        F.sum("n").alias("accidents_count"),
        F.sum(F.when(F.col("temperature_f").isNotNull(), F.col("n")).otherwise(0)).alias("covered_count"),
    )
    return out.withColumn("covered_pct", F.col("covered_count") * F.lit(100.0) / F.col("accidents_count"))


def weather_fill_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far the fixed fill value and the station's latest reading lie from weather values that are known.

    Every known value is treated as missing. Errors are mean absolute
    differences, or the share of differing texts, over the rows that have a
    station reading, so that both fills are judged on the same rows.
    """
    rows = tables.accidents(spark, folder).select("airport_code", F.coalesce("weather_timestamp", "start_time").alias("t"), *WEATHER_FIELDS)
    latest = asof.latest_readings(rows, tables.weather_obs(spark, folder), "airport_code", "t", "obs_time", WEATHER_FIELDS, WEATHER_LOOKBACK_SECONDS)
    both = left_join_skipping_null_keys(rows, latest.withColumnsRenamed({f: f"station_{f}" for f in WEATHER_FIELDS}), ["airport_code", "t"])

    def compared(field: str) -> Column:
        text = isinstance(CONSTANT_FILLS[field], str)
        known = F.col(field).isNotNull() if text else F.col(field).isNotNull() & ~F.isnan(field)
        judged = known & F.col(f"station_{field}").isNotNull()
        error = lambda fill: F.when(judged, (F.col(field) != fill).cast("double") if text else F.abs(F.col(field) - fill))
        return F.struct(
            F.lit(field).alias("column_name"), F.count_if(known).alias("known_count"), F.count_if(judged).alias("station_count"),
            F.avg(error(F.lit(CONSTANT_FILLS[field]))).alias("fixed_error"), F.avg(error(F.col(f"station_{field}"))).alias("station_error"))

    return both.agg(F.array(*map(compared, WEATHER_FIELDS)).alias("fields")).select(F.explode("fields").alias("f")).select("f.*")
