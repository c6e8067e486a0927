"""Cleaning job: from the raw 49-column accident table to the 47-column clean table.

Fills, in the order they apply:

* 0 in humidity, precipitation, wind chill, wind speed and visibility;
  the national means in temperature and pressure;
* the national modes in the sunrise/sunset, civil and astronomical twilight,
  wind direction and weather condition flags;
* 201 in the traffic message code and ``Accident`` in the description;
* the state's most frequent city, time zone, zip code, airport code and
  street number (round numbers over-reported by the feeds excluded);
* nautical twilight from the start hour; the weather time from the start time.

The end coordinates are dropped. Asked for a subset of columns, the job
applies only the fills those columns need, so a report over the state and
severity never computes the per-state lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.impute import fill_constants, fill_day_night, fill_from, fill_group_mode, group_modes
from crashlens.operators.profile import null_counts, null_profile
from crashlens.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    DAY_HOURS,
    DEFAULT_FILLS,
    EXCLUDED_STREET_NUMBERS,
    MEAN_FILLS,
    MODE_FILLS,
    STATE_MODE_COLUMNS,
    ZERO_FILLED,
)
from crashlens.session import new_run_dir
from crashlens.sources import tables

CONSTANT_FILLS = {**{c: 0.0 for c in ZERO_FILLED}, **MEAN_FILLS, **MODE_FILLS, **DEFAULT_FILLS}
STATE_MODE_EXCLUDE = {"number": EXCLUDED_STREET_NUMBERS}


def state_mode_lookup(raw: DataFrame, columns: Sequence[str] = STATE_MODE_COLUMNS) -> DataFrame:
    """Per-state fill values: one row per non-null state, one column per filled column."""
    return group_modes(raw, "state", list(columns), STATE_MODE_EXCLUDE)


def _inputs_for(columns: Sequence[str]) -> list[str]:
    needed = set(columns)
    if "nautical_twilight" in needed or "weather_timestamp" in needed:
        needed.add("start_time")
    if needed & set(STATE_MODE_COLUMNS):
        needed.add("state")
    return [c for c in CLEAN_COLUMNS if c in needed]


def clean_accidents(
    raw: DataFrame, columns: Sequence[str] | None = None, known: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The clean table, or the listed columns of it, as a lazy DataFrame.

    One row per raw row, repeats kept, present values unchanged. The per-state
    values come from ``known``, by default ``raw`` itself. ``keep`` names
    further columns of ``raw`` to carry along unchanged.
    """
    columns = list(columns) if columns is not None else list(CLEAN_COLUMNS)
    unknown = [c for c in columns if c not in CLEAN_COLUMNS]
    if unknown:
        raise ValueError(f"not a column of the clean table: {unknown}")
    df = raw.select(*keep, *_inputs_for(columns))
    df = fill_constants(df, CONSTANT_FILLS)
    by_state = [c for c in STATE_MODE_COLUMNS if c in columns]
    if by_state:
        df = fill_group_mode(df, "state", by_state, lookup=state_mode_lookup(raw if known is None else known, by_state))
    if "nautical_twilight" in columns:
        df = fill_day_night(df, "nautical_twilight", "start_time", DAY_HOURS)
    if "weather_timestamp" in columns:
        df = fill_from(df, "weather_timestamp", "start_time")
    return df.select(*keep, *columns)


def clean_table(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean table built from the raw ``accidents`` table of ``folder``."""
    return clean_accidents(tables.accidents(spark, folder), columns)


def run_clean_job(
    spark: SparkSession, raw: DataFrame, out_path: str, partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Clean ``raw`` and write the result as Parquet to ``out_path``, replacing earlier output.

    The write commits as a whole: a run stopped half way leaves no partial
    table visible, and a rerun overwrites, so one complete copy remains. With
    ``partition_by`` (for example ``["state"]``) the table is written in one
    folder per value, so later filters on those columns skip whole folders.
    The rows are first rebalanced on those columns: each task writes few
    folders, and adaptive execution splits a value holding a large share of
    the rows over several tasks instead of one. The null counts before and
    after cleaning are stored beside the table, in ``<out_path>_null_profile``.
    """
    clean = clean_accidents(raw)
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = clean.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(out_path)
    written = spark.read.schema(CLEAN_SCHEMA).parquet(out_path).select(*CLEAN_COLUMNS)
    profile_path = f"{out_path.rstrip('/')}_null_profile"
    null_profile(raw, written).coalesce(1).write.mode("overwrite").parquet(profile_path)
    return {
        "table": written,
        "nulls_before": null_counts(raw),
        "nulls_after": null_counts(written),
        "null_profile": spark.read.parquet(profile_path),
    }


def clean_accidents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job over ``folder`` into a fresh run folder; return the written table."""
    out = new_run_dir(spark, "clean_accidents") + "/clean"
    return run_clean_job(spark, tables.accidents(spark, folder), out)["table"]


def cleaning_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null values of every raw column before and after cleaning, as stored beside the clean table."""
    out = new_run_dir(spark, "cleaning_null_profile") + "/clean"
    return run_clean_job(spark, tables.accidents(spark, folder), out)["null_profile"]


def state_mode_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state fill values of city, time zone, zip code, airport code and street number."""
    return state_mode_lookup(tables.accidents(spark, folder))


def complete_rows(clean: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any double."""
    return clean.dropna(how="any")


def complete_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with no null in any column and no NaN in any double."""
    return complete_rows(clean_table(spark, folder))


__all__ = [
    "CONSTANT_FILLS",
    "clean_accidents",
    "clean_table",
    "run_clean_job",
    "state_mode_lookup",
    "complete_rows",
]
