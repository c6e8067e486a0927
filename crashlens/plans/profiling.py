"""Missing-data profiles of the raw accident table and the statistics behind its fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import impute, profile
from crashlens.schema import MEAN_FILLS, MODE_FILLS, STATE_MODE_COLUMNS
from crashlens.sources import tables

# Category columns filled with one national mode, in the order they are profiled.
MODE_FILLED = ["sunrise_sunset", "civil_twilight", "astronomical_twilight", "wind_direction", "weather_condition"]
assert set(MODE_FILLED) == set(MODE_FILLS)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the null count of every raw column (NaN is a value, not a null)."""
    return profile.null_counts(tables.accidents(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows (repeats included) and columns of the raw table."""
    return profile.row_count(tables.accidents(spark, folder))


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of temperature and pressure over their present values, the basis of their fills."""
    return impute.column_means(tables.accidents(spark, folder), list(MEAN_FILLS))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value of the five category columns filled by their national mode."""
    return profile.value_counts(tables.accidents(spark, folder), MODE_FILLED)


def modes_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, every most frequent value of the five state-filled columns, ties included."""
    return impute.modes_with_ties(tables.accidents(spark, folder), "state", STATE_MODE_COLUMNS)


def max_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and state-filled column, the highest row count any one value reaches."""
    return impute.max_count_by_group(tables.accidents(spark, folder), "state", STATE_MODE_COLUMNS)


def null_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and column: the state's rows and those where the column is null."""
    return profile.null_counts_by_group(tables.accidents(spark, folder), "state")
