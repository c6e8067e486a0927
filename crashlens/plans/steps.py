"""Single steps of the cleaning and model preparation, each runnable on its own.

Every function applies one step to the whole raw accident table of
``folder`` (or to data Spark derives from it) and returns the result, so a
step can be inspected, timed or re-run without the rest of its job.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.numeric import nan_to_null
from crashlens.functions.temporal import calendar_parts, weekday_name
from crashlens.operators import impute
from crashlens.operators.joins import join_lookup
from crashlens.operators.model import FEATURE_COLUMNS, model_features, with_label
from crashlens.plans.cleaning import STATE_MODE_EXCLUDE, clean_accidents, state_mode_lookup
from crashlens.schema import (
    DEFAULT_FILLS,
    END_POSITION,
    EXCLUDED_STREET_NUMBERS,
    MEAN_FILLS,
    MODE_FILLS,
    MODEL_CATEGORIES,
    MODEL_FLOAT_MEASURES,
    ZERO_FILLED,
)
from crashlens.sources import tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.accidents(spark, folder)


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """0 in missing humidity, precipitation, wind chill, wind speed and visibility."""
    return impute.fill_constants(_raw(spark, folder), {c: 0.0 for c in ZERO_FILLED})


def fill_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing temperature and pressure filled with their mean over the table, to 2 decimals.

    The means are one aggregation; the one-row result is a scalar subquery
    per column, so no join is needed.
    """
    raw = _raw(spark, folder)
    means = {c: F.round(raw.select(F.avg(nan_to_null(c))).scalar(), 2) for c in MEAN_FILLS}
    return raw.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(c), mean).otherwise(F.col(c)) for c, mean in means.items()
    })


def fill_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing day/night flags, wind direction and weather filled with the table's most
    frequent value of each (ties to the smallest), computed in one grouped pass."""
    raw = _raw(spark, folder)
    columns = list(MODE_FILLS)
    counts = impute.group_value_counts(raw.withColumn("__all", F.lit(1)), "__all", columns).where(~F.col("missing"))
    ranked = F.struct((-F.col("n")).alias("neg_n"), F.col("v_text").alias("v"))
    modes = counts.agg(*[F.min(F.when(F.col("column_name") == c, ranked)).getField("v").alias(c) for c in columns])
    # One small aggregation; each column's mode is read from it as a scalar.
    return raw.withColumns({c: F.coalesce(F.col(c), modes.select(c).scalar()) for c in columns})


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """201 in a missing traffic message code and 'Accident' in a missing description."""
    return impute.fill_constants(_raw(spark, folder), DEFAULT_FILLS)


def _fill_by_state(spark: SparkSession, folder: str, column: str) -> DataFrame:
    raw = _raw(spark, folder)
    return impute.fill_group_mode(raw, "state", [column], STATE_MODE_EXCLUDE, lookup=state_mode_lookup(raw, [column]))


def fill_city_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Missing city filled with the state's most frequent city."""
    return _fill_by_state(spark, folder, "city")


def fill_timezone_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Missing time zone filled with the state's most frequent time zone."""
    return _fill_by_state(spark, folder, "timezone")


def fill_zipcode_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Missing zip code filled with the state's most frequent zip code."""
    return _fill_by_state(spark, folder, "zipcode")


def fill_airport_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Missing airport code filled with the state's most frequent airport code."""
    return _fill_by_state(spark, folder, "airport_code")


def fill_number_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Missing street number filled with the state's most frequent one, over-reported round numbers excluded."""
    return _fill_by_state(spark, folder, "number")


def fill_day_night(spark: SparkSession, folder: str) -> DataFrame:
    """Missing nautical twilight taken from the start hour: 7 to 17 is day."""
    return impute.fill_day_night(_raw(spark, folder), "nautical_twilight", "start_time")


def fill_from_column(spark: SparkSession, folder: str) -> DataFrame:
    """Missing weather time taken from the start time."""
    return impute.fill_from(_raw(spark, folder), "weather_timestamp", "start_time")


def clean_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every fill and the column drop, as one lazy plan (the clean table, unwritten)."""
    return clean_accidents(_raw(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without the end coordinates."""
    return _raw(spark, folder).drop(*END_POSITION)


def exclude_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's most frequent street numbers (ties kept) other than the over-reported round ones."""
    modes = impute.modes_with_ties(_raw(spark, folder), "state", ["number"])
    excluded = [str(v) for v in EXCLUDED_STREET_NUMBERS]
    return modes.where(~F.col("value").isin(excluded)).select("state", F.col("value").cast("double").alias("number"), "n")


def join_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row with its state's fill values attached (null for a null or unknown state)."""
    raw = _raw(spark, folder)
    lookup = state_mode_lookup(raw)
    renamed = lookup.select("state", *[F.col(c).alias(f"state_{c}") for c in lookup.columns if c != "state"])
    return join_lookup(raw, renamed, on="state", how="left")


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with distance, temperature, humidity, pressure and visibility as 32-bit floats."""
    return _raw(spark, folder).withColumns({c: F.col(c).cast("float") for c in MODEL_FLOAT_MEASURES})


def single_state(spark: SparkSession, folder: str, state: str = "CA") -> DataFrame:
    """The model rows of one state, without state and time zone."""
    return model_features(clean_accidents(_raw(spark, folder))).where(F.col("state") == state).drop("state", "timezone")


def calendar_parts_query(spark: SparkSession, folder: str) -> DataFrame:
    """id and the hour, month, year, weekday (1 = Sunday) and day of month of the start time."""
    parts = calendar_parts("start_time")
    return _raw(spark, folder).select("id", *[v.alias(k) for k, v in parts.items()])


def weekday_name_query(spark: SparkSession, folder: str) -> DataFrame:
    """id, weekday number (1 = Sunday) and English weekday name of the start date."""
    return _raw(spark, folder).select(
        "id", F.dayofweek("start_time").alias("day_of_week"), weekday_name("start_time").alias("weekday_name")
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, label and the assembled feature vector of every model row (categories indexed
    by frequency over the same rows)."""
    rows = with_label(model_features(clean_accidents(_raw(spark, folder))))
    indexed = [f"{c}_index" for c in MODEL_CATEGORIES]
    indexer = StringIndexer(inputCols=MODEL_CATEGORIES, outputCols=indexed, handleInvalid="keep").fit(rows)
    assembler = VectorAssembler(inputCols=[*FEATURE_COLUMNS, *indexed], outputCol="features")
    return assembler.transform(indexer.transform(rows)).select("id", "label", "features")


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state and severity through Spark SQL over a temporary view."""
    _raw(spark, folder).createOrReplaceTempView("accidents_raw")
    return spark.sql(
        "SELECT state, severity, count(*) AS state_severity_count FROM accidents_raw GROUP BY state, severity"
    )
