"""Summary reports over the clean accident table.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame. Reports read only the clean columns they need;
columns the cleaning step does not touch (state, severity, times, flags) come
straight from the raw table, so such reports never compute a fill lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import rounded_mean_of_hundredths, share_whole_percent
from crashlens.functions.temporal import duration_hours, duration_hundredths, weekday_name
from crashlens.operators import aggregate as agg
from crashlens.plans.cleaning import clean_table
from crashlens.schema import ROAD_FLAGS, WEATHER_NUMERIC
from crashlens.sources import tables


def _clean(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return clean_table(spark, folder, list(columns))


# ---------------------------------------------------------------- counts by place


def count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state, most first."""
    return agg.count_sorted(_clean(spark, folder, "state"), ["state"], "state_count")


def count_by_state_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state and severity level, most first."""
    df = _clean(spark, folder, "state", "severity")
    return agg.count_sorted(df, ["state", "severity"], "state_severity_count")


def count_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per city, keyed by state and the filled city name, most first."""
    return agg.count_sorted(_clean(spark, folder, "state", "city"), ["state", "city"], "city_count")


def count_by_city_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state, filled city and severity, most first."""
    df = _clean(spark, folder, "state", "city", "severity")
    return agg.count_sorted(df, ["state", "city", "severity"], "city_severity_count")


def severe_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents of the highest severity (4) per state, most first."""
    df = _clean(spark, folder, "state", "severity").where(F.col("severity") == 4)
    return agg.count_sorted(df, ["state"], "severe_count")


def count_by_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per time zone, missing zones filled by the state's most frequent one."""
    return agg.count_by(_clean(spark, folder, "timezone"), ["timezone"], "accidents_count")


def count_by_tmc(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per traffic message code, a missing code counted as 201."""
    return agg.count_by(_clean(spark, folder, "tmc"), ["tmc"], "accidents_count")


# ---------------------------------------------------------------- counts by severity, light, weather


def count_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per severity level."""
    return agg.count_by(_clean(spark, folder, "severity"), ["severity"], "severity_count")


def count_by_day_night(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents by day and by night; a missing flag counts as day."""
    return agg.count_by(_clean(spark, folder, "sunrise_sunset"), ["sunrise_sunset"], "accidents_count")


def day_night_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents by day or night (a missing flag counts as day) and severity."""
    df = _clean(spark, folder, "sunrise_sunset", "severity")
    return agg.count_by(df, ["sunrise_sunset", "severity"], "accidents_count")


def count_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per weather condition; a missing condition counts as Cloudy."""
    return agg.count_by(_clean(spark, folder, "weather_condition"), ["weather_condition"], "accidents_count")


def weather_condition_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per weather condition (missing counts as Cloudy) and severity."""
    df = _clean(spark, folder, "weather_condition", "severity")
    return agg.count_by(df, ["weather_condition", "severity"], "accidents_count")


def count_by_road_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents near each of the 13 road features; one accident may count under several."""
    return agg.flag_counts(_clean(spark, folder, *ROAD_FLAGS), ROAD_FLAGS)


def road_feature_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents near each road feature, per severity level present."""
    return agg.flag_counts(_clean(spark, folder, "severity", *ROAD_FLAGS), ROAD_FLAGS, ["severity"])


# ---------------------------------------------------------------- counts over time


def count_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per start hour, 0 to 23, wall clock."""
    df = _clean(spark, folder, "start_time").select(F.hour("start_time").alias("hour"))
    return agg.count_by(df, ["hour"], "hour_count")


def count_by_hour_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per start hour and severity level."""
    df = _clean(spark, folder, "start_time", "severity").select(F.hour("start_time").alias("hour"), "severity")
    return agg.count_by(df, ["hour", "severity"], "hour_severity_count")


def count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per calendar month, all years pooled, most first."""
    df = _clean(spark, folder, "start_time").select(F.month("start_time").alias("month"))
    return agg.count_sorted(df, ["month"], "month_count")


def count_by_month_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per calendar month (years pooled) and severity, most first."""
    df = _clean(spark, folder, "start_time", "severity").select(F.month("start_time").alias("month"), "severity")
    return agg.count_sorted(df, ["month", "severity"], "month_severity_count")


def count_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per weekday, named in English after the real weekday of the date."""
    df = _clean(spark, folder, "start_time").select(weekday_name("start_time").alias("day_of_week"))
    return agg.count_by(df, ["day_of_week"], "accidents_per_weekday")


def count_by_day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per day of the month, 1 to 31."""
    df = _clean(spark, folder, "start_time").select(F.dayofmonth("start_time").alias("day_of_month"))
    return agg.count_by(df, ["day_of_month"], "accidents_per_day_of_month")


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per calendar year of the start time."""
    df = _clean(spark, folder, "start_time").select(F.year("start_time").alias("year"))
    return agg.count_by(df, ["year"], "accidents_count")


def count_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per (year, month) over the whole span; months without rows are absent."""
    df = _clean(spark, folder, "start_time").select(
        F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )
    return agg.count_by(df, ["year", "month"], "accidents_count")


def hour_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per weekday (1 = Sunday) and start hour: the grid of a weekly heat map."""
    df = _clean(spark, folder, "start_time").select(
        F.dayofweek("start_time").alias("day_of_week"), F.hour("start_time").alias("hour")
    )
    return agg.count_by(df, ["day_of_week", "hour"], "accidents_count")


def monthly_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state, year and month; months without rows are absent."""
    df = _clean(spark, folder, "state", "start_time").select(
        "state", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )
    return agg.count_by(df, ["state", "year", "month"], "accidents_count")


# ---------------------------------------------------------------- shares


def share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of all accidents as a whole percentage, rounded twice, largest first."""
    out = agg.share_by(_clean(spark, folder, "state"), "state")
    return out.orderBy(F.desc("percentage"), F.desc("count"), F.asc_nulls_first("state"))


def share_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each severity level's share of all accidents, a percentage with one decimal, largest first."""
    out = agg.share_by_one_decimal(_clean(spark, folder, "severity"), "severity")
    return out.orderBy(F.desc("percentage"), F.desc("count"), F.asc_nulls_first("severity"))


def severity_share_within_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the percentage of its accidents at each severity level, unrounded."""
    return agg.share_within(_clean(spark, folder, "state", "severity"), "state", "severity", "pct_of_state")


# ---------------------------------------------------------------- top k


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The ten states with most accidents, ranked 1 to 10, ties by state."""
    counts = agg.count_by(_clean(spark, folder, "state"), ["state"], "state_count")
    return agg.top_k(counts, "state_count", ["state"], 10)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (state, city) pairs with most accidents, ranked, ties by key."""
    counts = agg.count_by(_clean(spark, folder, "state", "city"), ["state", "city"], "city_count")
    return agg.top_k(counts, "city_count", ["state", "city"], 10)


def top_state_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen states with most accidents and their share of all accidents."""
    shares = agg.share_by(_clean(spark, folder, "state"), "state")
    return agg.top_k(shares, "count", ["state"], 15).select("state", "count", "percentage", "rank")


def top_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The ten weather conditions with most accidents, ranked, ties by name."""
    counts = agg.count_by(_clean(spark, folder, "weather_condition"), ["weather_condition"], "accidents_count")
    return agg.top_k(counts, "accidents_count", ["weather_condition"], 10)


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """The three cities with most accidents in each state, ranked within the state."""
    counts = agg.count_by(_clean(spark, folder, "state", "city"), ["state", "city"], "city_count")
    return agg.top_k_per_group(counts, "state", "city_count", ["city"], 3)


# ---------------------------------------------------------------- means and quantiles


def mean_wind_chill(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wind chill per severity, 2 decimals (missing readings filled with 0)."""
    df = _clean(spark, folder, "severity", "wind_chill_f")
    return agg.mean_by(df, ["severity"], ["wind_chill_f"], ["windchillmean"], scale=2)


def weather_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each filled numeric weather reading per severity, unrounded."""
    df = _clean(spark, folder, "severity", *WEATHER_NUMERIC)
    return agg.mean_by(df, ["severity"], WEATHER_NUMERIC)


def _with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_hr", duration_hours("start_time", "end_time"))


def _hundredths(df: DataFrame) -> DataFrame:
    """Duration in whole hundredths of an hour, the exact form of ``duration_hr``."""
    return df.withColumn("__h", duration_hundredths("start_time", "end_time"))


def mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the rounded duration in hours per severity, negative ones included, 2 decimals."""
    df = _hundredths(_clean(spark, folder, "severity", "start_time", "end_time"))
    out = df.groupBy("severity").agg(F.sum("__h").alias("__s"), F.count("__h").alias("__n"))
    return out.select("severity", rounded_mean_of_hundredths(F.col("__s"), F.col("__n")).alias("mean_duration_by_severity"))


def median_wind_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median wind speed per severity, an observed value."""
    df = _clean(spark, folder, "severity", "wind_speed_mph")
    return agg.approx_quantiles_by(df, ["severity"], "wind_speed_mph", [0.5], ["med_val_windspeed"])


QUARTILE_NAMES = ["q25_wind_speed", "q50_wind_speed", "q75_wind_speed"]


def quartiles_wind_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of wind speed per severity, observed values."""
    df = _clean(spark, folder, "severity", "wind_speed_mph")
    return agg.approx_quantiles_by(df, ["severity"], "wind_speed_mph", [0.25, 0.5, 0.75], QUARTILE_NAMES)


def quartiles_wind_speed_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of wind speed per severity, observed values."""
    df = _clean(spark, folder, "severity", "wind_speed_mph")
    return agg.exact_quantiles_by(df, "severity", "wind_speed_mph", [25, 50, 75], QUARTILE_NAMES)


def duration_quartiles_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of the duration in hours per severity."""
    df = _with_duration(_clean(spark, folder, "severity", "start_time", "end_time"))
    names = ["q25_duration_hr", "q50_duration_hr", "q75_duration_hr"]
    return agg.exact_quantiles_by(df, "severity", "duration_hr", [25, 50, 75], names)


# ---------------------------------------------------------------- durations


def duration_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each accident's duration in hours, 2 decimals; null without an end time."""
    df = tables.accidents(spark, folder)
    return df.select("id", duration_hours("start_time", "end_time").alias("duration_hr"))


def valid_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents whose rounded duration is not negative (a -17 s one rounds to 0 and stays)."""
    return duration_hours_query(spark, folder).where(F.col("duration_hr") >= 0)


# ---------------------------------------------------------------- per-state summary


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per state: accidents, severe ones, share, mean duration, most common weather.

    One pass counts per (state, weather); a second, small aggregation per
    state sums them and picks the most common weather, so no join is needed.
    """
    df = _hundredths(_clean(spark, folder, "state", "severity", "start_time", "end_time", "weather_condition"))
    per_weather = df.groupBy("state", "weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity") == 4).alias("severe"),
        F.sum("__h").alias("h_sum"),
        F.count("__h").alias("h_n"),
    )
    per_state = per_weather.groupBy("state").agg(
        F.sum("n").alias("accidents_count"),
        F.sum("severe").alias("severe_count"),
        F.sum("h_sum").alias("h_sum"),
        F.sum("h_n").alias("h_n"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("weather_condition").alias("w"))).alias("top"),
    )
    total = per_state.select(F.sum("accidents_count")).scalar()
    return per_state.withColumn("__total", total).select(
        "state",
        "accidents_count",
        "severe_count",
        share_whole_percent(F.col("accidents_count"), F.col("__total")).alias("percentage"),
        rounded_mean_of_hundredths(F.col("h_sum"), F.col("h_n")).alias("mean_duration_hr"),
        F.col("top.w").alias("top_weather"),
    )


# Upper bounds, in miles, of the bands of affected road length; the last band is open.
DISTANCE_BANDS_MI = [0.01, 0.1, 0.5, 1.0, 5.0]


def distance_band(column: str = "distance_mi") -> tuple:
    """(band number from 0, band label) of a road length in miles."""
    c = F.col(column)
    number = F.lit(len(DISTANCE_BANDS_MI))
    label = F.lit(f">= {DISTANCE_BANDS_MI[-1]} mi")
    lower = 0.0
    cases = []
    for i, upper in enumerate(DISTANCE_BANDS_MI):
        cases.append((c < upper, i, f"{lower} to < {upper} mi"))
        lower = upper
    for cond, i, text in reversed(cases):
        number = F.when(cond, F.lit(i)).otherwise(number)
        label = F.when(cond, F.lit(text)).otherwise(label)
    missing = c.isNull() | F.isnan(c)
    return F.when(~missing, number).cast("int"), F.when(~missing, label)


def severity_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents, severe accidents (level 4) and their percentage per band of affected road length.

    The length of road affected is the strongest single input of the severity
    model; this report shows how severity rises with it.
    """
    df = _clean(spark, folder, "severity", "distance_mi")
    number, label = distance_band("distance_mi")
    out = df.groupBy(number.alias("band"), label.alias("distance_band")).agg(
        F.count(F.lit(1)).alias("accidents_count"),
        F.count_if(F.col("severity") == 4).alias("severe_count"),
    )
    return out.withColumn("severe_pct", F.col("severe_count") * F.lit(100.0) / F.col("accidents_count")).orderBy("band")


def county_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per (state, county): accidents, severe ones, percentage of the state's
    accidents, mean duration in hours and most common weather.

    State totals can hide local hot spots; this is the per-state summary one
    level down. Counts per (state, county, weather) are one pass; the county
    lines are a second, small aggregation; the state share is a window over
    the county lines of each state.
    """
    df = _hundredths(_clean(spark, folder, "state", "county", "severity", "start_time", "end_time", "weather_condition"))
    per_weather = df.groupBy("state", "county", "weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity") == 4).alias("severe"),
        F.sum("__h").alias("h_sum"),
        F.count("__h").alias("h_n"),
    )
    per_county = per_weather.groupBy("state", "county").agg(
        F.sum("n").alias("accidents_count"),
        F.sum("severe").alias("severe_count"),
        F.sum("h_sum").alias("h_sum"),
        F.sum("h_n").alias("h_n"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("weather_condition").alias("w"))).alias("top"),
    )
    state_rows = F.sum("accidents_count").over(Window.partitionBy("state"))
    return per_county.select(
        "state",
        "county",
        "accidents_count",
        "severe_count",
        (F.col("accidents_count") * F.lit(100.0) / state_rows).alias("pct_of_state"),
        rounded_mean_of_hundredths(F.col("h_sum"), F.col("h_n")).alias("mean_duration_hr"),
        F.col("top.w").alias("top_weather"),
    )
