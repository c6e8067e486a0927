"""Publishing jobs: the clean table as CSV, the summary reports and the chart tables.

Both report jobs read the clean table in two column-pruned passes and persist
nothing: one grouping-sets aggregation (one scan, one shuffle of partial
aggregates) counts rows per key set, and one grouped pass takes the exact
per-severity sums of the readings. Shares, means and exact quantiles (from
the counts per severity and wind speed) are computed from those small results. Each table is written as headered
CSV under its own name, and the job returns a manifest of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numeric import EXACT_DECIMAL, rounded_mean_of_hundredths, share_one_decimal, share_whole_percent
from crashlens.functions.temporal import duration_hundredths, weekday_name
from crashlens.operators import aggregate as agg
from crashlens.plans.cleaning import clean_table
from crashlens.schema import CLEAN_SCHEMA, ROAD_FLAGS, WEATHER_NUMERIC
from crashlens.session import new_run_dir
from crashlens.sources.csv_files import read_csv, read_named_csv, write_csv, write_headerless_csv

MANIFEST_SCHEMA = "table_name string, path string, n_rows bigint, header boolean"


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table as headered CSV to a fresh run folder and read it back
    under the declared schema, as the reporting and model jobs consume it."""
    path = new_run_dir(spark, "clean_csv") + "/clean"
    write_csv(clean_table(spark, folder), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def _report_input(clean: DataFrame) -> DataFrame:
    return clean.select(
        "state",
        "city",
        "severity",
        "timezone",
        "tmc",
        "sunrise_sunset",
        "weather_condition",
        F.hour("start_time").alias("hour"),
        F.month("start_time").alias("month"),
        weekday_name("start_time").alias("day_of_week"),
        duration_hundredths("start_time", "end_time").alias("__h"),
        *WEATHER_NUMERIC,
        *ROAD_FLAGS,
    )


# Every table of both jobs is derived from one grouping-sets aggregation: counts,
# and sums and counts of the measures, for each of these key sets.
KEY_SETS = {
    "all": [],
    "state": ["state"],
    "state_severity": ["state", "severity"],
    "city": ["state", "city"],
    "city_severity": ["state", "city", "severity"],
    "severity": ["severity"],
    "severity_wind": ["severity", "wind_speed_mph"],
    "hour": ["hour"],
    "hour_severity": ["hour", "severity"],
    "month": ["month"],
    "weekday": ["day_of_week"],
    "timezone": ["timezone"],
    "tmc": ["tmc"],
    "sunrise": ["sunrise_sunset"],
    "weather": ["weather_condition"],
}


def _measures() -> dict:
    """Measures taken for every key set: fixed-width counts and sums only, so the
    grouping-sets pass stays cheap however many key sets it serves."""
    measures = {"n": F.count(F.lit(1)), "h_sum": F.sum("__h"), "h_n": F.count("__h")}
    for f in ROAD_FLAGS:
        measures[f"{f}_true"] = F.count_if(F.col(f))
    return measures


def report_aggregates(clean: DataFrame, names) -> dict[str, DataFrame]:
    """The grouped counts behind the report tables, from one scan of ``clean``; with
    ``severity`` also the exact per-severity reading sums, from a second, narrow pass."""
    df = _report_input(clean)
    groups = agg.grouping_sets_agg(df, {n: KEY_SETS[n] for n in names}, _measures())
    if "severity" in names:
        # Exact decimal sums are costly; they are taken for the one key that needs them.
        groups["severity_readings"] = df.groupBy("severity").agg(
            *[F.sum(F.col(c).cast(EXACT_DECIMAL)).alias(f"{c}_sum") for c in WEATHER_NUMERIC],
            *[F.count(c).alias(f"{c}_n") for c in WEATHER_NUMERIC],
        )
    return groups


def _severity_stats(groups: dict[str, DataFrame]) -> DataFrame:
    """Per severity: wind chill mean (2 decimals), mean duration, the mean of every
    numeric weather reading and the exact wind speed quartiles (observed values)."""
    readings = groups["severity_readings"].withColumnRenamed("severity", "__sev")
    sev = groups["severity"].join(readings, F.col("severity").eqNullSafe(F.col("__sev")), "inner").drop("__sev")
    means = sev.select(
        "severity",
        F.round(F.col("wind_chill_f_sum") / F.col("wind_chill_f_n"), 2).cast("double").alias("windchillmean"),
        rounded_mean_of_hundredths(F.col("h_sum"), F.col("h_n")).alias("mean_duration_by_severity"),
        *[(F.col(f"{c}_sum") / F.col(f"{c}_n")).cast("double").alias(f"{c}_mean") for c in WEATHER_NUMERIC],
    )
    quartiles = agg.quantiles_from_counts(
        groups["severity_wind"], "severity", "wind_speed_mph", "n", [25, 50, 75],
        ["q25_wind_speed", "q50_wind_speed", "q75_wind_speed"],
    )
    return means.join(quartiles, means["severity"].eqNullSafe(quartiles["severity"]), "left").drop(quartiles["severity"])


def _with_total_share(counts: DataFrame, count_col: str, percent) -> DataFrame:
    total = counts.select(F.sum(count_col)).scalar()
    with_total = counts.withColumn("__total", total)
    return with_total.withColumn("percentage", percent(F.col(count_col), F.col("__total"))).drop("__total")


def _write(tables: dict[str, tuple[DataFrame, bool]], out_dir: str) -> list[tuple[str, str, int, bool]]:
    written = []
    for name, (df, header) in tables.items():
        path = f"{out_dir}/{name}"
        # Counting stores each part in its own task. Merged before, one task would hold the sort buffers of all parts.
        small = df.cache()
        rows = small.count()
        (write_csv if header else write_headerless_csv)(small.coalesce(1), path)
        written.append((name, path, rows, header))
        small.unpersist()
    return written


def report_tables(clean: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """The fourteen summary reports, each (table, written with a header)."""
    g = report_aggregates(clean, ["state", "state_severity", "city", "city_severity", "severity",
                                  "severity_wind", "hour", "hour_severity", "month", "weekday"])
    stats = _severity_stats(g).cache()
    desc = agg.by_count_desc

    def counted(name: str, measure: str) -> DataFrame:
        return g[name].select(*KEY_SETS[name], F.col("n").alias(measure))

    state_share = _with_total_share(counted("state", "count"), "count", share_whole_percent)
    severity_share = _with_total_share(counted("severity", "count"), "count", share_one_decimal)
    return {
        "state_count": (desc(counted("state", "state_count"), "state_count", ["state"]), True),
        "state_severity_count": (desc(counted("state_severity", "state_severity_count"), "state_severity_count", ["state", "severity"]), True),
        "median_wind_speed": (stats.select("severity", F.col("q50_wind_speed").alias("med_val_windspeed")), True),
        "quartiles_wind_speed": (stats.select("severity", "q25_wind_speed", "q50_wind_speed", "q75_wind_speed"), True),
        "wind_chill_mean": (stats.select("severity", "windchillmean"), True),
        "hour_count": (counted("hour", "hour_count").orderBy("hour"), True),
        "hour_severity_count": (counted("hour_severity", "hour_severity_count").orderBy("hour", "severity"), True),
        "month_count": (desc(counted("month", "month_count"), "month_count", ["month"]), True),
        "state_percentage": (state_share.orderBy(F.desc("percentage"), F.desc("count"), "state"), True),
        "city_count": (desc(counted("city", "city_count"), "city_count", ["state", "city"]), True),
        "city_severity_count": (desc(counted("city_severity", "city_severity_count"), "city_severity_count", ["state", "city", "severity"]), True),
        "severity_percentage": (severity_share.orderBy(F.desc("percentage"), "severity"), True),
        "mean_duration_by_severity": (stats.select("severity", "mean_duration_by_severity"), True),
        "weekday_count": (counted("weekday", "accidents_per_weekday"), True),
    }


def chart_table_set(clean: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """The thirteen small tables the charts read, each (table, written with a header).

    Hour, month and road-feature counts are written without a header, for
    readers that name the columns themselves.
    """
    g = report_aggregates(clean, ["all", "timezone", "tmc", "severity", "severity_wind", "city", "state",
                                  "sunrise", "hour", "month", "weather"])
    stats = _severity_stats(g).cache()
    desc = agg.by_count_desc

    def counted(name: str, measure: str = "accidents_count") -> DataFrame:
        return g[name].select(*KEY_SETS[name], F.col("n").alias(measure))

    flags = F.array(*[F.struct(F.lit(f).alias("reason"), F.col(f"{f}_true").alias("count")) for f in ROAD_FLAGS])
    road = g["all"].select(F.explode(flags).alias("p")).select("p.reason", "p.count")
    state_share = _with_total_share(counted("state", "count"), "count", share_whole_percent)
    return {
        "timezone": (desc(counted("timezone"), "accidents_count", ["timezone"]), True),
        "tmc": (desc(counted("tmc"), "accidents_count", ["tmc"]), True),
        "severity_count": (counted("severity").orderBy("severity"), True),
        "city": (desc(counted("city"), "accidents_count", ["state", "city"]), True),
        "state": (desc(counted("state"), "accidents_count", ["state"]), True),
        "state_percentage": (state_share.orderBy(F.desc("count"), "state"), True),
        "sunrise": (desc(counted("sunrise"), "accidents_count", ["sunrise_sunset"]), True),
        "hour_count": (counted("hour", "count").orderBy("hour"), False),
        "month_count": (counted("month", "count").orderBy("month"), False),
        "road_feature_count": (road, False),
        "weather_effects": (stats.select("severity", *[f"{c}_mean" for c in WEATHER_NUMERIC]).orderBy("severity"), True),
        "wind_chill_mean": (stats.select("severity", "windchillmean").orderBy("severity"), True),
        "weather_condition": (desc(counted("weather"), "accidents_count", ["weather_condition"]), True),
    }


def _run(spark: SparkSession, clean: DataFrame, out_dir: str, build) -> DataFrame:
    """Build the tables from one pass over ``clean`` and write them."""
    return spark.createDataFrame(_write(build(clean), out_dir), MANIFEST_SCHEMA)


def run_reports_job(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the fourteen summary reports under ``out_dir``; return the manifest."""
    return _run(spark, clean, out_dir, report_tables)


def run_chart_tables_job(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the thirteen chart tables under ``out_dir``; return the manifest."""
    return _run(spark, clean, out_dir, chart_table_set)


def _clean_for_reports(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["state", "city", "severity", "timezone", "tmc", "sunrise_sunset", "weather_condition",
               "start_time", "end_time", *WEATHER_NUMERIC, *ROAD_FLAGS]
    return clean_table(spark, folder, columns)


def accident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the accidents of ``folder`` and write the summary reports to a fresh run folder."""
    out = new_run_dir(spark, "accident_reports")
    return run_reports_job(spark, _clean_for_reports(spark, folder), out)


def chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the accidents of ``folder`` and write the chart tables to a fresh run folder."""
    out = new_run_dir(spark, "chart_tables")
    return run_chart_tables_job(spark, _clean_for_reports(spark, folder), out)


HOUR_COUNT_SCHEMA = T.StructType([T.StructField("hour", T.IntegerType()), T.StructField("count", T.LongType())])


def chart_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chart tables, then read the headerless hour counts back under their names,
    as a chart reads them."""
    manifest = chart_tables(spark, folder)
    path = manifest.where(F.col("table_name") == "hour_count").select("path").first()[0]
    return read_named_csv(spark, path, HOUR_COUNT_SCHEMA)
