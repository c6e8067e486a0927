"""Weekly accidents of each state in the weeks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import materialize
from crashlens.sources import tables

#: Weeks forecast, and as many past weeks on which the method is tested.
WEEKS = 8
YEAR = 52
#: Accidents' worth of trust in the season of all states, against the state's own.
SHARED_SEASON = 100.0


def weekly_forecast(accidents: DataFrame) -> DataFrame:
    """state, week_start, accidents_count and forecast for the last eight weeks and the next eight.

    Weeks end on the weekday of the latest start. A forecast is the state's share of last
    year's accidents, times the accidents of all states around the same week
    a year before, times the year's growth. A state whose own season differs
    moves it, the more so the more accidents it has. Forecasts of past weeks
    learn only from rows before all of them. Without a whole year of data a
    forecast is the state's weekly mean, and without two there is no growth.
    Rows without a state are left out.
    """
    days = materialize(accidents.where(F.col("state").isNotNull()).groupBy("state", F.to_date("start_time").alias("day")).agg(F.count("*").alias("n")))
    last_day = days.select(F.max("day")).scalar()
    weeks = days.withColumn("last_day", last_day).groupBy("state", "last_day", F.floor(F.datediff("last_day", "day") / 7).alias("ago")).agg(F.sum("n").alias("n"))

    # Every week of a state goes to each of its forecasts; ``ago`` and ``week`` count weeks back from the last one.
    sent = weeks.withColumn("week", F.explode(F.sequence(F.lit(-WEEKS), F.lit(WEEKS - 1))))
    known = F.when(F.col("week") >= 0, WEEKS).otherwise(0)
    during = lambda first, last: F.coalesce(F.sum(F.when((F.col("ago") >= known) & F.col("ago").between(first, last), F.col("n"))), F.lit(0))
    own = sent.groupBy("state", "last_day", "week").agg(
        F.sum(F.when(F.col("ago") == F.col("week"), F.col("n"))).alias("actual"),
        during(known, known + YEAR - 1).alias("year"), during(known + YEAR, known + 2 * YEAR - 1).alias("year_before"),
        during(F.col("week") + YEAR - 1, F.col("week") + YEAR + 1).alias("season"), F.max("ago").alias("oldest"))
    every = Window.partitionBy("week")
    total = lambda column: F.sum(column).over(every)
    own = own.select("*", *(total(c).alias(f"all_{c}") for c in ("year", "year_before", "season")), (F.max("oldest").over(every) + 1 - known).alias("weeks"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))

    shared = ratio(F.col("year") * F.col("all_season"), F.col("all_year"))
    growth = F.when((F.col("weeks") >= 2 * YEAR) & (F.col("all_year_before") > 0), F.col("all_year") / F.col("all_year_before")).otherwise(1.0)
    seasonal = shared / 3 * (F.col("season") + SHARED_SEASON) / (shared + SHARED_SEASON) * growth
    mean = F.col("year") / F.greatest(F.lit(1), F.least(F.lit(YEAR), "weeks"))
    forecast = F.when((F.col("weeks") > YEAR + WEEKS) & (F.col("all_season") > 0), seasonal).otherwise(mean)
    return own.select(
        "state", F.date_sub("last_day", (F.col("week") * 7 + 6).cast("int")).alias("week_start"),
        F.when(F.col("week") >= 0, F.coalesce("actual", F.lit(0))).alias("accidents_count"), forecast.cast("double").alias("forecast"))


def accident_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state in each of the next eight weeks, and the method's forecasts of the last eight."""
    return weekly_forecast(tables.accidents(spark, folder))
