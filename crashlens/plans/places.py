"""Where and under which weather accidents are more frequent than expected."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_RADIUS_MILES
from crashlens.functions.temporal import epoch_seconds
from crashlens.sources import tables

CELLS_PER_DEGREE = 16

#: A follow-up accident starts at most so long after and so far from the one before.
FOLLOW_HOURS, FOLLOW_MILES = 2, 2.0
#: Edge of the cubes in which follow-ups are looked for.
CUBE_MILES = 8.0


def hotspots(accidents: DataFrame) -> DataFrame:
    """Accidents per grid cell and the cell's Getis-Ord Gi* score against all cells with accidents.

    Every cell sends its count to itself and its eight neighbours, so one
    aggregation sums the neighbourhoods without a join. The score is null
    when all counts are equal or every cell is in the neighbourhood. Rows
    without a valid position are left out.
    """
    placed = accidents.where(F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180))
    cells = placed.groupBy(
        F.floor(F.col("start_lat") * CELLS_PER_DEGREE).cast("int").alias("cell_row"),
        F.floor(F.col("start_lng") * CELLS_PER_DEGREE).cast("int").alias("cell_col"),
    ).agg(F.count(F.lit(1)).alias("n"))
    count = F.col("n").cast("double")
    totals = cells.select(F.struct(
        F.count("n").cast("double").alias("cells"), F.avg(count).alias("mean"), F.stddev_pop(count).alias("spread"))).scalar()

    around = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)])
    sent = cells.select("*", F.explode(around).alias("to")).select(
        (F.col("cell_row") + F.col("to.r")).alias("cell_row"),
        (F.col("cell_col") + F.col("to.c")).alias("cell_col"),
        "n",
        F.when((F.col("to.r") == 0) & (F.col("to.c") == 0), F.col("n")).alias("own"),
    )
    summed = sent.groupBy("cell_row", "cell_col").agg(
        F.max("own").alias("accidents_count"), F.sum("n").alias("near"), F.count("n").cast("double").alias("w")
    ).where(F.col("accidents_count").isNotNull()).withColumn("all", totals)
    cells_n, w = F.col("all.cells"), F.col("w")
    scale = F.col("all.spread") * F.sqrt((cells_n * w - w * w) / F.nullif(cells_n - 1, F.lit(0.0)))
    score = (F.col("near") - F.col("all.mean") * w) / F.nullif(scale, F.lit(0.0))
    return summed.select("cell_row", "cell_col", "accidents_count", F.round(score, 4).alias("z_score"))


def rate_by_weather(accidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Accidents per 100 observed station hours of each weather condition.

    A station hour counts under every condition read in it. Repeated readings
    and repeated accident rows change nothing.
    """
    def hour(column: str):
        return F.floor(epoch_seconds(column) / 3600).alias("hour")

    hours = readings.where(F.col("weather_condition").isNotNull() & F.col("airport_code").isNotNull()).select(
        "airport_code", hour("obs_time"), F.trim("weather_condition").alias("weather_condition")).distinct()
    starts = accidents.where(F.col("airport_code").isNotNull()).select("id", "airport_code", hour("start_time")).distinct()
    hit = hours.join(starts, ["airport_code", "hour"]).select("weather_condition", "id").distinct()
    counts = hit.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("n"))
    out = hours.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("station_hours")).join(counts, "weather_condition", "left")
    return out.select("weather_condition", "station_hours", F.coalesce("n", F.lit(0)).alias("accidents_count")).withColumn(
        "accidents_per_100_hours", F.col("accidents_count") * F.lit(100.0) / F.col("station_hours"))


def followed_accidents(accidents: DataFrame) -> DataFrame:
    """Accidents that others preceded nearby: id, earlier_count and primary_id, the one closest before it in time.

    Start points are placed in space, where two points near each other on the
    globe are near each other on every axis, also at the poles and the date
    line. Each start is sent to the few cubes and time slots that its
    surroundings touch and meets the starts in them there. Rows with one id
    are one accident; rows without a valid position are left out.
    """
    lat, lng = F.radians("start_lat"), F.radians("start_lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    valid = F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180)
    starts = accidents.where(valid).select(
        "id", "start_time", *((F.lit(EARTH_RADIUS_MILES) * a).alias(n) for n, a in axes.items())).distinct()
    slot = F.floor(epoch_seconds("start_time") / (FOLLOW_HOURS * 3600))

    def cube(place):
        return F.floor(place / CUBE_MILES)

    earlier = starts.select(F.struct("*").alias("b"), slot.alias("slot"), *(cube(F.col(n)).alias(f"c{n}") for n in axes))
    later = starts.select(F.struct("*").alias("a"), F.explode(F.array(slot - 1, slot)).alias("slot"))
    for n in axes:
        place = F.col(f"a.{n}")
        later = later.select("*", F.explode(F.sequence(cube(place - FOLLOW_MILES), cube(place + FOLLOW_MILES))).alias(f"c{n}"))
    # The straight line through the globe between points that lie the limit apart on it.
    chord = 2 * EARTH_RADIUS_MILES * math.sin(FOLLOW_MILES / (2 * EARTH_RADIUS_MILES))
    apart = sum(((F.col(f"a.{n}") - F.col(f"b.{n}")) * (F.col(f"a.{n}") - F.col(f"b.{n}")) for n in axes), F.lit(0.0))
    gap = F.col("a.start_time") - F.col("b.start_time")
    # The planner takes the expanded starts for as small as their file and would broadcast them, hence the hint.
    pairs = later.hint("merge").join(earlier, ["slot", *(f"c{n}" for n in axes)]).where(
        (F.col("a.id") != F.col("b.id")) & (F.col("a.start_time") > F.col("b.start_time"))
        & (gap <= F.make_dt_interval(hours=F.lit(FOLLOW_HOURS))) & (apart <= chord * chord))
    nearest = pairs.groupBy(F.col("a.id").alias("id"), F.col("b.id").alias("earlier")).agg(F.min(gap).alias("gap"))
    return nearest.groupBy("id").agg(
        F.count(F.lit(1)).alias("earlier_count"), F.min(F.struct("gap", "earlier")).getField("earlier").alias("primary_id"))


def secondary_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Likely follow-up crashes, within two hours and two miles of an earlier accident."""
    return followed_accidents(tables.accidents(spark, folder))


def accident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of 1/16 degree where accidents cluster more than chance explains."""
    return hotspots(tables.accidents(spark, folder))


def accident_rate_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of each weather condition, free of how common the condition is."""
    return rate_by_weather(tables.accidents(spark, folder), tables.weather_obs(spark, folder))
