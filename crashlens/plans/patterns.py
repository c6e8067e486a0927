"""Combinations of road features, light and weather that go with severe accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.cleaning import clean_table
from crashlens.schema import ROAD_FLAGS
from crashlens.sources.tables import stage

#: Share of all accidents that a pattern needs, in thousandths.
LEAST_PER_MILLE = 5
MOST_SEVERE = 4


def subsets(items: Column) -> Column:
    """Every subset of an array, each in the order of the array."""
    start = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, start, lambda found, item: F.concat(found, F.transform(found, lambda some: F.array_append(some, item))))


def frequent_patterns(rows: DataFrame, least_per_mille: int = LEAST_PER_MILLE) -> DataFrame:
    """Sets of items that enough rows have: pattern, accidents_count, severe_count, lift.

    ``rows`` has items (an array without doubles or nulls, at most some 15 long) and a
    boolean severe. Rows with the same items are counted together first, and
    items that are too rare for any pattern are dropped, so sets are
    expanded once for each combination that occurs, not for each row.
    """
    sets = stage(rows.groupBy(F.array_sort("items").alias("items")).agg(F.count("*").alias("n"), F.count_if("severe").alias("severe")), "item_sets")
    total, severe = sets.agg(F.sum("n"), F.sum("severe")).first()
    enough = F.col("n") * 1000 >= F.lit((total or 0) * least_per_mille)
    single = sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).where(enough)
    # At most 15 items a row and a least share of 0.5 % leave at most 3,000 items.
    common = sets.select("items", "n", "severe", F.explode("items").alias("item")).join(F.broadcast(single.select("item")), "item") \
        .groupBy("items", "n", "severe").agg(F.array_sort(F.collect_list("item")).alias("common"))
    counted = common.groupBy("common").agg(F.sum("n").alias("n"), F.sum("severe").alias("severe")) \
        .select(F.explode(subsets(F.col("common"))).alias("pattern"), "n", "severe").where(F.size("pattern") > 0) \
        .groupBy(F.array_join("pattern", " + ").alias("pattern")).agg(F.sum("n").alias("n"), F.sum("severe").alias("severe")).where(enough)
    lift = (F.col("severe") / F.col("n")) / (F.lit(severe) / F.lit(total)) if severe else F.lit(None).cast("double")
    return counted.select("pattern", F.col("n").alias("accidents_count"), F.col("severe").alias("severe_count"), lift.alias("lift"))


def risk_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Road features, light and weather that at least 0.5 % of accidents share, and how much more often they are most severe."""
    clean = clean_table(spark, folder, ["severity", *ROAD_FLAGS, "sunrise_sunset", "weather_condition"])
    flags = (F.when(F.col(c), F.lit(c)) for c in ROAD_FLAGS)
    items = F.array(*flags, F.concat(F.lit("light="), "sunrise_sunset"), F.concat(F.lit("weather="), "weather_condition"))
    return frequent_patterns(clean.select(F.array_compact(items).alias("items"), (F.col("severity") == MOST_SEVERE).alias("severe")))
