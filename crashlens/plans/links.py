"""Accidents linked to one another or to a place: double reports, chains of follow-up crashes, nearest stations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_RADIUS_MILES, great_circle_miles, valid_position, with_cube
from crashlens.functions.temporal import epoch_seconds
from crashlens.operators.joins import join_lookup
from crashlens.plans.places import followed_accidents
from crashlens.sources import tables

#: Reports of one accident lie at most so far apart, and score so much at least.
SAME_MINUTES, SAME_MILES, SAME_SCORE = 30, 1.0, 2.0
#: Stations listed for each accident, and how far the search for them goes at first.
STATIONS, FIRST_RING_MILES = 3, 250.0


def _street_likeness(street: str, other: str) -> Column:
    """1 for equal streets, less for every character that differs, 0 if one is unknown."""
    plain = lambda c: F.translate(F.trim(c), ascii_uppercase, ascii_lowercase)
    a, b = plain(street), plain(other)
    known = (F.length(a) > 0) & (F.length(b) > 0)
    return F.when(known, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)


def double_reports(reports: DataFrame) -> DataFrame:
    """Pairs of reports by different feeds that tell of one accident: report_no, other_report_no, score.

    Reports meet if they start within half an hour and a mile of each other.
    Nearness in time, nearness in place and likeness of the streets score up
    to 1 each. A pair counts if it scores enough and each report is the other's best partner; ties go to
    the smaller report_no. Reports without a valid position are left out.
    """
    rows = reports.where(valid_position("start_lat", "start_lng")).select(
        "report_no", "feed", "street", "start_lat", "start_lng", epoch_seconds("start_time").alias("second"))
    # Slots and cubes are twice as wide as the limits, so a report is sent to two on each axis at most.
    slot = lambda off: F.floor((F.col("second") + 60 * off) / (2 * 60 * SAME_MINUTES))
    named = lambda df, prefix: df.select(*(F.col(c).alias(f"{prefix}_{c}") for c in rows.columns), "slot", "x", "y", "z")
    # A little more than the limit, since distances are rounded.
    reach = SAME_MILES * 1.001
    one = named(with_cube(rows.withColumn("slot", slot(0)), "start_lat", "start_lng", 2 * reach), "a")
    slots = F.explode(F.sequence(slot(-SAME_MINUTES), slot(SAME_MINUTES)))
    other = named(with_cube(rows.withColumn("slot", slots), "start_lat", "start_lng", 2 * reach, reach), "b")
    minutes = F.abs(F.col("a_second") - F.col("b_second")) / 60
    # The planner takes the expanded reports for as small as their file and would broadcast them, hence the hint.
    met = one.hint("merge").join(other, ["slot", "x", "y", "z"]).where((F.col("a_feed") < F.col("b_feed")) & (minutes <= SAME_MINUTES))
    met = met.withColumn("miles", great_circle_miles("a_start_lat", "a_start_lng", "b_start_lat", "b_start_lng")).where(F.col("miles") <= SAME_MILES)
    near = (1 - minutes / SAME_MINUTES) + (1 - F.col("miles"))
    # Streets add 1 at most, so most pairs are settled before their streets are compared.
    scored = met.where(near >= SAME_SCORE - 1.001).select(
        "a_report_no", "b_report_no", F.round(near + _street_likeness("a_street", "b_street"), 6).alias("score")).where(F.col("score") >= SAME_SCORE)
    sides = scored.select(F.explode(F.array(
        F.struct(F.col("a_report_no").alias("report"), F.col("b_report_no").alias("partner"), "score"),
        F.struct(F.col("b_report_no").alias("report"), F.col("a_report_no").alias("partner"), "score"))).alias("s")).select("s.*")
    best = sides.groupBy("report").agg(F.max(F.struct("score", (-F.col("partner")).alias("minus"))).alias("best")).select(
        "report", (-F.col("best.minus")).alias("partner"), F.col("best.score").alias("score"))
    # A pair that is best on both sides arrives twice.
    return best.groupBy(F.least("report", "partner").alias("report_no"), F.greatest("report", "partner").alias("other_report_no")).agg(
        F.count("*").alias("sides"), F.first("score").alias("score")).where("sides = 2").drop("sides")


def chains(links: DataFrame) -> DataFrame:
    """Where following ``links`` (id, primary_id) ends: id, root_id, depth, and the crashes_count of the whole chain.

    Each round every id jumps as far again as it has come, so a chain of a
    thousand links takes ten rounds. Ids on a circle, or leading to one, never
    arrive and get nulls; they are what is left when a round settles none.
    """
    state = tables.stage(links.select("id", F.col("primary_id").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("under_way")), "chains")
    before, under_way = None, -1
    while under_way and under_way != before:
        onward = state.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        moved = state.where("under_way").join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("under_way"))
        state = tables.stage(moved.unionByName(state.where("not under_way")), "chains")
        before, under_way = under_way, state.where("under_way").count()
    sizes = state.where("not under_way").groupBy("root").agg((F.count("*") + 1).alias("crashes_count"))
    arrived = join_lookup(state.where("not under_way"), sizes, on="root").select("id", F.col("root").alias("root_id"), "depth", "crashes_count")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("root_id", "string"), ("depth", "long"), ("crashes_count", "long"))]
    return arrived.unionByName(state.where("under_way").select("id", *nothing))


def nearest(places: DataFrame, stations: DataFrame, k: int = STATIONS) -> DataFrame:
    """The ``k`` stations nearest to each row of ``places`` (id, start_lat, start_lng): id, station_rank, airport_code, distance_mi.

    Stations are looked for within a ring around each place; places that have
    too few in it get one twice as wide. The last ring spans the globe. Distances have 3
    decimals, and equal ones rank by code. Repeated rows are searched once and
    returned as often as they occur. Rows without a valid position are left out.
    """
    key = ["id", "start_lat", "start_lng"]
    wanted = tables.stage(places.where(valid_position("start_lat", "start_lng")).groupBy(*key).agg(F.count("*").alias("copies")), "places")
    stations = stations.where(valid_position("lat", "lng")).select("airport_code", "lat", "lng")
    found, ring, whole_globe = None, FIRST_RING_MILES, False
    while not whole_globe:
        whole_globe = ring >= 2 * EARTH_RADIUS_MILES
        met = with_cube(wanted, "start_lat", "start_lng", ring, ring).join(with_cube(stations, "lat", "lng", ring), ["x", "y", "z"])
        near = met.withColumn("miles", F.round(great_circle_miles("start_lat", "start_lng", "lat", "lng"), 3))
        near = near if whole_globe else near.where(F.col("miles") < ring - 0.001)
        listed = near.groupBy(*key, "copies").agg(F.slice(F.sort_array(F.collect_list(F.struct("miles", "airport_code"))), 1, k).alias("stations"))
        done = tables.stage(listed if whole_globe else listed.where(F.size("stations") == k), "nearest_stations")
        found = done if found is None else found.unionByName(done)
        wanted = tables.stage(wanted.join(done, key, "left_anti"), "places")
        if wanted.isEmpty():
            break
        ring *= 2
    rows = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("id", F.posexplode("stations").alias("place", "s"))
    return rows.select("id", (F.col("place") + 1).alias("station_rank"), F.col("s.airport_code").alias("airport_code"), F.col("s.miles").alias("distance_mi"))


def cross_feed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents that two feeds reported separately, so that each can count once."""
    return double_reports(tables.read_table(spark, folder, "feed_reports"))


def crash_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up crashes traced back to the accident that started their chain."""
    return chains(followed_accidents(tables.accidents(spark, folder)))


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The three weather stations nearest to each accident whose airport code is missing or unknown."""
    stations = tables.airports(spark, folder)
    unknown = join_lookup(tables.accidents(spark, folder).select("id", "start_lat", "start_lng", "airport_code"), stations.select("airport_code"), on="airport_code", how="left_anti")
    return nearest(unknown, stations)
