"""Connected areas of any shape where accidents lie densely (density-based clustering).

Places are put into cubes so small that all points in one are near each other. A cube with enough
points is dense as a whole, so only the few points of other cubes are compared one by one, and
crowded cubes are linked by narrowing down where they come closest. The work grows with
the places, not with the pairs of near points, however many accidents a city has.

What is near each other meets in blocks of cubes. Only places at the edge of a block are also sent to the
next one, so places move about once, not once for every cube around them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_RADIUS_MILES, valid_position
from crashlens.operators.components import connected_components
from crashlens.sources import tables

#: Points at most so far apart are near each other; a point with so many near it, itself included, is dense.
NEAR_MILES, DENSE_POINTS = 0.5, 5
AXES = ("x", "y", "z")
#: Bits of a cube's number that hold its place on one axis.
AXIS_BITS = 21
#: Bits of these that a block leaves open: it is 32 cubes, some nine miles, wide.
BLOCK_BITS = 5
#: How often crowded cubes are split, by four along each axis, to see whether they touch. The last
#: boxes are a ten-millionth of a mile wide.
SPLITS = 11


def _apart(a: str, b: str) -> Column:
    """The squared straight line between two points in space."""
    return sum(((F.col(f"{a}.{n}") - F.col(f"{b}.{n}")) ** 2 for n in AXES), F.lit(0.0))


def _scattered(cube: Column) -> Column:
    """Another number for each cube, in no spatial order: long stretches of cubes numbered in order take many more rounds to link."""
    cube = cube.bitwiseXOR(F.shiftleft(cube, 13))
    cube = cube.bitwiseXOR(F.shiftrightunsigned(cube, 7))
    return cube.bitwiseXOR(F.shiftleft(cube, 17))


def _in_space(place: str) -> list[Column]:
    """The miles of a place (start_lat, start_lng) from the middle of the globe along each axis."""
    lat, lng = F.radians(f"{place}.start_lat"), F.radians(f"{place}.start_lng")
    return [(F.lit(EARTH_RADIUS_MILES) * a).alias(n) for n, a in zip(AXES, (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)))]


def _block(cube: Column) -> Column:
    return cube.bitwiseAND(F.lit(sum(((1 << AXIS_BITS) - (1 << BLOCK_BITS)) << AXIS_BITS * n for n in range(3))))


@contextmanager
def joined_where_they_are(spark: SparkSession) -> Iterator[None]:
    """Tables that are dealt by block are joined by block and cube without being dealt again, in jobs that run inside."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_reach(rows: DataFrame) -> DataFrame:
    """``rows`` (with a cube) in every block that has a cube up to two steps away on every axis, brought together by block."""
    corners = [F.col("cube") + sum(step << AXIS_BITS * n for n, step in enumerate(steps)) for steps in itertools.product((-2, 2), repeat=3)]
    return rows.withColumn("block", F.explode(F.array_distinct(F.array(*map(_block, corners))))).repartition("block")


def near_cubes(rows: DataFrame, cubes: DataFrame, limit: float, per_mile: float) -> DataFrame:
    """``rows`` (with a cube) once for each cube (to) of ``cubes`` that is up to two steps away on every axis, their own included, by block."""
    around = rows.withColumn("block", _block(F.col("cube"))).repartition("block").withColumn("to", F.col("cube"))
    for axis in range(3):
        around = around.withColumn("to", F.explode(F.array(*(F.col("to") + (step << AXIS_BITS * axis) for step in range(-2, 3)))))
    # Only cubes that the globe's surface passes through can hold places; their middle is at most half the limit off it.
    along = [F.shiftright("to", AXIS_BITS * n).bitwiseAND(F.lit((1 << AXIS_BITS) - 1)) - (1 << AXIS_BITS - 1) + 0.5 for n in range(3)]
    height = F.sqrt(sum((i * i for i in along), F.lit(0.0))) / per_mile - EARTH_RADIUS_MILES
    # A block has few cubes, so they are looked up and the many rows around them need no sorting.
    known = in_reach(cubes.select("cube")).select("block", F.col("cube").alias("to")).distinct()
    return around.where(F.abs(height) <= limit * 0.501).join(known.hint("shuffle_hash"), ["block", "to"])


def touching_cubes(places: DataFrame, neighbours: DataFrame, limit: float, per_mile: float) -> DataFrame:
    """Pairs of ``neighbours`` (a, b) with a place in each that are at most ``limit`` apart, for ``places`` (cube, x, y, z).

    Cubes are compared by the box that their places fill and by one place of each. If the boxes are near
    enough but the places are not, both are split and their parts compared, until
    one pair of places is near or no boxes are.
    """
    found, undecided = None, None
    for split in range(SPLITS + 1):
        parts = [F.floor(F.col(n) * F.lit(per_mile * 4 ** split)).alias(f"part_{n}") for n in AXES]
        inside = places
        if undecided is not None:
            cubes = undecided.select(F.explode(F.array("a", "b")).alias("cube")).distinct()
            inside = places.join(cubes, "cube", "left_semi")
        boxes = inside.groupBy("cube", *parts).agg(
            F.struct(*(F.min(n).alias(n) for n in AXES)).alias("low"), F.struct(*(F.max(n).alias(n) for n in AXES)).alias("high"),
            F.min(F.struct(*AXES)).alias("one"))
        boxes = boxes.select("cube", F.struct(*(F.col(f"part_{n}").alias(n) for n in AXES)).alias("part"), "low", "high", "one")
        side = lambda s: boxes.select(
            F.col("cube").alias(s), F.struct(*(F.shiftright(f"part.{n}", 2).alias(n) for n in AXES)).alias(f"{s}_whole"),
            *(F.col(c).alias(f"{s}_{c}") for c in ("part", "low", "high", "one")))
        if undecided is None:
            met = neighbours.join(side("a"), "a").join(side("b"), "b")
        else:
            whole = undecided.select("a", "b", F.col("a_part").alias("a_whole"), F.col("b_part").alias("b_whole"))
            met = whole.join(side("a"), ["a", "a_whole"]).join(side("b"), ["b", "b_whole"])
        gaps = (F.greatest(F.lit(0.0), F.col(f"a_low.{n}") - F.col(f"b_high.{n}"), F.col(f"b_low.{n}") - F.col(f"a_high.{n}")) for n in AXES)
        met = met.where(sum((g ** 2 for g in gaps), F.lit(0.0)) <= limit * limit)
        met = tables.stage(met.select("a", "b", "a_part", "b_part", (_apart("a_one", "b_one") <= limit * limit).alias("near")), "touching")
        near = met.where("near").select("a", "b").distinct()
        found = near if found is None else found.union(near)
        undecided = tables.stage(met.join(near, ["a", "b"], "left_anti"), "undecided")
        if undecided.isEmpty():
            break
    return found


def dense_areas(accidents: DataFrame, near_miles: float = NEAR_MILES, dense_points: int = DENSE_POINTS) -> DataFrame:
    """One row per cluster: south_lat, south_lng, dense_count and points_count.

    A point is an accident id at a position; repeated rows are one point and
    rows without a valid position none. Dense points near each other share a
    cluster, which is named by its southernmost (then westernmost) dense point.
    ``points_count`` adds the points near a dense one; those can count in several clusters.
    """
    limit = 2 * EARTH_RADIUS_MILES * math.sin(near_miles / (2 * EARTH_RADIUS_MILES))
    # A little under the edge at which opposite corners are the limit apart.
    per_mile = math.sqrt(3) / limit * (1 + 1e-9)
    number = F.lit(0).cast("long")
    for along in _in_space("place"):
        number = F.shiftleft(number, AXIS_BITS) + F.floor(along * F.lit(per_mile)) + (1 << AXIS_BITS - 1)
    points = accidents.where(valid_position("start_lat", "start_lng")).select("id", "start_lat", "start_lng").distinct()
    places = points.groupBy("start_lat", "start_lng").agg(F.count("*").alias("points")).select(F.struct("start_lat", "start_lng").alias("place"), "points")
    crowded = F.sum("points").over(Window.partitionBy("cube")) >= dense_points
    places = tables.stage(places.withColumn("cube", number).withColumn("crowded", crowded), "places")

    # Cubes that are not crowded hold fewer places than make a point dense, so the lists of near places stay short.
    asked = near_cubes(places.where("not crowded").select("place", "points", "cube"), places, limit, per_mile).withColumn("p", F.struct(*_in_space("place")))
    others = in_reach(places).select(
        "block", F.col("cube").alias("to"), F.struct(*_in_space("place")).alias("o"), F.col("points").alias("near"), F.col("place").alias("other"), "crowded")
    met = asked.join(others.hint("merge"), ["block", "to"]).where(_apart("p", "o") <= limit * limit).groupBy("block", "place", "points", "cube", "to", "crowded").agg(
        F.sum("near").alias("near"), F.collect_list(F.when(~F.col("crowded") & (F.col("other") != F.col("place")), F.col("other"))).alias("others"))
    single = met.groupBy("block", "place", "points", "cube").agg(
        (F.sum("near") >= dense_points).alias("dense"), F.collect_list(F.struct("to", "crowded", "others")).alias("around"))
    crowded = places.where("crowded").select("cube", *_in_space("place"))
    neighbours = near_cubes(crowded.select("cube").distinct(), crowded, limit, per_mile).where("cube < to").select(F.col("cube").alias("a"), F.col("to").alias("b"))
    with joined_where_they_are(accidents.sparkSession):
        single = tables.stage(single.drop("block"), "single_places")
        neighbours = tables.stage(neighbours, "near_cubes")
    dense_single = single.where("dense").select("cube", "place", "points")
    around = single.select("place", "points", "cube", "dense", F.explode("around").alias("near")).select("place", "points", "cube", "dense", "near.*")
    around = around.where("not dense or cube != to")
    # Dense places only link their cubes; the others are counted themselves.
    kept = ["dense", *(F.when(~F.col("dense"), F.col(c)).alias(c) for c in ("place", "points")), F.when(F.col("dense"), F.col("cube")).alias("cube"), "to"]
    # Two dense places are linked once, from the smaller one.
    reached = around.where("crowded").select(*kept).union(
        around.withColumn("other", F.explode("others")).where("not dense or place < other").select(*kept, "other")
        .join(dense_single.select(F.col("place").alias("other")), "other", "left_semi").drop("other"))
    reached = tables.stage(reached, "reached")

    links = reached.where("dense").select(F.col("cube").alias("a"), F.col("to").alias("b")).union(
        touching_cubes(crowded, neighbours, limit, per_mile))
    roots = connected_components(links.select(_scattered(F.col("a")).alias("a"), _scattered(F.col("b")).alias("b")), "a", "b")
    with_area = lambda df: df.withColumn("node", _scattered(F.col("cube"))).join(roots, "node", "left").withColumn("area", F.coalesce("root", "node"))
    dense = places.where("crowded").select("cube", "place", "points").union(dense_single)
    cubes = dense.groupBy("cube").agg(F.min("place").alias("south"), F.sum("points").alias("dense"), F.sum("points").alias("points"))
    edge = with_area(reached.where("not dense").select("place", "points", F.col("to").alias("cube"))).select("place", "points", "area").distinct()
    south = F.lit(None).cast(cubes.schema["south"].dataType)
    parts = with_area(cubes).select("area", "south", "dense", "points").union(edge.select("area", south, F.lit(0).cast("long"), "points"))
    return parts.groupBy("area").agg(F.min("south").alias("south"), F.sum("dense").alias("dense_count"), F.sum("points").alias("points_count")).select(
        F.col("south.start_lat").alias("south_lat"), F.col("south.start_lng").alias("south_lng"), "dense_count", "points_count")


def accident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of any shape, such as a stretch of road, where accidents lie densely."""
    return dense_areas(tables.accidents(spark, folder))
