"""Dense areas, against SQL and against a plain comparison of all points."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from crashlens.plans import clusters
from crashlens.plans.sql import expected_sql


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data):
    assert_same_rows(clusters.accident_clusters(spark, folder(data)), folder(data), expected_sql("accident_clusters"))


def _plain(points, limit=0.5, least=5):
    space = [(math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)) for a, b in ((math.radians(p[1]), math.radians(p[2])) for p in points)]
    chord = 2 * math.sin(limit / 2 / 3958.8)
    near = [[j for j, q in enumerate(space) if math.dist(p, q) <= chord] for p in space]
    left, found = {i for i, n in enumerate(near) if len(n) >= least}, []
    dense = set(left)
    while left:
        area, todo = set(), [left.pop()]
        while todo:
            area.add(one := todo.pop())
            more = left.intersection(near[one])
            left -= more
            todo += more
        found.append((*min(points[i][1:] for i in area), len(area), len({j for i in area for j in near[i]})))
    assert dense
    return sorted(found)


@pytest.mark.parametrize("lat,lng", [(40.0, -80.0), (10.0, 180.0), (89.99, 0.0)])
def test_crowded_and_sparse_places(spark, lat, lng):
    draw = random.Random(7)
    wide = 1 / 69 / max(math.cos(math.radians(lat)), 0.02)
    points = []
    for town in range(12):
        up, across = draw.uniform(-0.04, 0.04), draw.uniform(-3, 3) * wide
        for n in range(draw.choice([3, 8, 60, 200])):
            y, x = min(lat + up + draw.gauss(0, 0.004), 90.0), lng + across + draw.gauss(0, 0.25) * wide
            points.append((f"{town}-{n}", y, x - 360 if x > 180 else x))
    rows = spark.createDataFrame(points + points[:50] + [("odd", float("nan"), 0.0), ("odd", None, 0.0)], "id string, start_lat double, start_lng double")
    assert sorted(map(tuple, clusters.dense_areas(rows).collect())) == _plain(points)


def test_crowded_cubes_that_almost_touch(spark):
    """Two lines of accidents along parallel roads, a hair more or less than the limit apart."""
    mile = 1 / math.radians(3958.8)
    for apart, areas in ((0.49999, 1), (0.50001, 2)):
        rows = [(f"{side}{n}", 0.0 + side * apart * mile, n * 0.01 * mile) for side in (0, 1) for n in range(150)]
        got = clusters.dense_areas(spark.createDataFrame(rows, "id string, start_lat double, start_lng double")).collect()
        assert sorted(r.dense_count for r in got) == [300 // areas] * areas


def test_places_are_dealt_by_block(spark):
    """Places go to the few blocks in reach, not to every cube around them, and are joined there."""
    middle = (1 << 20) + 16
    at = lambda n: F.shiftright("id", 6 * n).bitwiseAND(F.lit(63)) + middle
    cubes = spark.range(64 * 64).select((F.shiftleft(at(0), 42) + F.shiftleft(at(1), 21) + middle).alias("cube"))
    assert cubes.count() < clusters.in_reach(cubes).count() < 2 * cubes.count()
    with clusters.joined_where_they_are(spark):
        plan = clusters.near_cubes(cubes, cubes, 0.5, 3.46)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
