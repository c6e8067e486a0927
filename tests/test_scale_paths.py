"""Paths taken on large or skewed data: lookups above the broadcast bound, hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import folder, rows_of_spark
from crashlens.functions.geo import with_cube
from crashlens.operators import aggregate, asof, impute, joins
from crashlens.plans import cleaning, links, places
from crashlens.sources import tables


def test_lookup_join_without_broadcast_gives_same_rows(spark):
    raw = spark.read.parquet(folder("odd") + "/accidents.parquet")
    lookup = cleaning.state_mode_lookup(raw, ["city"]).select("state", F.col("city").alias("mode_city"))
    small = joins.join_lookup(raw.select("id", "state"), lookup, "state", "left")
    big = joins.join_lookup(raw.select("id", "state"), lookup, "state", "left", max_rows=0)
    assert rows_of_spark(small) == rows_of_spark(big)


def test_hot_state_is_counted_and_filled_exactly(spark):
    # made-up skew: one state holds a third of the rows, with one city missing in most of them
    rows = [("HOT", None if i % 4 else f"c{i % 7}") for i in range(3000)]
    rows += [(f"S{i % 40}", f"t{i % 5}") for i in range(6000)]
    df = spark.createDataFrame(rows, "state string, city string").repartition(16)
    counts = {r.state: r["count"] for r in aggregate.count_by(df, ["state"]).collect()}
    assert counts["HOT"] == 3000 and sum(counts.values()) == 9000
    filled = impute.fill_group_mode(df, "state", ["city"])
    hot = filled.where(F.col("state") == "HOT").groupBy("city").count().collect()
    # among the 750 present values c0 occurs 108 times and c1..c6 107 times, so c0 fills the rest
    modes = {r.city: r["count"] for r in hot}
    assert sum(modes.values()) == 3000 and max(modes, key=modes.get) == "c0"


def test_exact_quantiles_match_sorting(spark):
    import random

    rng = random.Random(5)
    values = [(g, float(rng.randint(0, 50))) for g in range(3) for _ in range(rng.randint(1, 400))]
    df = spark.createDataFrame(values, "g int, v double")
    got = {r.g: (r.q25, r.q50, r.q75) for r in aggregate.exact_quantiles_by(df, "g", "v", [25, 50, 75], ["q25", "q50", "q75"]).collect()}
    for g in range(3):
        xs = sorted(v for k, v in values if k == g)
        want = tuple(next(x for i, x in enumerate(xs) if (i + 1) * 100 >= p * len(xs)) for p in (25, 50, 75))
        assert got[g] == want


def test_null_keys_bypass_the_shuffle_join(spark):
    # made-up rows: a third of them have no key
    left = spark.createDataFrame([(i, None if i % 3 == 0 else f"k{i % 5}") for i in range(300)], "id int, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(4)], "k string, v int")
    got = joins.left_join_skipping_null_keys(left, right, ["k"])
    want = left.join(right, "k", "left")
    assert rows_of_spark(got.select("id", "k", "v")) == rows_of_spark(want.select("id", "k", "v"))


def test_accidents_expanded_to_their_surroundings_are_not_broadcast(spark, sf001, capsys):
    places.followed_accidents(tables.accidents(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_reports_expanded_to_their_surroundings_are_few_and_not_broadcast(spark, sf001, capsys):
    reports = tables.read_table(spark, sf001, "feed_reports")
    links.double_reports(reports).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert with_cube(reports, "start_lat", "start_lng", 2.0, 1.0).count() <= 8 * reports.count()


def test_follow_ups_are_looked_for_in_few_cubes(spark):
    rows = spark.range(4000).selectExpr(
        "string(id) AS id", "timestamp_ntz'2019-01-01' + make_dt_interval(0, 0, int(id)) AS start_time",
        "30 + 10 * rand(1) AS start_lat", "-100 + 20 * rand(2) AS start_lng")
    assert with_cube(rows, "start_lat", "start_lng", places.CUBE_MILES, places.FOLLOW_MILES).count() < 4 * rows.count()


def test_probes_meet_readings_in_one_order_of_time_without_a_join(spark, sf001, capsys):
    rows, readings = tables.accidents(spark, sf001), tables.weather_obs(spark, sf001)
    asof.latest_readings(rows, readings, "airport_code", "start_time", "obs_time", ["temperature_f", "weather_condition"], 3 * 3600).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan


def test_latest_reading_across_the_spans_of_a_time_line(spark):
    times = spark.range(0, 400_000, 1_000).selectExpr("'A' AS k", "timestamp_ntz'1969-12-30' + make_dt_interval(0, 0, 0, id) AS t", "id")
    readings = times.where("id % 50000 = 0").selectExpr("k", "t AS rt", "id AS v")
    got = asof.latest_readings(times, readings, "k", "t", "rt", ["v"], 10_800).join(times, ["k", "t"]).collect()
    assert len(got) == 400 and all(r.v == (r.id - r.id % 50_000 if r.id % 50_000 <= 10_800 else None) for r in got)
