"""Double reports, crash chains and nearest stations, against SQL and on cases made up for the tests."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder
from crashlens.plans import links
from crashlens.plans.sql import expected_sql


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", [links.cross_feed_duplicates, links.crash_chains, links.nearest_stations])
def test_matches_sql(spark, query, data):
    assert_same_rows(query(spark, folder(data)), folder(data), expected_sql(query.__name__))


def test_chains_of_any_length_and_circles(spark):
    long = [(f"L{n}", f"L{n - 1}") for n in range(1, 71)]
    circle = [("X", "Y"), ("Y", "Z"), ("Z", "X"), ("to circle", "X")]
    got = {r.id: tuple(r)[1:] for r in links.chains(spark.createDataFrame([("B", "A"), ("D", "A"), ("C", "B"), *long, *circle], "id string, primary_id string")).collect()}
    assert (got["B"], got["C"], got["D"]) == (("A", 1, 4), ("A", 2, 4), ("A", 1, 4))
    assert all(got[f"L{n}"] == ("L0", n, 71) for n in range(1, 71))
    assert all(got[c] == (None, None, None) for c, _ in circle)


def test_nearest_stations_across_the_date_line_and_with_few_stations(spark):
    places = spark.createDataFrame([("a", 0.0, 179.9), ("a", 0.0, 179.9), ("b", float("nan"), 0.0)], "id string, start_lat double, start_lng double")
    stations = spark.createDataFrame([("EAST", 0.0, -179.9), ("FAR", 0.0, 0.0)], "airport_code string, lat double, lng double")
    got = sorted(map(tuple, links.nearest(places, stations).collect()))
    assert got == [("a", 1, "EAST", 13.819)] * 2 + [("a", 2, "FAR", 12430.028)] * 2


def test_the_best_partner_must_agree(spark):
    rows = [(1, "FeedA", "Main St", 0), (2, "FeedB", "main st ", 5), (3, "FeedA", "Main St", 5), (4, "FeedB", None, 600), (5, "FeedA", None, 600)]
    reports = spark.createDataFrame([(n, f, s, 40.0, -80.0, t) for n, f, s, t in rows], "report_no long, feed string, street string, start_lat double, start_lng double, t int") \
        .selectExpr("*", "timestamp_ntz'2019-01-01' + make_dt_interval(0, 0, t) AS start_time")
    assert sorted(map(tuple, links.double_reports(reports).collect())) == [(2, 3, 3.0), (4, 5, 2.0)]
