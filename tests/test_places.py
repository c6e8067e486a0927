"""Hot spots, weather risk and the stored null profile, against SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder, rows_of_sql
from crashlens.plans import cleaning, places
from crashlens.plans.sql import expected_sql


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", [places.accident_hotspots, places.accident_rate_by_weather, places.secondary_accidents])
def test_matches_sql(spark, query, data):
    assert_same_rows(query(spark, folder(data)), folder(data), expected_sql(query.__name__))


def test_one_cell_has_no_score(spark):
    rows = spark.createDataFrame([(40.01, -80.01), (40.01, -80.01), (float("nan"), 0.0)], "start_lat double, start_lng double")
    assert [tuple(r) for r in places.hotspots(rows).collect()] == [(640, -1281, 2, None)]


def test_null_profile_is_stored_for_every_raw_column(spark, odd):
    profile = {r.column_name: (r.nulls_before, r.nulls_after) for r in cleaning.cleaning_null_profile(spark, odd).collect()}
    assert len(profile) == 49
    (before,) = rows_of_sql(odd, "SELECT count(*) FILTER (tmc IS NULL) AS n FROM accidents", ["n"])
    assert profile["tmc"] == (before[0], 0)
    assert profile["end_lat"][1] is None and profile["end_lng"][1] is None
