"""Weekly forecasts: exact weeks and counts, and better than repeating last year."""

from __future__ import annotations

from datetime import date

import pytest

from conftest import duck, folder
from crashlens.plans.forecast import accident_forecast, weekly_forecast
from crashlens.plans.sql import expected_sql


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_weeks_counts_and_errors(spark, data):
    got = {(r.state, r.week_start): r for r in accident_forecast(spark, folder(data)).collect()}
    want = duck(folder(data)).sql(expected_sql("weeks_by_state")).fetchall()
    assert len(want) == len(got) and all(got[s, w].accidents_count == n for s, w, n, _ in want)
    assert all(r.forecast >= 0 for r in got.values())
    past = [(got[s, w].forecast, n, before) for s, w, n, before in want if n is not None]
    if sum(n for _, n, _ in past) >= 500:
        assert sum(abs(f - n) for f, n, _ in past) < 0.95 * sum(abs(b - n) for _, n, b in past)


def test_forecasts_do_not_see_the_weeks_they_are_tested_on(spark):
    steady = "SELECT 'A' AS state, timestamp_ntz'2019-12-31' - make_dt_interval(d) AS start_time FROM (SELECT explode(sequence(0, 1000)) d)"
    rush = "SELECT 'A', timestamp_ntz'2019-12-30' FROM range(5000) UNION ALL SELECT 'New', timestamp_ntz'2019-12-30' UNION ALL SELECT null, timestamp_ntz'2020-05-05'"
    found = weekly_forecast(spark.sql(f"{steady} UNION ALL {rush}")).collect()
    past = {(r.state, r.week_start): r for r in found if r.accidents_count is not None}
    assert len(found) == 32 and len(past) == 16
    assert all(r.forecast == pytest.approx(7 if r.state == "A" else 0) for r in past.values())
    assert past["A", date(2019, 12, 25)].accidents_count == 5007 and past["New", date(2019, 12, 18)].accidents_count == 0


def test_short_and_empty_tables(spark):
    one = spark.sql("SELECT 'A' AS state, timestamp_ntz'2019-12-31' AS start_time")
    assert sorted((r.accidents_count or 0, r.forecast) for r in weekly_forecast(one).collect()) == [(0, 0.0)] * 7 + [(0, 1.0)] * 8 + [(1, 0.0)]
    assert weekly_forecast(one.limit(0)).collect() == []
