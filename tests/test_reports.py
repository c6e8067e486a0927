"""Reports and profiles checked against the SQL of their expected results, on sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from crashlens.plans import reports
from crashlens.plans.sql import expected_sql

SQL_CHECKED_REPORTS = [
    "count_by_state", "count_by_state_severity", "count_by_city", "count_by_city_severity",
    "count_by_severity", "count_by_hour", "count_by_hour_severity", "count_by_month",
    "count_by_month_severity", "count_by_weekday", "count_by_day_of_month", "count_by_year",
    "count_over_time", "hour_by_weekday", "monthly_count_by_state", "count_by_timezone",
    "count_by_tmc", "count_by_day_night", "day_night_by_severity", "count_by_weather",
    "weather_condition_by_severity", "severe_by_state", "share_by_state", "share_by_severity",
    "severity_share_within_state", "top_states", "top_cities", "top_state_shares", "top_weather",
    "top_cities_per_state", "count_by_road_feature", "road_feature_by_severity", "mean_wind_chill",
    "weather_by_severity", "quartiles_wind_speed_exact", "duration_quartiles_by_severity",
    "mean_duration", "state_summary", "valid_duration",
]

FUNCTIONS = {"duration_hours": reports.duration_hours_query}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_added_reports_match_sql(spark, data):
    from conftest import folder
    from crashlens.plans import quality

    assert_same_rows(reports.severity_by_distance_band(spark, folder(data)), folder(data), expected_sql("severity_by_distance_band"))
    assert_same_rows(quality.station_reading_coverage(spark, folder(data)), folder(data), expected_sql("station_reading_coverage"))
    assert_same_rows(reports.county_summary(spark, folder(data)), folder(data), expected_sql("county_summary"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approximate_quantiles_are_values_at_their_rank(spark, data):
    """A value's ranks, from the share of smaller ones to the share up to it, come within 0.0001 of the quantile."""
    from conftest import duck, folder

    values: dict = {}
    clean = expected_sql("clean_accidents")
    for severity, speed in duck(folder(data)).sql(f"SELECT severity, wind_speed_mph FROM ({clean})").fetchall():
        values.setdefault(severity, []).append(speed)
    medians = {r.severity: {0.5: r.med_val_windspeed} for r in reports.median_wind_speed(spark, folder(data)).collect()}
    quartiles = {r.severity: dict(zip((0.25, 0.5, 0.75), tuple(r)[1:])) for r in reports.quartiles_wind_speed(spark, folder(data)).collect()}
    assert set(medians) == set(quartiles) == set(values)
    for found in (medians, quartiles):
        for severity, by_share in found.items():
            own = values[severity]
            for share, value in by_share.items():
                below, up_to = sum(v < value for v in own) / len(own), sum(v <= value for v in own) / len(own)
                assert value in own and below - 0.0001 <= share <= up_to + 0.0001
