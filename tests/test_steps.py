"""Single cleaning and model-preparation steps against the SQL of their expected results."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, folder
from crashlens.plans import steps
from crashlens.plans.sql import expected_sql

STEPS = {
    "fill_zero": steps.fill_zero, "fill_mean": steps.fill_mean, "fill_mode": steps.fill_mode,
    "fill_defaults": steps.fill_defaults, "fill_city_by_state": steps.fill_city_by_state,
    "fill_timezone_by_state": steps.fill_timezone_by_state, "fill_zipcode_by_state": steps.fill_zipcode_by_state,
    "fill_airport_by_state": steps.fill_airport_by_state, "fill_number_by_state": steps.fill_number_by_state,
    "fill_day_night": steps.fill_day_night, "fill_from_column": steps.fill_from_column,
    "drop_columns": steps.drop_columns, "exclude_values": steps.exclude_values,
    "join_state_lookup": steps.join_state_lookup, "cast_measures": steps.cast_measures,
    "single_state": steps.single_state, "calendar_parts": steps.calendar_parts_query,
    "weekday_name": steps.weekday_name_query, "sql_view": steps.sql_view,
}


def test_clean_pipeline_matches_sql(spark):
    assert_same_rows(steps.clean_pipeline(spark, folder("odd")), folder("odd"), expected_sql("clean_accidents"))


def test_assembled_vector_has_31_inputs(spark):
    row = steps.assemble_features(spark, folder("sf0.001")).first()
    assert row.features.size == 31 and row.label in (1.0, 2.0, 3.0, 4.0)
