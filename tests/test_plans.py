"""Physical plans: no Python evaluation, pruned scans, no needless joins or shuffles."""

from __future__ import annotations

import re

import pytest

from conftest import folder
from crashlens.plans import cleaning, quality, reports, severity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize("query", [
    reports.count_by_state, reports.count_by_city, reports.share_by_state, reports.state_summary,
    reports.quartiles_wind_speed_exact, quality.weather_asof_fill, quality.conflicting_ids,
    cleaning.clean_table, severity.model_features,
])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, folder("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_narrow_report_reads_one_column_and_joins_nothing(spark):
    plan = _plan(reports.count_by_state(spark, folder("sf0.01")))
    assert _read_schemas(plan) == ["state:string"]
    assert "Join" not in plan


def test_filled_city_joins_a_broadcast_lookup(spark):
    plan = _plan(reports.count_by_city(spark, folder("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all(set(s.split(",")) <= {"state:string", "city:string"} for s in _read_schemas(plan))


def test_share_total_is_one_subquery(spark):
    plan = reports.share_by_state(spark, folder("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("scalar-subquery") <= 1


def test_clean_table_scans_the_raw_table_once(spark):
    plan = _plan(cleaning.clean_table(spark, folder("sf0.01")))
    assert plan.count("FileScan parquet") == 1
