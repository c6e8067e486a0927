"""Report jobs write every table; CSV files read back exactly."""

from __future__ import annotations

import csv
import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from crashlens.plans import publish
from crashlens.plans.sql import expected_sql
from crashlens.sources.csv_files import read_csv, read_named_csv, write_csv, write_headerless_csv


def test_clean_csv_round_trip(spark):
    df = publish.write_clean_csv(spark, folder("odd"))
    assert_same_rows(df, folder("odd"), expected_sql("clean_accidents"))


def test_tricky_values_round_trip(spark, tmp_path):
    # made-up rows: commas, quotes, accents, edge white space, NaN, microseconds, leading zeros
    rows = [
        ('Lane, "exit 4" closed', " Main St", "Rain ", float("nan"), datetime(2019, 1, 1, 10, 0, 0, 123456), "01001"),
        ("Café corner\nnext line", "x", None, 1.5, None, None),
    ]
    schema = "t string, l string, r string, d double, ts timestamp_ntz, z string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "x"))
    back = read_csv(spark, str(tmp_path / "x"), df.schema).collect()
    got = sorted(back, key=lambda r: r.l)
    assert got[0].t == rows[0][0] and got[0].l == " Main St" and got[0].r == "Rain "
    assert got[0].d != got[0].d and got[0].ts == rows[0][4] and got[0].z == "01001"
    assert got[1].t == rows[1][0] and got[1].r is None and got[1].ts is None
    write_headerless_csv(df.select("l", "d"), str(tmp_path / "y"))
    named = read_named_csv(spark, str(tmp_path / "y"), df.select("l", "d").schema)
    assert sorted(r.l for r in named.collect()) == [" Main St", "x"]


def test_empty_text_and_null_stay_apart(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, '""'), (4, " ")], "n int, t string")
    write_csv(df, str(tmp_path / "x"))
    write_headerless_csv(df, str(tmp_path / "y"))
    for back in (read_csv(spark, str(tmp_path / "x"), df.schema), read_named_csv(spark, str(tmp_path / "y"), df.schema)):
        assert sorted(map(tuple, back.collect())) == [(1, ""), (2, None), (3, '""'), (4, " ")]


def test_raw_csv_is_split_and_wrong_values_fail(spark, tmp_path):
    from crashlens.sources.csv_files import read_raw_csv

    # Made-up lines; the second file has letters in a number column.
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text("ID,TMC\n" + "".join(f"A-{n},{n}.5\n" for n in range(200_000)))
    bad.write_text("ID,TMC\nA-1,12x\n")
    schema = spark.createDataFrame([], "id string, tmc double").schema
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        rows = read_raw_csv(spark, str(good), schema)
        assert rows.rdd.getNumPartitions() > 3 and rows.selectExpr("count(*)", "sum(tmc)").first() == (200_000, 200_000 * 100_000.0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="tmc is not double: 12x"):
        read_raw_csv(spark, str(bad), schema).collect()


def test_report_jobs_write_all_tables(spark):
    reports = {r.table_name: r for r in publish.accident_reports(spark, folder("sf0.001")).collect()}
    assert len(reports) == 14
    charts = {r.table_name: r for r in publish.chart_tables(spark, folder("sf0.001")).collect()}
    assert len(charts) == 13
    state = reports["state_count"]
    files = glob.glob(state.path.removeprefix("file:") + "/part-*.csv")
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["state", "state_count"] and len(lines) - 1 == state.n_rows
    counts = [int(x[1]) for x in lines[1:]]
    assert counts == sorted(counts, reverse=True)
    hours = charts["hour_count"]
    files = glob.glob(hours.path.removeprefix("file:") + "/part-*.csv")
    with open(files[0], newline="") as fh:
        first = next(csv.reader(fh))
    assert first[0].isdigit() and not hours.header


def test_raw_header_csv_binds_by_name(spark, tmp_path):
    from pyspark.sql import functions as F

    from crashlens.schema import ACCIDENT_SCHEMA, HEADER_OF, RAW_COLUMNS
    from crashlens.sources.csv_files import read_raw_csv

    raw = spark.read.parquet(folder("odd") + "/accidents.parquet")
    shuffled = list(reversed(RAW_COLUMNS))
    write_csv(raw.select(*[F.col(c).alias(HEADER_OF[c]) for c in shuffled]), str(tmp_path / "raw"))
    back = read_raw_csv(spark, str(tmp_path / "raw"), ACCIDENT_SCHEMA)
    assert back.columns == RAW_COLUMNS
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_report_tables_equal_the_single_queries(spark):
    from conftest import rows_of_spark
    from crashlens.plans import reports

    data = folder("sf0.01")
    clean = publish._clean_for_reports(spark, data)
    tables = {k: v[0] for k, v in publish.report_tables(clean).items()}
    charts = {k: v[0] for k, v in publish.chart_table_set(clean).items()}
    pairs = [
        (tables["state_count"], reports.count_by_state),
        (tables["state_percentage"], reports.share_by_state),
        (tables["severity_percentage"], reports.share_by_severity),
        (tables["mean_duration_by_severity"], reports.mean_duration),
        (tables["wind_chill_mean"], reports.mean_wind_chill),
        (tables["quartiles_wind_speed"], reports.quartiles_wind_speed_exact),
        (tables["weekday_count"], reports.count_by_weekday),
        (tables["city_severity_count"], reports.count_by_city_severity),
        (charts["weather_effects"], reports.weather_by_severity),
        (charts["road_feature_count"], reports.count_by_road_feature),
        (charts["timezone"], reports.count_by_timezone),
    ]
    for table, query in pairs:
        assert rows_of_spark(table) == rows_of_spark(query(spark, data)), query.__name__


def test_parts_of_a_table_are_sorted_apart_before_they_are_merged(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(publish, "write_csv", lambda df, path: df.explain())
    ordered = spark.range(100).orderBy(F.desc("id"))
    assert publish._write({"numbers": (ordered, True)}, str(tmp_path)) == [("numbers", f"{tmp_path}/numbers", 100, True)]
    plan = capsys.readouterr().out
    assert plan.index("Coalesce 1") < plan.index("InMemoryTableScan") < plan.index("Sort")
