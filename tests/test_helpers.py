"""Small helpers: header names, globs, the shared folder and exact rounding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from crashlens.functions.numeric import per_mille, share_one_decimal, share_whole_percent
from crashlens.functions.temporal import duration_hours, weekday_name
from crashlens.schema import HEADER_OF, RAW_COLUMNS, normalize_name
from crashlens.session import new_run_dir, shared_dir
from crashlens.streaming.runner import exact_glob


def test_header_names():
    assert normalize_name("Distance(mi)") == "distance_mi"
    assert normalize_name("Humidity(%)") == "humidity_pct"
    assert normalize_name("Wind_Speed(mph)") == "wind_speed_mph"
    assert normalize_name("Temperature(F)") == "temperature_f"
    assert len(RAW_COLUMNS) == 49 and len(set(RAW_COLUMNS)) == 49
    assert HEADER_OF["precipitation_in"] == "Precipitation(in)"


def test_exact_glob():
    assert exact_glob("/data/accidents.parquet") == "/data/accidents.parque[t]"
    assert exact_glob("/data/lines/") == "/data/line[s]"
    assert exact_glob("/data/part-*") == "/data/part-*"


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    run = new_run_dir(spark, "job")
    assert run.startswith(base + "/crashlens/job/")


def test_share_rounding_edges(spark):
    rows = [(2246, 10000), (2244, 10000), (1, 3), (145, 1000), (0, 7)]
    df = spark.createDataFrame(rows, "n long, t long")
    got = [tuple(r) for r in df.select(per_mille("n", "t"), share_whole_percent("n", "t"), share_one_decimal("n", "t")).collect()]
    assert got == [(225, 23.0, 22.5), (224, 22.0, 22.4), (333, 33.0, 33.3), (145, 15.0, 14.5), (0, 0.0, 0.0)]


def test_duration_and_weekday_edges(spark):
    start = datetime(2019, 3, 10, 1, 30, 0, 900000)
    ends = [-18, -17, 0, 3618, None]
    rows = [(start, None if s is None else datetime.fromtimestamp(start.replace(microsecond=0).timestamp() + s)) for s in ends]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(duration_hours("s", "e")).collect()]
    assert got[0] == -0.01 and got[1] == 0.0 and got[2] == 0.0 and got[3] == 1.01 and got[4] is None
    day = spark.createDataFrame([(datetime(2024, 1, 7, 12),)], "t timestamp_ntz")
    assert day.select(weekday_name("t"), F.dayofweek("t")).first() == ("Sunday", 1)
