"""CSV extract ingest checked against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import datetime

import pytest

from conftest import folder
from crashlens.plans import ingest
from crashlens.schema import ACCIDENT_SCHEMA, HEADER_OF, RAW_COLUMNS, ROAD_FLAGS, TIME_COLUMNS
from crashlens.sources.csv_text import good_rows, parse_csv_lines as parse_all, quarantined_lines


def parse_csv_lines(lines):
    parsed = parse_all(lines).cache()
    return good_rows(parsed), quarantined_lines(parsed)

_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
_INT = re.compile(r"[+-]?\d+")
_DOUBLE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN")
_STRICT_LINE = re.compile(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')


def _convert(column, text):
    if text is None:
        return None
    dtype = ACCIDENT_SCHEMA[column].dataType.simpleString()
    if column in ROAD_FLAGS:
        return {"True": True, "False": False}[text]
    if column in TIME_COLUMNS:
        if not _TIME.fullmatch(text):
            raise ValueError(text)
        return datetime.fromisoformat(text)
    if dtype == "int":
        if not _INT.fullmatch(text):
            raise ValueError(text)
        return int(text)
    if dtype == "double":
        if not _DOUBLE.fullmatch(text):
            raise ValueError(text)
        return float(text)
    return text


def brute_force(rows):
    """Parse (file_name, line_no, line) rows one by one, the slow and obvious way."""
    headers = {f: line for f, n, line in rows if n == 1}
    good, bad = [], []
    for f, n, line in rows:
        if n == 1:
            continue
        header = headers.get(f)
        if line.strip() == "" or line == header:
            continue
        if header is None or not _STRICT_LINE.fullmatch(line):
            bad.append((f, n))
            continue
        names = next(csv.reader(io.StringIO(header)))
        tokens = _tokens(line)
        if len(tokens) != len(names):
            bad.append((f, n))
            continue
        values = {}
        try:
            for column in RAW_COLUMNS:
                name = HEADER_OF[column]
                token = tokens[names.index(name)] if name in names else ""
                text = None if token == "" else (token[1:-1].replace('""', '"') if token.startswith('"') else token)
                values[column] = _convert(column, text)
        except (ValueError, KeyError):
            bad.append((f, n))
            continue
        good.append((f, n, *[values[c] for c in RAW_COLUMNS]))
    return good, bad


def _tokens(line):
    return re.findall(r',("(?:[^"]|"")*"|[^,"]*)', "," + line)


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data):
    lines = spark.read.parquet(folder(data) + "/accident_csv_lines.parquet")
    want_good, want_bad = brute_force([tuple(r) for r in lines.collect()])
    good, bad = parse_csv_lines(lines)
    got_good = sorted(_norm(r) for r in good.collect())
    assert got_good == sorted(_norm(r) for r in want_good)
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == sorted(want_bad)


def test_tricky_lines(spark):
    header = ",".join(HEADER_OF[c] for c in RAW_COLUMNS)
    base = {c: "" for c in RAW_COLUMNS}
    base.update(id="A-1", source="FeedA", severity="2", start_time="2019-01-01 10:00:00.25",
                end_time="2019-01-01 11:00:00", start_lat="30.5", start_lng="-90.25", distance_mi="0.0",
                zipcode="01001", temperature_f="NaN", description='"Lane, ""exit 4"" closed"')
    for f in ROAD_FLAGS:
        base[f] = "False"

    def line(**over):
        vals = {**base, **over}
        return ",".join(vals[c] for c in RAW_COLUMNS)

    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, line()),
        ("f.csv", 3, ""),
        ("f.csv", 4, header),  # repeated header: skipped
        ("f.csv", 5, line(severity="two")),
        ("f.csv", 6, line()[:40]),  # truncated
        ("f.csv", 7, line() + ",extra"),
        ("f.csv", 8, line(start_time="2019-02-30 10:00:00")),
        ("f.csv", 9, line(description='"unclosed quote')),
        ("g.csv", 2, line()),  # no header line for this file
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, bad = parse_csv_lines(df)
    got = good.collect()
    assert [(r.file_name, r.line_no) for r in got] == [("f.csv", 2)]
    r = got[0]
    assert r.description == 'Lane, "exit 4" closed' and r.zipcode == "01001"
    assert math.isnan(r.temperature_f) and r.start_time == datetime(2019, 1, 1, 10, 0, 0, 250000)
    assert r.city is None
    reasons = {(b.file_name, b.line_no): b.reason for b in bad.collect()}
    assert reasons == {
        ("f.csv", 5): "bad_value", ("f.csv", 6): "field_count", ("f.csv", 7): "field_count",
        ("f.csv", 8): "bad_value", ("f.csv", 9): "malformed_csv", ("g.csv", 2): "no_header",
    }


def test_ingest_job_rerun_leaves_one_copy(spark):
    first = ingest.ingest_accident_csv(spark, folder("sf0.001")).count()
    lines = spark.read.parquet(folder("sf0.001") + "/accident_csv_lines.parquet")
    import tempfile

    out = tempfile.mkdtemp(prefix="ingest-")
    ingest.run_ingest_job(lines, out + "/t", out + "/q")
    ingest.run_ingest_job(lines, out + "/t", out + "/q")
    assert spark.read.parquet(out + "/t").count() == first


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_parse_matches_sql(spark, data):
    from conftest import assert_same_rows
    from crashlens.plans.sql import expected_sql

    lines = spark.read.parquet(folder(data) + "/accident_csv_lines.parquet")
    good, _ = parse_csv_lines(lines)
    assert_same_rows(good, folder(data), expected_sql("ingest_accident_csv"))
