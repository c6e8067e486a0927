"""Inputs that well-behaved extracts do not have: unusual CSV text, large numbers, many categories."""

from __future__ import annotations

from crashlens.operators.impute import modes_with_ties
from crashlens.operators.model import fit_forest, forest_pipeline, predict
from crashlens.schema import HEADER_OF
from crashlens.sources.csv_text import good_rows, parse_csv_lines, quarantined_lines


def test_csv_values_survive(spark):
    # Invented lines: text with line separators, long fractions, quoted empty fields, a blank line.
    names = ["id", "start_time", "description", "city", "severity"]
    lines = [",".join(HEADER_OF[c] for c in names), "A-1,2019-01-01 10:00:00.123456789,\"a\r\x85 b \"\"c\"\"\",\"\",\"\"", "\t", "A-2,2019-01-01 10:00:00,x,y,2"]
    rows = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    parsed = parse_csv_lines(rows)
    good = {r.id: r for r in good_rows(parsed).collect()}
    assert quarantined_lines(parsed).count() == 0 and set(good) == {"A-1", "A-2"}
    assert good["A-1"].description == "a\r\x85 b \"c\"" and good["A-1"].city is None and good["A-1"].severity is None
    assert good["A-1"].start_time.microsecond == 123456


def test_modes_print_large_numbers_without_exponent(spark):
    rows = spark.createDataFrame([("CA", 12345678.0), ("NY", 1.5)], "state string, number double")
    assert {r.value for r in modes_with_ties(rows, "state", ["number"]).collect()} == {"12345678.0", "1.5"}


def test_forest_takes_any_number_of_categories(spark):
    rows = spark.createDataFrame([(str(n), 1 + n % 2, float(n % 2), f"c{n % 170}") for n in range(400)], "id string, severity int, x double, kind string")
    model = fit_forest(rows, forest_pipeline(["kind"], ["x"], numTrees=3, maxDepth=3))
    assert predict(model, rows).count() == 400
