"""Parse raw CSV extract lines into the typed 49-column accident table.

The extracts arrive as text lines (file name, line number, line). Line 1 of
each file is its header, and files order their columns differently, so fields
are bound to columns by header name. Parsing stays inside Spark's own
expressions: a line is first checked against the CSV grammar (comma
separated, fields optionally double-quoted with ``""`` for a quote), then split
into fields, unquoted, bound by header position and cast under the declared
types. A line that breaks the grammar, has the wrong number of fields or
holds a value that does not parse is quarantined with its text; blank lines
and repeated header lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import join_lookup
from crashlens.schema import ACCIDENT_SCHEMA, HEADER_OF, RAW_COLUMNS, ROAD_FLAGS, TIME_COLUMNS

# One CSV field: quoted (quotes doubled inside) or bare (no comma, no quote).
# The quoted form is an unrolled loop with possessive quantifiers, so long
# descriptions are matched in one linear pass without backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^,"]*+)'
# A whole line of fields.
CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# One field preceded by its separator; lines are prefixed with a comma so
# every field, the first included, has one.
_SEPARATED_FIELD = rf',({_QUOTED}|[^,"]*+)'

INTEGER_TEXT = r"^[+-]?\d+\z"
DOUBLE_TEXT = r"^(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)\z"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?\z"
# Text of the road flags in the extracts.
FLAG_VALUES = {"True": True, "False": False}

OUTPUT_COLUMNS = ["file_name", "line_no", *RAW_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def split_fields(line: Column) -> Column:
    """The raw field tokens of a CSV line, quotes still on (an array of strings)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_SEPARATED_FIELD), 1)


def unquote(token: Column) -> Column:
    """A token's value: null if empty (quoted or not), the inner text with ``""`` undoubled if quoted."""
    inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.isin("", '""'), F.lit(None).cast("string")).when(token.startswith('"'), inner).otherwise(token)


def _typed(value: Column, column: str) -> tuple[Column, Column]:
    """(typed value, true where a present value does not parse) for one column."""
    dtype = ACCIDENT_SCHEMA[column].dataType.simpleString()
    if column in ROAD_FLAGS:
        typed = F.when(value == "True", F.lit(FLAG_VALUES["True"])).when(value == "False", F.lit(FLAG_VALUES["False"]))
        return typed, value.isNotNull() & typed.isNull()
    if column in TIME_COLUMNS:
        typed = F.when(value.rlike(TIME_TEXT), value.try_cast("timestamp_ntz"))
        return typed, value.isNotNull() & typed.isNull()
    if dtype == "int":
        typed = F.when(value.rlike(INTEGER_TEXT), value.try_cast("int"))
        return typed, value.isNotNull() & typed.isNull()
    if dtype == "double":
        typed = F.when(value.rlike(DOUBLE_TEXT), value.try_cast("double"))
        return typed, value.isNotNull() & typed.isNull()
    return value, F.lit(False)


def header_layout(headers: DataFrame, header_column: str = "header") -> DataFrame:
    """Add each file's layout to rows holding its header line: the number of
    fields (``__n_fields``) and the 1-based position of every column
    (``__p_<column>``, 0 when the header lacks it)."""
    names = headers.withColumn("__names", F.transform(split_fields(F.col(header_column)), unquote))
    return names.withColumns({
        "__n_fields": F.size("__names"),
        **{f"__p_{c}": F.array_position("__names", F.lit(HEADER_OF[c])).cast("int") for c in RAW_COLUMNS},
    }).drop("__names")


LAYOUT_COLUMNS = ["__n_fields", *[f"__p_{c}" for c in RAW_COLUMNS]]


def parse_with_layout(lines: DataFrame, header_column: str = "header") -> DataFrame:
    """Parse data lines that carry their file's header line and layout
    (see :func:`header_layout`).

    Returns the input columns (layout dropped) plus the 49 typed columns,
    ``skip`` (blank or repeated header lines) and ``reason`` (null for a good
    line). The line is split once in its own projection; the planner keeps a
    projection apart when an expensive expression of it is used more than once.
    """
    header = F.col(header_column)
    tokens = split_fields(F.col("line"))
    split = lines.withColumns({
        "__n_tokens": F.size(tokens),
        "__values": F.transform(tokens, unquote),
        "__grammar_ok": F.col("line").rlike(CSV_LINE),
    })
    bound = split.withColumns({
        f"__v_{c}": F.when(F.col(f"__p_{c}") > 0, F.try_element_at(F.col("__values"), F.greatest(F.col(f"__p_{c}"), F.lit(1))))
        for c in RAW_COLUMNS
    })
    typed_cols = {}
    bad_value = F.lit(False)
    for column in RAW_COLUMNS:
        typed, bad = _typed(F.col(f"__v_{column}"), column)
        typed_cols[column] = typed.cast(ACCIDENT_SCHEMA[column].dataType)
        bad_value = bad_value | bad
    skip = F.col("line").rlike(r"^\s*\z") | F.coalesce(F.col("line") == header, F.lit(False))
    reason = (
        F.when(header.isNull(), F.lit("no_header"))
        .when(~F.col("__grammar_ok"), F.lit("malformed_csv"))
        .when(F.col("__n_tokens") != F.col("__n_fields"), F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
    )
    out = bound.withColumns({**typed_cols, "skip": skip, "reason": reason})
    keep = [c for c in lines.columns if c not in LAYOUT_COLUMNS]
    return out.select(*keep, *[c for c in RAW_COLUMNS if c not in keep], "skip", "reason")


def parse_with_header(lines: DataFrame, header_column: str = "header") -> DataFrame:
    """:func:`parse_with_layout` for lines carrying only their header line."""
    return parse_with_layout(header_layout(lines, header_column), header_column)


def headers_of(lines: DataFrame) -> DataFrame:
    """The header line and layout of each file: (file_name, header, layout columns)."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return header_layout(headers)


def attach_headers(lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on) with their file's header line and layout; null where
    the file has none.

    Headers are one row per file; their layout is worked out once per file,
    and they are broadcast when their measured count allows, else joined by
    file with a shuffle.
    """
    data = lines.where(F.col("line_no") > 1)
    return join_lookup(data, headers_of(lines), on="file_name", how="left")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line parsed: file_name, line_no, line, the 49 typed columns,
    ``skip`` and ``reason`` (see :func:`parse_with_layout`)."""
    return parse_with_layout(attach_headers(lines))


def good_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed rows of the good lines of a parsed table, after its ``keep`` columns."""
    return parsed.where(~F.col("skip") & F.col("reason").isNull()).select(*keep, *(c for c in OUTPUT_COLUMNS if c not in keep))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The lines of a parsed table that did not parse, with the reason."""
    return parsed.where(~F.col("skip") & F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
