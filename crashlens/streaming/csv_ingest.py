"""Streaming ingest of CSV extract lines into the typed accident table.

Lines arrive in any order; a file's data lines can come before its header.
Each line needs its file's header to be parsed, so the job keeps, per file,
the header once seen and the lines still waiting for it. The state is keyed
by (file, salt): a data line goes to one of ``SALTS`` groups by its line
number, and the header line is copied to all of them, so the lines of one
very large file are spread over many tasks. The stateful step only pairs
lines with their header; parsing happens afterwards in Spark expressions,
the same as in the batch ingest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashlens.schema import ACCIDENT_SCHEMA, CSV_LINE_SCHEMA
from crashlens.session import new_run_dir
from crashlens.sources.csv_text import OUTPUT_COLUMNS, QUARANTINE_COLUMNS, good_rows, parse_with_header, quarantined_lines
from crashlens.streaming.runner import file_stream, read_batches, run_until_caught_up, write_batch

SALTS = 16

# The pairing function runs in Python workers; ship it by value so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("header", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("header", T.StringType()),
    T.StructField("waiting_no", T.ArrayType(T.LongType())),
    T.StructField("waiting_line", T.ArrayType(T.StringType())),
])
TYPED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *ACCIDENT_SCHEMA.fields]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def salted(lines: DataFrame, salts: int = SALTS) -> DataFrame:
    """Lines with a ``salt``; header lines (line 1) repeated once per salt."""
    is_header = F.col("line_no") == 1
    salt = F.when(is_header, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.pmod(F.col("line_no"), F.lit(salts)).cast("int"))
    )
    return lines.select("file_name", "line_no", "line", F.explode(salt).alias("salt"))


def pair_with_header(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit each data line of one (file, salt) group with the file's header line,
    holding lines back until the header has arrived."""
    file_name = key[0]
    header, waiting_no, waiting_line = (None, [], [])
    if state.exists:
        header, waiting_no, waiting_line = state.get
        waiting_no, waiting_line = list(waiting_no or []), list(waiting_line or [])
    for pdf in batches:
        heads = pdf.loc[pdf["line_no"] == 1, "line"]
        if header is None and len(heads):
            header = heads.iloc[0]
        data = pdf.loc[pdf["line_no"] != 1, ["line_no", "line"]]
        if header is None:
            waiting_no.extend(int(n) for n in data["line_no"])
            waiting_line.extend(data["line"].tolist())
            continue
        if waiting_no:
            data = pd.concat([pd.DataFrame({"line_no": waiting_no, "line": waiting_line}), data], ignore_index=True)
            waiting_no, waiting_line = [], []
        if len(data):
            yield pd.DataFrame({
                "file_name": file_name,
                "line_no": data["line_no"].astype("int64"),
                "line": data["line"],
                "header": header,
            })
    state.update((header, waiting_no, waiting_line))


def paired_lines(lines: DataFrame, salts: int = SALTS) -> DataFrame:
    """A stream of (file_name, line_no, line, header) for every data line whose
    file header has arrived, each line once."""
    return salted(lines, salts).groupBy("file_name", "salt").applyInPandasWithState(
        pair_with_header, PAIRED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def csv_ingest_stream(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parse arriving extract lines; write typed rows and quarantined lines, one
    folder per micro-batch, so a restart neither loses nor repeats a line."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_with_header(batch).persist()
        try:
            write_batch(good_rows(parsed), table_path, batch_id)
            write_batch(quarantined_lines(parsed), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(paired_lines(lines).writeStream.foreachBatch(write), checkpoint)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, TYPED_SCHEMA).select(*OUTPUT_COLUMNS)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def stream_ingest_csv(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream the extract lines of ``folder`` into a fresh run folder until caught up;
    return the typed table."""
    run = new_run_dir(spark, "stream_ingest_csv")
    lines = file_stream(spark, f"{folder.rstrip('/')}/accident_csv_lines.parquet", CSV_LINE_SCHEMA, max_files)
    csv_ingest_stream(lines, f"{run}/accidents", f"{run}/quarantine", f"{run}/checkpoint")
    return read_typed(spark, f"{run}/accidents")
