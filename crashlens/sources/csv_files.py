"""Headered CSV files that read back exactly as written.

Spark's CSV defaults trim text, cut wall-clock timestamps to milliseconds and
escape quotes with a backslash. The options here keep every value: text is
written verbatim (quotes doubled, white space kept), a null is an empty
field and an empty string a quoted empty field, timestamps carry all six
fraction digits, and NaN is written as ``NaN``. Files are always read under a
declared schema, never inferred, so a zip code keeps its leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import normalize_name

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


#: What readers see in place of a quoted empty field, so that they can tell it from a null; no text holds this character alone.
_EMPTY_TEXT = "\x00"


def _empty_text_kept(read: DataFrame) -> DataFrame:
    return read.select(*(
        F.when(F.col(f"`{f.name}`") == _EMPTY_TEXT, "").otherwise(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in read.schema.fields))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV part files under ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV files under a declared schema.

    Quoted fields may span lines; each file is then read by one task, and the
    writer's part files keep the read parallel.
    """
    return _empty_text_kept(
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_TEXT)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def write_headerless_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV without a header line, for readers that name the columns themselves."""
    df.write.mode(mode).options(**{**CSV_OPTIONS, "header": "false"}).csv(path)


def read_named_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV files, naming and typing the columns by ``schema``."""
    return _empty_text_kept(
        spark.read.options(**{**CSV_OPTIONS, "header": "false"})
        .option("emptyValue", _EMPTY_TEXT)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read headered CSV files whose header holds raw column names (``Distance(mi)``,
    ``Humidity(%)``, ...) into the snake-case columns of ``schema``.

    Columns are bound by header name, so the files may order them in any way
    that is the same in all of them (Spark takes the header of one file for
    the set). Values are read as text and converted under the declared types;
    a value that does not convert, or a line with too few or too many fields,
    fails the job that reads it. One large file is read by many tasks, unless ``line_breaks``
    says that quoted fields can span lines.
    """
    text = _empty_text_kept(
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_TEXT)
        .option("multiLine", str(line_breaks).lower())
        .option("mode", "FAILFAST")
        .option("inferSchema", "false")
        .csv(path)
    )
    by_name = {normalize_name(c): c for c in text.columns}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"columns missing from the CSV header: {missing}")

    def converted(field: T.StructField) -> Column:
        value = F.col(f"`{by_name[field.name]}`")
        if isinstance(field.dataType, T.StringType):
            return value.alias(field.name)
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), value)).cast(field.dataType)
        found = value.try_cast(field.dataType)
        return F.when(value.isNotNull() & found.isNull(), wrong).otherwise(found).alias(field.name)

    return text.select(*(converted(f) for f in schema.fields))
