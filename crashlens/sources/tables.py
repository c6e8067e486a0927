"""Parquet tables of a data folder, read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import TABLE_SCHEMAS
from crashlens.session import new_run_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables use their declared schema.

    A declared schema skips footer-based inference and pins every type, so a
    file with a drifting type fails loudly instead of changing the output.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def accidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accidents")


def weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accident_csv_lines")


def stage(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and
    read it back, cutting its lineage.

    For large intermediate tables: Parquet is columnar and compressed, later
    passes read only the columns they use, and the copy survives lost
    executors. Readers hold thousands of rows at once; for large rows,
    ``rows_at_once`` is the most that they hold.
    """
    path = new_run_dir(df.sparkSession, f"stage/{label}")
    writer = df.write.mode("overwrite")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
