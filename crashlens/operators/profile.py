"""Whole-table profiles: null counts, size, value frequencies.

Each profile is one aggregation pass; wide profiles compute every column in
the same pass and unpivot the one-row result afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for every column, the number of rows where it is null (NaN is a value)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_profile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column of ``before``: its nulls there and in ``after`` (null if ``after`` lacks the column)."""
    def per_column(df: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(name)) for c in df.columns])
        return null_counts(df).select(F.explode(pairs).alias("p")).select("p.*")

    return per_column(before, "nulls_before").join(per_column(after, "nulls_after"), "column_name", "left")


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows per non-null value of each listed column: column_name, value, n."""
    columns = list(columns)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return (
        df.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def null_counts_by_group(df: DataFrame, group: str) -> DataFrame:
    """Per group and column: rows of the group and those where the column is null.

    One grouped pass computes every column; a null group is a group of its own.
    """
    columns = df.columns
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)],
    )
    long = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("n_null"))
        for i, c in enumerate(columns)
    ])
    return wide.select(group, F.col("__n_rows").alias("n_rows"), F.explode(long).alias("p")).select(
        group, "p.column_name", "n_rows", "p.n_null"
    )
