"""Missing-value imputation: constants, group modes and time rules.

Every operator keeps the row count, leaves present values unchanged and is
idempotent. For double columns NaN counts as missing, as null does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numeric import is_missing, nan_to_null
from crashlens.operators.joins import join_lookup


def _is_double(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    return is_missing(column, _is_double(df, column))


def fill_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace null (and NaN in doubles) with a constant per column.

    Columns absent from ``df`` are skipped, so one fill map serves any projection.
    """
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.withColumns({
        c: F.when(_missing(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, v in present.items()
    })


def fill_from(df: DataFrame, column: str, fallback: str | Column) -> DataFrame:
    """Replace a missing value with the value of another column of the row."""
    other = F.col(fallback) if isinstance(fallback, str) else fallback
    return df.withColumn(column, F.when(_missing(df, column), other).otherwise(F.col(column)))


def fill_day_night(
    df: DataFrame,
    column: str,
    time_column: str = "start_time",
    day_hours: tuple[int, int] = (7, 17),
) -> DataFrame:
    """Fill a day/night flag from the hour of a time: ``Day`` within ``day_hours``, else ``Night``.

    A row without a time is taken as night.
    """
    first, last = day_hours
    guess = F.when(F.hour(time_column).between(first, last), F.lit("Day")).otherwise(F.lit("Night"))
    return df.withColumn(column, F.coalesce(F.col(column), guess))


def column_means(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row with the mean of each column over its values that are neither null nor NaN."""
    return df.agg(*[F.avg(nan_to_null(c)).alias(f"{c}_mean") for c in columns])


def _value_struct(df: DataFrame, column: str) -> Column:
    """A column's value as (column_name, text, number), missing values flagged."""
    dtype = df.schema[column].dataType
    numeric = isinstance(dtype, T.NumericType)
    text = F.lit(None).cast("string") if numeric else F.col(column).cast("string")
    number = F.col(column).cast("double") if numeric else F.lit(None).cast("double")
    missing = is_missing(column, isinstance(dtype, (T.DoubleType, T.FloatType)))
    return F.struct(
        F.lit(column).alias("column_name"),
        text.alias("v_text"),
        number.alias("v_num"),
        missing.alias("missing"),
    )


def group_value_counts(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Rows per (group, column, value), all columns in one pass.

    The columns are stacked into one long table so that a single scan and a
    single shuffle serve all of them; partial aggregation before the shuffle
    keeps a hot group down to one row per distinct value per task. Missing
    values are kept as one row per (group, column) with ``missing`` true, so
    every group appears even where a column is always missing.
    """
    stacked = df.select(
        F.col(group).alias("group_key"),
        F.explode(F.array(*[_value_struct(df, c) for c in columns])).alias("v"),
    ).select("group_key", "v.*")
    return stacked.groupBy("group_key", "column_name", "missing", "v_text", "v_num").agg(
        F.count(F.lit(1)).alias("n")
    )


def _excluded(exclude: Mapping[str, Iterable[Any]] | None) -> Column:
    cond = F.lit(False)
    for column, values in (exclude or {}).items():
        values = list(values)
        if not values:
            continue
        by_num = F.col("v_num").isin([float(v) for v in values if isinstance(v, (int, float))])
        by_text = F.col("v_text").isin([str(v) for v in values if isinstance(v, str)])
        cond = cond | ((F.col("column_name") == column) & (by_num | by_text))
    return cond


def group_modes(
    df: DataFrame,
    group: str,
    columns: list[str],
    exclude: Mapping[str, Iterable[Any]] | None = None,
) -> DataFrame:
    """The most frequent non-missing value of each column per non-null group.

    Ties go to the smallest value. ``exclude`` lists, per column, values that
    may not be chosen from among the tied most frequent ones; if every tied
    value is excluded, or the group has no value, the mode is null. The result
    has one row per distinct non-null group value and one column per input
    column, of the input's type.
    """
    counts = group_value_counts(df, group, columns).where(F.col("group_key").isNotNull())
    # Smallest struct wins: present before missing, then the highest count,
    # then allowed before excluded, then the smallest value.
    ranked = counts.withColumn(
        "rank_key",
        F.struct(
            F.col("missing"),
            (-F.col("n")).alias("neg_n"),
            _excluded(exclude).alias("excluded"),
            F.col("v_text"),
            F.col("v_num"),
        ),
    )
    best = ranked.groupBy("group_key").agg(*[
        F.min(F.when(F.col("column_name") == c, F.col("rank_key"))).alias(c) for c in columns
    ])
    out = []
    for c in columns:
        dtype = df.schema[c].dataType
        chosen = F.col(f"{c}.v_num") if isinstance(dtype, T.NumericType) else F.col(f"{c}.v_text")
        ok = ~F.col(f"{c}.missing") & ~F.col(f"{c}.excluded")
        out.append(F.when(ok, chosen).cast(dtype).alias(c))
    return best.select(F.col("group_key").alias(group), *out)


def modes_with_ties(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Every most frequent value of each column per non-null group, ties included.

    Output: column_name, the group, value as text (numbers in their shortest
    decimal form) and n. The per-group maxima are joined back to the counts,
    both already reduced to one row per distinct value.
    """
    number = F.col("v_num")
    # From ten million up, a plain cast would write an exponent.
    whole = (number == F.floor(number)) & (F.abs(number) < 1e15)
    printed = F.when(whole, F.concat(number.cast("bigint").cast("string"), F.lit(".0"))).otherwise(number.cast("string"))
    counts = (
        group_value_counts(df, group, columns)
        .where(F.col("group_key").isNotNull() & ~F.col("missing"))
        .withColumn("value", F.coalesce(F.col("v_text"), printed))
    )
    maxima = counts.groupBy("group_key", "column_name").agg(F.max("n").alias("n"))
    return counts.join(maxima, ["group_key", "column_name", "n"], "inner").select(
        "column_name", F.col("group_key").alias(group), "value", "n"
    )


def max_count_by_group(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Two-level aggregate: per column and group, the largest row count of any one value.

    A null group is a group of its own; a group with no value in a column has no row.
    """
    counts = group_value_counts(df, group, columns).where(~F.col("missing"))
    return counts.groupBy("column_name", "group_key").agg(F.max("n").alias("max_count")).select(
        "column_name", F.col("group_key").alias(group), "max_count"
    )


def fill_group_mode(
    df: DataFrame,
    group: str,
    columns: list[str],
    exclude: Mapping[str, Iterable[Any]] | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Replace missing values with the group's mode (see :func:`group_modes`).

    The lookup has one row per group; it is joined once for all columns with a
    left join, so rows with a null group, or a group without a mode, keep
    their null. It is broadcast when its measured size allows.
    """
    if not columns:
        return df
    if lookup is None:
        lookup = group_modes(df, group, columns, exclude)
    renamed = lookup.select(group, *[F.col(c).alias(f"__mode_{c}") for c in columns])
    joined = join_lookup(df, renamed, on=group, how="left")
    filled = joined.withColumns({
        c: F.when(_missing(df, c), F.col(f"__mode_{c}")).otherwise(F.col(c)) for c in columns
    })
    return filled.select(*df.columns)
