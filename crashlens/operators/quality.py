"""Record quality: repeated deliveries, revised ids and rule checks.

Row equality follows grouping semantics: a null matches a null, NaN matches
NaN, text compares exactly. Both dedupe operators are plain aggregations with
a partial step, so an id or row delivered very many times shrinks to one row
per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.temporal import epoch_seconds
from crashlens.schema import WEATHER_NUMERIC


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns."""
    return df.dropDuplicates()


def id_versions(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Ids delivered more than once: rows with the id and distinct versions of the row.

    The first aggregation collapses identical rows (all columns), the second
    counts them per id; neither needs a join.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(id_column)
        .agg(F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def _outside(c: str, low: float, high: float) -> Column:
    return (F.col(c) < low) | (F.col(c) > high)


# Record rules, in reporting order: (reason code, condition for a broken rule).
# Bounds of readings physically possible at a road accident site.
TEMPERATURE_RANGE_F = (-80.0, 140.0)
MAX_WIND_SPEED_MPH = 250.0


def record_rules() -> list[tuple[str, Column]]:
    nan_reading = F.lit(False)
    for c in WEATHER_NUMERIC:
        nan_reading = nan_reading | F.coalesce(F.isnan(c), F.lit(False))
    low, high = TEMPERATURE_RANGE_F
    bad_reading = (
        nan_reading
        | F.coalesce((F.col("temperature_f") > high) | (F.col("temperature_f") < low), F.lit(False))
        | F.coalesce(F.col("wind_speed_mph") > MAX_WIND_SPEED_MPH, F.lit(False))
        | F.coalesce(_outside("humidity_pct", 0.0, 100.0), F.lit(False))
    )
    return [
        ("no_end", F.col("end_time").isNull()),
        ("negative_duration", F.coalesce(epoch_seconds("end_time") < epoch_seconds("start_time"), F.lit(False))),
        ("bad_severity", F.coalesce(~F.col("severity").between(1, 4), F.lit(False))),
        ("bad_state", F.col("state").isNull() | ~F.col("state").rlike(r"^[A-Z]{2}\z")),
        ("bad_position", F.coalesce(_outside("start_lat", -90.0, 90.0) | _outside("start_lng", -180.0, 180.0), F.lit(False))),
        ("bad_reading", bad_reading),
    ]


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """``df`` with ``reasons``: the codes of the rules each row breaks, in rule order."""
    rules = list(rules) if rules is not None else record_rules()
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return df.withColumn("reasons", F.filter(codes, lambda x: x.isNotNull()))


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking some rule with their reasons)."""
    tagged = with_reasons(df, rules)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return valid, quarantined
