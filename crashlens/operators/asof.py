"""As-of fill: take each missing field from the latest reading at or before a time.

Spark has no as-of join. Here the readings and the distinct (station, time)
probes are laid in one order of time per station, and a running maximum carries
the latest usable reading of each field to the probes after it. A station's
time line is cut into spans, and readings near the end of a span also enter the
next one, so no task holds a whole station and no row meets another one by
one. The result is joined back to the rows on (station, time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numeric import floor_div
from crashlens.functions.temporal import epoch_seconds
from crashlens.operators.joins import left_join_skipping_null_keys

#: Length of the spans that a station's time line is cut into, in look-backs.
SPAN_LOOKBACKS = 8


def _usable(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c).isNotNull() & ~F.isnan(c)
    return F.col(c).isNotNull()


def latest_readings(
    probes: DataFrame,
    readings: DataFrame,
    key: str,
    time: str,
    reading_time: str,
    fields: Sequence[str],
    lookback_seconds: int,
) -> DataFrame:
    """Per distinct (key, time) of ``probes``: for each field, the value of the latest
    reading of the same key in [time - lookback, time] where that field is usable.
    Ties on the reading time go to the largest value; a field without such a reading is null."""
    keys = probes.select(key, time).where(F.col(key).isNotNull() & F.col(time).isNotNull()).distinct()
    length = F.lit(SPAN_LOOKBACKS * max(lookback_seconds, 1))
    span = lambda seconds: floor_div(seconds, length)
    usable = [F.when(_usable(readings, f), F.struct(F.col(reading_time).alias("t"), F.col(f).alias("v"))) for f in fields]
    read_at = epoch_seconds(reading_time)
    obs = readings.where(F.col(key).isNotNull() & F.col(reading_time).isNotNull() & F.coalesce(*(u["t"] for u in usable)).isNotNull()).select(
        key,
        F.col(reading_time).alias("__now"),
        F.lit(False).alias("__asked"),
        # A whole second more than the look-back, since seconds are cut.
        F.explode(F.sequence(span(read_at), span(read_at + F.lit(lookback_seconds + 1)))).alias("__span"),
        *[u.alias(f) for f, u in zip(fields, usable)],
    )
    asked = keys.select(key, F.col(time).alias("__now"), F.lit(True).alias("__asked"), span(epoch_seconds(time)).alias("__span"))
    # Equal times are one step of the order, so a reading at the very time of a probe counts.
    before = Window.partitionBy(key, "__span").orderBy("__now")
    latest = obs.unionByName(asked, allowMissingColumns=True).select(
        key, "__now", "__asked", *[F.max(f).over(before).alias(f) for f in fields]).where("__asked")
    oldest = F.col("__now") - F.make_dt_interval(secs=F.lit(lookback_seconds))
    recent = [F.when(F.col(f"{f}.t") >= oldest, F.col(f"{f}.v")) for f in fields]
    return latest.select(key, F.col("__now").alias(time), *[r.alias(f) for f, r in zip(fields, recent)])


def asof_fill(
    rows: DataFrame,
    readings: DataFrame,
    key: str,
    time: str,
    reading_time: str,
    fields: Sequence[str],
    lookback_seconds: int,
) -> DataFrame:
    """Fill the missing ``fields`` of ``rows`` from :func:`latest_readings`.

    Present values (non-null, not NaN) are kept; rows with no usable reading,
    or a null key or time, keep their nulls. Row count and order of columns
    are unchanged.
    """
    latest = latest_readings(rows, readings, key, time, reading_time, fields, lookback_seconds)
    renamed = latest.select(key, time, *[F.col(f).alias(f"__fill_{f}") for f in fields])
    joined = left_join_skipping_null_keys(rows, renamed, [key, time])
    filled = joined.withColumns({
        f: F.when(_usable(rows, f), F.col(f)).otherwise(F.col(f"__fill_{f}")) for f in fields
    })
    return filled.select(*rows.columns)
