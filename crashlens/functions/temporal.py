"""Wall-clock time expressions: whole seconds, durations and calendar parts.

Times are ``timestamp_ntz``: arithmetic never passes through a time zone, so
daylight-saving changes cannot shift a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.numeric import floor_div

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01, the fraction cut off (floor)."""
    return floor_div(epoch_micros(ts), F.lit(1_000_000))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """End minus start in seconds, each cut to the whole second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_to_hours(seconds: Column) -> Column:
    """Seconds as hours rounded to 2 decimals, half away from zero, exactly.

    Integer arithmetic avoids the binary-fraction slips of ``round(s / 3600, 2)``:
    one hundredth of an hour is 36 s, so 18 s is the rounding half.
    """
    magnitude = floor_div(F.abs(seconds) + F.lit(18), F.lit(36))
    return (F.signum(seconds) * magnitude / F.lit(100.0)).cast("double")


def duration_hundredths(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Duration in whole hundredths of an hour, rounded half away from zero (a long)."""
    seconds = duration_seconds(start, end)
    return (F.signum(seconds) * floor_div(F.abs(seconds) + F.lit(18), F.lit(36))).cast("long")


def duration_hours(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Duration in hours, 2 decimals; null when either time is null."""
    return (duration_hundredths(start, end) / F.lit(100.0)).cast("double")


def hour_of(ts: str | Column = "start_time") -> Column:
    return F.hour(_col(ts))


def weekday_number(ts: str | Column = "start_time") -> Column:
    """Day of the week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def weekday_name(ts: str | Column = "start_time") -> Column:
    """English name of the weekday of the date."""
    return F.date_format(_col(ts), "EEEE")


def calendar_parts(ts: str | Column = "start_time") -> dict[str, Column]:
    """Hour, month, year, weekday (1 = Sunday) and day of month of a timestamp."""
    t = _col(ts)
    return {
        "hours": F.hour(t),
        "month": F.month(t),
        "year": F.year(t),
        "day_of_week": F.dayofweek(t),
        "day_of_month": F.dayofmonth(t),
    }
