"""Numeric expressions: missing-value tests and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to average doubles exactly: values are taken at their
# shortest decimal form, and sums of up to 10^20 stay representable.
EXACT_DECIMAL = "decimal(38,12)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, is_double: bool = True) -> Column:
    """True where the value is null, or NaN for a double."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def nan_to_null(c: str | Column) -> Column:
    """The double with NaN turned into null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def exact_mean(c: str | Column) -> Column:
    """Aggregate: mean of a double column computed in decimal arithmetic.

    A floating-point sum depends on the order rows are added in, which varies
    with partitioning; a decimal sum does not, so ties round the same way.
    """
    return F.avg(_col(c).cast(EXACT_DECIMAL))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, scale).cast("double")


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding down, exact for any long operands (b > 0)."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def per_mille(count: str | Column, total: str | Column) -> Column:
    """count / total in thousandths, rounded half up, in integer arithmetic."""
    n = _col(count).cast("long")
    t = _col(total).cast("long")
    return floor_div(F.lit(2000) * n + t, F.lit(2) * t)


def share_whole_percent(count: str | Column, total: str | Column) -> Column:
    """Share rounded twice: to 3 decimals, then as a whole percentage, both half up.

    2,246 of 10,000 is 0.225 after the first rounding and 23 after the second.
    """
    p = per_mille(count, total)
    return floor_div(p + F.lit(5), F.lit(10)).cast("double")


def share_one_decimal(count: str | Column, total: str | Column) -> Column:
    """Share rounded to 3 decimals half up, as a percentage with one decimal."""
    return (per_mille(count, total) / F.lit(10.0)).cast("double")


def rounded_mean_of_hundredths(total: Column, n: Column) -> Column:
    """Mean of integer hundredths, rounded half away from zero to a whole hundredth,
    returned in units (a double with 2 decimals). Exact in integer arithmetic."""
    twice = F.abs(total).cast("long") * F.lit(2) + n.cast("long")
    magnitude = floor_div(twice, F.lit(2) * n.cast("long"))
    return F.when(n > 0, F.signum(total) * magnitude / F.lit(100.0)).cast("double")
