"""Exact numeric helpers: integer casts and half-away-from-zero rounding of
ratios, done in integer arithmetic so results never depend on floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_null(c: str | Column) -> Column:
    """Numeric text to an integer, rounding half away from zero; NULL for any
    other text and for values outside the integer range."""
    dec = F.round(_col(c).try_cast("decimal(38,18)"), 0)
    return F.when(dec.between(-2147483648, 2147483647), dec.cast("int"))


def whole_number(c: str | Column, what: str = "number") -> Column:
    """Numeric text to an integer, rounding half away from zero (``12.5`` ->
    13, ``-12.5`` -> -13). NULL stays NULL; text that is not a number, or a
    value outside the integer range, raises an error."""
    raw = _col(c)
    invalid = F.raise_error(F.concat(F.lit(f"invalid {what}: "), raw)).cast("int")
    return F.coalesce(number_or_null(c), F.when(raw.isNotNull(), invalid))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(num: str | Column, den: str | Column, digits: int = 0) -> Column:
    """num / den rounded half away from zero to ``digits`` places, as a double.

    Both inputs are integers; the rounding is exact. NULL when either is NULL
    or den is 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10 ** digits
    scaled = F.abs(n) * F.lit(2 * scale)
    q = _div(scaled + F.abs(d), F.abs(d) * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (sign * q) / F.lit(float(scale)))


def rounded_pct(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """part * 100 / whole, rounded half away from zero; NULL when whole is 0."""
    return rounded_ratio(_col(part).cast("long") * 100, whole, digits)


def rounded_mean(total: str | Column, count: str | Column, digits: int) -> Column:
    """Mean from an integer total and a count, rounded half away from zero;
    NULL when the count is 0 or NULL."""
    return rounded_ratio(total, count, digits)
