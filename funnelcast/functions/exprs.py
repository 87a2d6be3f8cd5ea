"""Column expressions shared by every analysis.

Rates, means and scores are ratios of integers.  Rounding them through
floating point makes ties (23/40 to two places) depend on the engine, so the
helpers here round with integer arithmetic, half away from zero, and only turn
the result into a double at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _long(c: ColumnOrName | int) -> Column:
    if isinstance(c, int):
        return F.lit(c).cast("long")
    return _col(c).cast("long")


def idiv(numerator: Column, denominator: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator, denominator)


def round_ratio(numerator: ColumnOrName | int, denominator: ColumnOrName | int, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both operands are integers; the result is a double, NULL when the
    denominator is 0 or either side is NULL.  Computed as
    ``sign(n) * ((2 * 10^p * |n| + d) div (2 * d)) / 10^p`` for ``d > 0``.
    """
    n = _long(numerator)
    d = _long(denominator)
    scale = 10**places
    magnitude = idiv(F.lit(2 * scale) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.signum(n) * F.signum(d) * magnitude
    return F.when(d != 0, signed / F.lit(float(scale)))


def pct(part: ColumnOrName | int, whole: ColumnOrName | int, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(_long(part) * F.lit(100), whole, places)


def scaled(value: ColumnOrName, places: int) -> Column:
    """The exact integer ``value * 10^places`` of a value already rounded to ``places``."""
    return F.round(_col(value) * F.lit(float(10**places))).cast("long")


def unscale(units: ColumnOrName, places: int) -> Column:
    """Turn an integer count of ``10^-places`` units back into a double."""
    return _long(units) / F.lit(float(10**places))


def mean_of_rounded(value: ColumnOrName, value_places: int, out_places: int, factor: int = 1) -> Column:
    """Aggregate: mean of non-NULL values rounded to ``value_places``, times ``factor``,
    rounded to ``out_places``; NULL when no value is present.

    The values are summed as integers, so the result cannot depend on the
    order in which partitions are combined.
    """
    total = F.sum(scaled(value, value_places))
    count = F.count(_col(value))
    return round_ratio(total * F.lit(factor), count * F.lit(10**value_places), out_places)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (both timestamp_ntz)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def week_label(date: ColumnOrName) -> Column:
    """``YYYY-WW`` week of year, weeks starting on Monday; days before the first
    Monday of the year are week ``00`` (the strftime ``%W`` convention)."""
    d = _col(date)
    week = idiv(F.dayofyear(d) + F.lit(6) - F.weekday(d), F.lit(7))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), week))


def month_label(date: ColumnOrName) -> Column:
    """``YYYY-MM`` month of a date."""
    d = _col(date)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def band(value: ColumnOrName, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label ``value`` with the first label whose lower cut it reaches; NULL stays NULL."""
    v = _col(value)
    expr = None
    for cut, label in cuts:
        expr = F.when(v >= F.lit(cut), F.lit(label)) if expr is None else expr.when(v >= F.lit(cut), F.lit(label))
    assert expr is not None
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(otherwise)))


def tier_order(segment: ColumnOrName, tiers: Sequence[str]) -> Column:
    """Sort key placing engagement tiers in display order (high, medium, low)."""
    s = _col(segment)
    expr = None
    for i, t in enumerate(tiers):
        expr = F.when(s == F.lit(t), F.lit(i)) if expr is None else expr.when(s == F.lit(t), F.lit(i))
    assert expr is not None
    return expr.otherwise(F.lit(len(tiers)))


def flag(cond: Column) -> Column:
    """0/1 integer flag of a condition; NULL counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
