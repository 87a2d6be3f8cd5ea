"""Text helpers for the DuckDB statements that restate what a query returns.

The statements live beside the operators they describe; these helpers only
spell the exact half-away-from-zero rounding in DuckDB syntax so that every
statement rounds the same way as the Spark expressions.
"""

from __future__ import annotations


def rr(numerator: str, denominator: str, places: int) -> str:
    """DuckDB text of ``numerator / denominator`` rounded half away from zero."""
    scale = 10**places
    n = f"CAST(({numerator}) AS BIGINT)"
    d = f"CAST(({denominator}) AS BIGINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * {scale} * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / {float(scale)} END)"
    )


def pct(part: str, whole: str, places: int = 1) -> str:
    """DuckDB text of ``100 * part / whole`` rounded half away from zero."""
    return rr(f"100 * ({part})", whole, places)


def scaled(value: str, places: int) -> str:
    """DuckDB text of the exact integer ``value * 10^places``."""
    return f"CAST(round(({value}) * {float(10**places)}) AS BIGINT)"


def mean_of_rounded(value: str, value_places: int, out_places: int, factor: int = 1) -> str:
    """DuckDB text of the rounded mean of non-NULL rounded values times ``factor``."""
    return rr(f"sum({scaled(value, value_places)}) * {factor}", f"count({value}) * {10**value_places}", out_places)
