"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_252 = math.sqrt(252.0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` or NULL when the denominator is NULL or 0 (never raises)."""
    return F.try_divide(col(num), col(den))


def simple_return(price: str | Column, previous: str | Column) -> Column:
    """``price / previous - 1``; NULL when ``previous`` is NULL or 0."""
    return safe_ratio(price, previous) - F.lit(1.0)


def annualised_sharpe(mean: str | Column, vol: str | Column, periods: int = 252) -> Column:
    """``mean / vol * sqrt(periods)``; NULL when the volatility is NULL or 0."""
    vol = col(vol)
    return F.when(vol > 0, col(mean) / vol * F.lit(math.sqrt(periods)))


def threshold_signal(prob: str | Column, upper: float | Column = 0.6, lower: float | Column = 0.4) -> Column:
    """Long (1) above ``upper``, short (-1) below ``lower``, else flat (0).

    Both tests are strict; a NULL probability is flat. Thresholds may be
    numbers or columns.
    """
    p = col(prob)
    return (
        F.when(p > F.lit(upper), F.lit(1))
        .when(p < F.lit(lower), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def binary_label(prob: str | Column, cutoff: float = 0.5) -> Column:
    """1 when ``prob >= cutoff``, 0 below, NULL for a NULL probability."""
    return (col(prob) >= F.lit(cutoff)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def fixed_decimals(value: str | Column, places: int) -> Column:
    """Half-up rounding printed with exactly ``places`` decimals; NULL prints 'n/a'.

    Adding 0.0 turns a rounded negative zero into plain zero.
    """
    v = col(value)
    rounded = F.round(v, places) + F.lit(0.0)
    return F.when(v.isNull(), F.lit("n/a")).otherwise(F.format_string(f"%.{places}f", rounded))


def sigmoid(z: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(z)))
