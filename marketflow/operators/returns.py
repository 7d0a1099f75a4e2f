"""Close-to-close returns and their summary statistics.

"Previous" always means the previous row of the same symbol by date, so
calendar gaps are ignored. Windows are partitioned by symbol; a symbol's
daily history is bounded by the trading calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import SQRT_252, annualised_sharpe, simple_return


def series_window(keys: Sequence[str] = ("symbol",), order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def with_market_return(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Add ``market_return = price / previous price - 1`` (NULL on the first row)."""
    w = series_window(keys, order)
    return df.withColumn("market_return", simple_return(F.col(price), F.lag(price).over(w)))


def pct_change(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """The market return with the first row of each series filled with 0."""
    w = series_window(keys, order)
    ret = F.coalesce(simple_return(F.col(price), F.lag(price).over(w)), F.lit(0.0))
    return df.select(*keys, order, ret.alias("return"))


def return_stats(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "market_return") -> DataFrame:
    """Count, mean and sample standard deviation of the non-NULL returns."""
    return returns.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean_return"),
        F.stddev_samp(value).alias("volatility"),
    )


def sharpe_ratio(stats: DataFrame, periods: int = 252) -> DataFrame:
    """Annualised Sharpe ratio, no risk-free rate, NULL for a zero volatility."""
    return stats.withColumn("sharpe", annualised_sharpe("mean_return", "volatility", periods))


def annualized_volatility(returns: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "market_return") -> DataFrame:
    """Sample standard deviation of returns times sqrt(252), per series."""
    return returns.groupBy(*keys).agg(
        F.count(value).alias("n"),
        (F.stddev_samp(value) * F.lit(SQRT_252)).alias("volatility"),
    )


def rolling_volatility(
    returns: DataFrame,
    window: int = 21,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    value: str = "market_return",
) -> DataFrame:
    """Annualised volatility over the trailing ``window`` returns.

    NULL unless all ``window`` rows exist and carry a return.
    """
    frame = series_window(keys, order).rowsBetween(1 - window, 0)
    vol = F.when(
        F.count(value).over(frame) == window,
        F.stddev_samp(value).over(frame) * F.lit(SQRT_252),
    )
    return returns.select(*keys, order, vol.alias(f"vol_{window}"))


def rolling_sharpe(
    returns: DataFrame,
    window: int = 63,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    value: str = "market_return",
    periods: int = 252,
) -> DataFrame:
    """Annualised Sharpe of the trailing ``window`` returns.

    NULL unless all ``window`` rows carry a return, and for a zero volatility.
    """
    frame = series_window(keys, order).rowsBetween(1 - window, 0)
    full = F.count(value).over(frame) == window
    mean, vol = F.avg(value).over(frame), F.stddev_samp(value).over(frame)
    sharpe = F.when(full & (vol > 0), mean / vol * F.lit(float(periods) ** 0.5))
    return returns.select(*keys, order, sharpe.alias(f"sharpe_{window}"))


def max_drawdown(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Deepest fall from a running peak per series, and the day it bottomed.

    ``drawdown = close / running max close - 1``; the trough is the day of the
    smallest drawdown (the earliest on a tie).
    """
    peak = F.max(price).over(series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    daily = bars.select(*keys, order, (F.col(price) / peak - F.lit(1.0)).alias("drawdown"))
    worst = F.min(F.struct("drawdown", order)).alias("w")
    return daily.groupBy(*keys).agg(worst).select(
        *keys, F.col("w.drawdown").alias("max_drawdown"), F.col(f"w.{order}").alias("trough_date")
    )
