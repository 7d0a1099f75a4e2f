"""Jobs over daily bars: loading, cleaning, profiling, returns and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow import schemas
from marketflow.operators import cleaning, frames, returns
from marketflow.session import new_run_dir
from marketflow.sources.sinks import write_table
from marketflow.sources.tables import load_bars as scan_bars
from marketflow.sources.tables import read_bars

CLEAN_BARS_SCHEMA = T.StructType([schemas.BARS[c] for c in cleaning.BAR_COLUMNS])
QUARANTINE_SCHEMA = T.StructType(list(schemas.BARS.fields) + [T.StructField("reason", T.StringType())])

# Parameters of the example slices.
WATCHLIST = ("QXRT", "ZBLM", "KVNA")
RANGE_START, RANGE_END = "2017-01-01", "2024-01-01"
AS_OF = "2024-12-13"


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars as a lazy plan (no table written)."""
    return cleaning.clean_bars(read_bars(spark, base))


def clean_closes(spark: SparkSession, base: str) -> DataFrame:
    """Clean (symbol, date, close): the scan reads only what resolving needs."""
    raw = read_bars(spark, base).select("symbol", "date", "close", "ingested_at")
    return cleaning.clean_bars(raw)


def load_bars(spark: SparkSession, base: str) -> DataFrame:
    """Raw bars of the watch list from 2017 up to (not including) 2024."""
    return scan_bars(spark, base, WATCHLIST, RANGE_START, RANGE_END)


def write_clean_bars(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Resolve deliveries once and write the clean and quarantine tables.

    The resolved rows are persisted so both tables come from one pass over
    the raw data. Clean bars are partitioned by symbol and sorted by date.
    """
    resolved = cleaning.resolve_bars(raw).persist()
    try:
        clean_path = write_table(
            resolved.where(F.col("reason").isNull()).select(*cleaning.BAR_COLUMNS),
            f"{out_dir}/clean_bars",
            partition_by=["symbol"],
            sort_within=["date"],
        )
        quarantine_path = write_table(resolved.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    finally:
        resolved.unpersist()
    return clean_path, quarantine_path


def clean_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars written as a table (with a quarantine table beside it)."""
    clean_path, _ = write_clean_bars(spark, read_bars(spark, base), new_run_dir(spark, "clean_bars"))
    return spark.read.schema(CLEAN_BARS_SCHEMA).parquet(clean_path).select(*cleaning.BAR_COLUMNS)


def quarantined_bars(spark: SparkSession, base: str) -> DataFrame:
    """Winning deliveries that cannot be used, with the reason."""
    q = cleaning.quarantined_bars(read_bars(spark, base))
    return q.select("symbol", "date", "close", "adj_close", "volume", "source", "ingested_at", "reason")


def close_series(spark: SparkSession, base: str) -> DataFrame:
    return clean_closes(spark, base)


def date_range(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars of the 30 days before the as-of date (the as-of day excluded)."""
    return frames.trailing_days(clean(spark, base), AS_OF, 30)


def first_rows(spark: SparkSession, base: str) -> DataFrame:
    return frames.first_rows(clean_closes(spark, base), 5)


def profile_bars(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.profile_bars(read_bars(spark, base))


def market_return(spark: SparkSession, base: str) -> DataFrame:
    return returns.with_market_return(clean_closes(spark, base))


def pct_change(spark: SparkSession, base: str) -> DataFrame:
    return returns.pct_change(clean_closes(spark, base))


def return_stats(spark: SparkSession, base: str) -> DataFrame:
    return returns.return_stats(market_return(spark, base))


def sharpe_ratio(spark: SparkSession, base: str) -> DataFrame:
    return returns.sharpe_ratio(return_stats(spark, base))


def annualized_volatility(spark: SparkSession, base: str) -> DataFrame:
    return returns.annualized_volatility(market_return(spark, base))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return returns.rolling_volatility(market_return(spark, base), 21)


def rolling_sharpe(spark: SparkSession, base: str) -> DataFrame:
    """Annualised Sharpe over the trailing 63 daily returns, for every clean bar."""
    return returns.rolling_sharpe(market_return(spark, base), 63)


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Deepest fall from a running peak of each symbol's clean close."""
    return returns.max_drawdown(clean_closes(spark, base))


# Clean bars: latest delivery per (symbol, date), greatest close on a tie,
# kept only when the close is known and positive.
RESOLVED_BARS_CTE = """
resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
             ORDER BY ingested_at DESC, close DESC NULLS LAST, adj_close DESC NULLS LAST,
                      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                      volume DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM bars) t WHERE rn = 1)"""

CLEAN_BARS_CTE = RESOLVED_BARS_CTE + """,
clean AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume FROM resolved
  WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0)"""

MARKET_RETURN_CTE = CLEAN_BARS_CTE + """,
rets AS (
  SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS market_return
  FROM clean)"""

LOAD_BARS_SQL = """SELECT * FROM bars
WHERE symbol IN ('QXRT', 'ZBLM', 'KVNA') AND date >= DATE '2017-01-01' AND date < DATE '2024-01-01'"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"
QUARANTINED_BARS_SQL = f"""WITH {RESOLVED_BARS_CTE}
SELECT symbol, date, close, adj_close, volume, source, ingested_at,
       CASE WHEN close IS NULL OR isnan(close) THEN 'null_close' ELSE 'nonpositive_close' END AS reason
FROM resolved WHERE close IS NULL OR isnan(close) OR close <= 0"""
CLOSE_SERIES_SQL = f"WITH {CLEAN_BARS_CTE} SELECT symbol, date, close FROM clean"
TRAILING_MONTH_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean WHERE date >= DATE '2024-12-13' - INTERVAL 30 DAY AND date < DATE '2024-12-13'"""
FIRST_FIVE_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, CAST(rn AS INTEGER) AS rank, date, close FROM (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM clean) t
WHERE rn <= 5"""
BARS_PROFILE_SQL = f"""WITH {CLEAN_BARS_CTE},
per_day AS (
  SELECT symbol, date, count(*) AS n_rows,
         count(DISTINCT (open, high, low, close, adj_close, volume, source, ingested_at)) AS n_distinct,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_close,
         count(*) FILTER (WHERE close <= 0) AS nonpositive_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume
  FROM bars GROUP BY symbol, date),
usable AS (SELECT symbol, count(*) AS clean_days FROM clean GROUP BY symbol)
SELECT p.symbol, CAST(sum(n_rows) AS BIGINT) AS rows, count(*) AS days,
       CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE n_distinct > 1) AS corrected_days,
       CAST(sum(null_close) AS BIGINT) AS null_close, CAST(sum(nonpositive_close) AS BIGINT) AS nonpositive_close,
       CAST(sum(null_volume) AS BIGINT) AS null_volume, min(date) AS first_date, max(date) AS last_date,
       coalesce(any_value(u.clean_days), 0) AS clean_days
FROM per_day p LEFT JOIN usable u ON p.symbol = u.symbol GROUP BY p.symbol"""
MARKET_RETURN_SQL = f"WITH {MARKET_RETURN_CTE} SELECT * FROM rets"
PCT_CHANGE_SQL = f"""WITH {MARKET_RETURN_CTE}
SELECT symbol, date, coalesce(market_return, 0.0) AS return FROM rets"""
RETURN_STATS_SQL = f"""WITH {MARKET_RETURN_CTE}
SELECT symbol, count(market_return) AS n, avg(market_return) AS mean_return,
       stddev_samp(market_return) AS volatility FROM rets GROUP BY symbol"""
BUY_AND_HOLD_SHARPE_SQL = f"""WITH {MARKET_RETURN_CTE},
s AS (SELECT symbol, count(market_return) AS n, avg(market_return) AS mean_return,
             stddev_samp(market_return) AS volatility FROM rets GROUP BY symbol)
SELECT *, CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe FROM s"""
ANNUALIZED_VOLATILITY_SQL = f"""WITH {MARKET_RETURN_CTE}
SELECT symbol, count(market_return) AS n, stddev_samp(market_return) * sqrt(252) AS volatility
FROM rets GROUP BY symbol"""
ROLLING_VOLATILITY_SQL = f"""WITH {MARKET_RETURN_CTE}
SELECT symbol, date,
       CASE WHEN count(market_return) OVER w = 21 THEN stddev_samp(market_return) OVER w * sqrt(252) END AS vol_21
FROM rets WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"""
ROLLING_SHARPE_SQL = f"""WITH {MARKET_RETURN_CTE}
SELECT symbol, date,
       CASE WHEN count(market_return) OVER w = 63 AND stddev_samp(market_return) OVER w > 0
            THEN avg(market_return) OVER w / stddev_samp(market_return) OVER w * sqrt(252) END AS sharpe_63
FROM rets WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)"""
MAX_DRAWDOWN_SQL = f"""WITH {CLEAN_BARS_CTE},
dd AS (
  SELECT symbol, date,
         close / max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM clean)
SELECT symbol, drawdown AS max_drawdown, date AS trough_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY drawdown, date) AS rn FROM dd) t
WHERE rn = 1"""
