"""Backtest jobs over the model-score table.

Each job takes the folder holding the landed tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the landed
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import backtest as bt
from marketflow.operators.cleaning import clean_scores
from marketflow.session import new_run_dir
from marketflow.sources.sinks import write_table
from marketflow.sources.tables import read_model_scores


def scores(spark: SparkSession, base: str) -> DataFrame:
    """Model scores, one clean row per (symbol, date)."""
    return clean_scores(read_model_scores(spark, base))


def load_scores(spark: SparkSession, base: str) -> DataFrame:
    return scores(spark, base)


def threshold_signal(spark: SparkSession, base: str) -> DataFrame:
    daily = bt.with_strategy_returns(scores(spark, base))
    return daily.select("symbol", "date", "pred_prob", "signal")


def previous_signal(spark: SparkSession, base: str) -> DataFrame:
    daily = bt.with_strategy_returns(scores(spark, base))
    return daily.select("symbol", "date", "signal", "prev_signal")


def strategy_return(spark: SparkSession, base: str) -> DataFrame:
    daily = bt.with_strategy_returns(scores(spark, base))
    return daily.select("symbol", "date", "market_return", "prev_signal", "strategy_return")


def backtest_fixed_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Sharpe of the 0.6 / 0.4 rule per symbol, written as a table."""
    result = bt.backtest(scores(spark, base), 0.6, 0.4)
    path = write_table(result, new_run_dir(spark, "backtest_fixed_thresholds"))
    return spark.read.parquet(path)


def backtest_with_costs(spark: SparkSession, base: str) -> DataFrame:
    """The 0.6 / 0.4 rule net of 10 basis points per unit of position change."""
    return bt.backtest_with_costs(scores(spark, base), 0.6, 0.4, 10.0)


def sharpe_surface(spark: SparkSession, base: str) -> DataFrame:
    return bt.sharpe_surface(scores(spark, base))


def valid_candidates(spark: SparkSession, base: str) -> DataFrame:
    return bt.valid_candidates(sharpe_surface(spark, base))


def threshold_search_best(spark: SparkSession, base: str) -> DataFrame:
    return bt.best_thresholds(sharpe_surface(spark, base))


def threshold_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Thresholds tuned on each symbol's first four fifths of scores, measured on the last fifth."""
    return bt.threshold_holdout(scores(spark, base))


def portfolio_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Daily return and growth of an equally weighted portfolio under the 0.6 / 0.4 rule."""
    return bt.portfolio(bt.with_strategy_returns(scores(spark, base)))


def format_metrics(spark: SparkSession, base: str) -> DataFrame:
    return bt.format_metrics(bt.backtest(scores(spark, base), 0.6, 0.4))


# Clean scores: NaN read as NULL, greatest probability (NULL lowest) then
# greatest close per (symbol, date).
CLEAN_SCORES_CTE = """
scores AS (
  SELECT symbol, date, close, pred_prob FROM (
    SELECT symbol, date, close, p AS pred_prob,
           row_number() OVER (PARTITION BY symbol, date ORDER BY p DESC NULLS LAST, close DESC) AS rn
    FROM (SELECT symbol, date, close,
                 CASE WHEN isnan(pred_prob) THEN NULL ELSE pred_prob END AS p
          FROM model_scores) t) r
  WHERE rn = 1)"""

CLEAN_SCORES_SQL = f"WITH {CLEAN_SCORES_CTE} SELECT * FROM scores"

DAILY_RULE_CTE = CLEAN_SCORES_CTE + """,
signals AS (
  SELECT symbol, date, close, pred_prob,
         CASE WHEN pred_prob > 0.6 THEN 1 WHEN pred_prob < 0.4 THEN -1 ELSE 0 END AS signal
  FROM scores),
daily AS (
  SELECT symbol, date, pred_prob, signal,
         lag(signal) OVER w AS prev_signal,
         close / NULLIF(lag(close) OVER w, 0) - 1 AS market_return
  FROM signals WINDOW w AS (PARTITION BY symbol ORDER BY date))"""

THRESHOLD_SIGNAL_SQL = f"WITH {DAILY_RULE_CTE} SELECT symbol, date, pred_prob, signal FROM daily"
PREVIOUS_SIGNAL_SQL = f"WITH {DAILY_RULE_CTE} SELECT symbol, date, signal, prev_signal FROM daily"
STRATEGY_RETURN_SQL = f"""WITH {DAILY_RULE_CTE}
SELECT symbol, date, market_return, prev_signal, market_return * prev_signal AS strategy_return FROM daily"""

SHARPE_AT_FIXED_THRESHOLDS_SQL = f"""WITH {DAILY_RULE_CTE},
stats AS (
  SELECT symbol, count(sr) AS n, avg(sr) AS mean_return, stddev_samp(sr) AS volatility
  FROM (SELECT symbol, market_return * prev_signal AS sr FROM daily) t GROUP BY symbol)
SELECT symbol, n, mean_return, volatility,
       CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe
FROM stats"""

NET_OF_COSTS_SHARPE_SQL = f"""WITH {DAILY_RULE_CTE},
net AS (
  SELECT symbol, market_return * prev_signal AS sr,
         abs(prev_signal - coalesce(lag(prev_signal) OVER (PARTITION BY symbol ORDER BY date), 0)) AS change
  FROM daily),
stats AS (
  SELECT symbol, count(sr - coalesce(change, 0) * 0.001) AS n,
         count(*) FILTER (WHERE change > 0) AS trades,
         avg(sr - coalesce(change, 0) * 0.001) AS mean_return,
         stddev_samp(sr - coalesce(change, 0) * 0.001) AS volatility
  FROM net GROUP BY symbol)
SELECT symbol, n, trades, mean_return, volatility,
       CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe
FROM stats"""

# Brute force over the 40 x 40 grid: every pair re-runs the rule.
SHARPE_SURFACE_CTE = CLEAN_SCORES_CTE + """,
grid AS (
  SELECT CAST(u.range AS DOUBLE) / 100 AS upper, CAST(l.range AS DOUBLE) / 100 AS lower
  FROM range(50, 90) u, range(10, 50) l),
base AS (
  SELECT symbol, close / NULLIF(lag(close) OVER w, 0) - 1 AS r, lag(pred_prob) OVER w AS pp
  FROM scores WINDOW w AS (PARTITION BY symbol ORDER BY date)),
pair_returns AS (
  SELECT b.symbol, g.upper, g.lower,
         b.r * CASE WHEN b.pp > g.upper THEN 1 WHEN b.pp < g.lower THEN -1 ELSE 0 END AS sr
  FROM base b, grid g),
pair_stats AS (
  SELECT symbol, upper, lower, count(sr) AS n, avg(sr) AS mean_return, stddev_samp(sr) AS volatility
  FROM pair_returns GROUP BY symbol, upper, lower),
surface AS (
  SELECT symbol, upper, lower, n, mean_return, volatility,
         CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe,
         (lower < upper AND coalesce(volatility > 0, false)) AS valid
  FROM pair_stats)"""

SHARPE_SURFACE_SQL = f"WITH {SHARPE_SURFACE_CTE} SELECT * FROM surface"

VALID_CANDIDATES_SQL = f"WITH {SHARPE_SURFACE_CTE} SELECT symbol, upper, lower, sharpe FROM surface WHERE valid"

BEST_THRESHOLD_PAIR_SQL = f"""WITH {SHARPE_SURFACE_CTE},
top AS (SELECT symbol, max(sharpe) AS top FROM surface WHERE valid GROUP BY symbol),
tied AS (
  SELECT s.symbol, s.upper, s.lower, s.sharpe,
         row_number() OVER (PARTITION BY s.symbol ORDER BY s.upper, s.lower) AS rn
  FROM surface s JOIN top t ON s.symbol = t.symbol
  WHERE s.valid AND s.sharpe >= t.top - abs(t.top) * 1e-9)
SELECT symbol, upper, lower, sharpe FROM tied WHERE rn = 1"""

PORTFOLIO_SQL = f"""WITH {DAILY_RULE_CTE},
means AS (
  SELECT date, count(*) AS symbols, avg(market_return * prev_signal) AS portfolio_return
  FROM daily WHERE market_return * prev_signal IS NOT NULL GROUP BY date)
SELECT date, symbols, portfolio_return, product(1 + portfolio_return) OVER (ORDER BY date) AS growth FROM means"""

# The surface over the tuning rows alone, then the chosen pair on the held-out rows.
THRESHOLD_HOLDOUT_SQL = f"""WITH {CLEAN_SCORES_CTE},
placed AS (
  SELECT symbol, date, close / NULLIF(lag(close) OVER w, 0) - 1 AS r, lag(pred_prob) OVER w AS pp,
         row_number() OVER w > count(*) OVER (PARTITION BY symbol) - round(0.2 * count(*) OVER (PARTITION BY symbol)) AS test
  FROM scores WINDOW w AS (PARTITION BY symbol ORDER BY date)),
grid AS (
  SELECT CAST(u.range AS DOUBLE) / 100 AS upper, CAST(l.range AS DOUBLE) / 100 AS lower
  FROM range(50, 90) u, range(10, 50) l),
pairs AS (
  SELECT symbol, test, upper, lower, r * CASE WHEN pp > upper THEN 1 WHEN pp < lower THEN -1 ELSE 0 END AS sr
  FROM placed, grid),
tuning AS (
  SELECT symbol, upper, lower, avg(sr) / stddev_samp(sr) * sqrt(252) AS sharpe
  FROM pairs WHERE NOT test GROUP BY symbol, upper, lower HAVING stddev_samp(sr) > 0),
best AS (
  SELECT symbol, upper, lower, sharpe FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY upper, lower) AS rn
    FROM (SELECT *, max(sharpe) OVER (PARTITION BY symbol) AS top FROM tuning) t
    WHERE sharpe >= top - abs(top) * 1e-9) c
  WHERE rn = 1),
stats AS (
  SELECT b.symbol, b.upper, b.lower, b.sharpe AS tuned_sharpe, count(p.sr) AS n, avg(p.sr) AS mean_return,
         stddev_samp(p.sr) AS volatility
  FROM best b LEFT JOIN pairs p ON p.symbol = b.symbol AND p.upper = b.upper AND p.lower = b.lower AND p.test
  GROUP BY ALL)
SELECT *, CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe FROM stats"""
