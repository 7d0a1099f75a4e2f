"""Indicator and valuation jobs over clean bars and quarterly filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.columns import SQRT_252, annualised_sharpe, simple_return
from marketflow.operators import cleaning, indicators
from marketflow.operators.returns import series_window
from marketflow.plans.bars import CLEAN_BARS_CTE, clean_closes
from marketflow.session import new_run_dir
from marketflow.sources.sinks import write_table
from marketflow.sources.tables import read_bars, read_fundamentals


def rsi_simple(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rsi_simple(clean_closes(spark, base), 14)


def bar_features(spark: SparkSession, base: str) -> DataFrame:
    """The live model's inputs and target for years of daily bars, written as a table for training.

    Where a day's latest deliveries agree on the close, each other field takes its greatest value.
    """
    fields = ("open", "high", "low", "volume")
    raw = read_bars(spark, base).groupBy("symbol", "date", "ingested_at", "close").agg(*[F.max(c).alias(c) for c in fields])
    rows = indicators.bar_features(cleaning.clean_bars(raw))
    return spark.read.parquet(write_table(rows, new_run_dir(spark, "bar_features")))


def rsi_wilder(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rsi_wilder(clean_closes(spark, base), 14)


def rsi_zone(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rsi_zone(rsi_simple(spark, base))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return indicators.moving_averages(clean_closes(spark, base), 20, 50)


def crossover_signals(spark: SparkSession, base: str) -> DataFrame:
    return indicators.crossover_signals(moving_averages(spark, base))


def price_rsi_table(spark: SparkSession, base: str) -> DataFrame:
    """Close, RSI and zone with the return over the following five bars."""
    with_rsi = indicators.with_rsi_simple(clean_closes(spark, base).select("symbol", "date", "close"), 14)
    return indicators.forward_return(with_rsi, 5).select(
        "symbol", "date", "close", "rsi", indicators.zone_column().alias("zone"), "fwd_return"
    )


def rsi_strategy_sharpe(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol n, mean, volatility and Sharpe of trading the 14-period RSI zones."""
    daily = indicators.rsi_rule_returns(clean_closes(spark, base), 14)
    stats = daily.groupBy("symbol").agg(
        F.count("strategy_return").alias("n"),
        F.avg("strategy_return").alias("mean_return"),
        F.stddev_samp("strategy_return").alias("volatility"),
    )
    return stats.withColumn("sharpe", annualised_sharpe("mean_return", "volatility"))


def fundamentals_asof(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fundamentals_asof(read_fundamentals(spark, base))


def known_filings(spark: SparkSession, base: str) -> DataFrame:
    return indicators.known_filings(clean_closes(spark, base), read_fundamentals(spark, base))


def pe_ratio(spark: SparkSession, base: str) -> DataFrame:
    return indicators.pe_ratio(known_filings(spark, base))


def pb_ratio(spark: SparkSession, base: str) -> DataFrame:
    return indicators.pb_ratio(known_filings(spark, base))


def valuation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot at each symbol's latest clean bar with a valuation label.

    RSI, the known filing and the return all come from windows over one
    symbol-partitioned frame, and the snapshot is a per-symbol ``max_by``.
    """
    known = known_filings(spark, base)
    daily = indicators.with_rsi_simple(known, 14).withColumn(
        "market_return", simple_return(F.col("close"), F.lag("close").over(series_window()))
    )
    eps, bv = F.col("eps"), F.col("book_value_per_share")
    daily = daily.withColumn("pe", F.when(eps > 0, F.col("close") / eps)).withColumn(
        "pb", F.when(bv > 0, F.col("close") / bv)
    )
    snap = daily.groupBy("symbol").agg(
        F.max_by(F.struct("date", "rsi", "pe", "pb"), "date").alias("last"),
        (F.stddev_samp("market_return") * F.lit(SQRT_252)).alias("volatility"),
    )
    out = snap.select(
        "symbol",
        F.col("last.date").alias("as_of"),
        F.col("last.rsi").alias("rsi"),
        F.col("last.pe").alias("pe"),
        F.col("last.pb").alias("pb"),
        "volatility",
    )
    return out.withColumn("label", indicators.valuation_label())


RSI_CTE = CLEAN_BARS_CTE + """,
moves AS (
  SELECT symbol, date, close,
         CASE WHEN ch IS NOT NULL THEN greatest(ch, 0.0) END AS gain,
         CASE WHEN ch IS NOT NULL THEN greatest(-ch, 0.0) END AS loss
  FROM (SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ch FROM clean) t),
rsi AS (
  SELECT symbol, date, close,
         CASE WHEN count(gain) OVER w = 14 AND avg(gain) OVER w + avg(loss) OVER w > 0
              THEN 100 * avg(gain) OVER w / (avg(gain) OVER w + avg(loss) OVER w) END AS rsi
  FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"""

RSI_SIMPLE_SQL = f"WITH {RSI_CTE} SELECT * FROM rsi"

RSI_ZONE_SQL = f"""WITH {RSI_CTE}
SELECT symbol, date, rsi,
       CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' WHEN rsi IS NOT NULL THEN 'neutral' END AS zone,
       CASE WHEN rsi > 70 THEN 'sell' WHEN rsi < 30 THEN 'buy' WHEN rsi IS NOT NULL THEN 'hold' END AS action
FROM rsi"""

# Wilder's recursion written as a recursive query over row positions.
RSI_WILDER_SQL = f"""WITH RECURSIVE {CLEAN_BARS_CTE},
moves AS (
  SELECT symbol, date, close, t, greatest(ch, 0.0) AS gain, greatest(-ch, 0.0) AS loss
  FROM (SELECT symbol, date, close,
               row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t,
               close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ch FROM clean) x),
seed AS (
  SELECT symbol, avg(gain) AS ag, avg(loss) AS al FROM moves WHERE t BETWEEN 1 AND 14
  GROUP BY symbol HAVING count(*) = 14),
rec(symbol, t, ag, al) AS (
  SELECT symbol, CAST(14 AS BIGINT), ag, al FROM seed
  UNION ALL
  SELECT r.symbol, r.t + 1, (r.ag * 13 + m.gain) / 14, (r.al * 13 + m.loss) / 14
  FROM rec r JOIN moves m ON m.symbol = r.symbol AND m.t = r.t + 1)
SELECT m.symbol, m.date, m.close, CASE WHEN r.ag + r.al > 0 THEN 100 * r.ag / (r.ag + r.al) END AS rsi
FROM moves m LEFT JOIN rec r ON r.symbol = m.symbol AND r.t = m.t"""

MOVING_AVERAGES_CTE = CLEAN_BARS_CTE + """,
ma AS (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER f = 20 THEN avg(close) OVER f END AS sma_fast,
         CASE WHEN count(close) OVER s = 50 THEN avg(close) OVER s END AS sma_slow
  FROM clean WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
                    s AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))"""

MOVING_AVERAGES_SQL = f"WITH {MOVING_AVERAGES_CTE} SELECT * FROM ma"

CROSSOVER_SIGNALS_SQL = f"""WITH {MOVING_AVERAGES_CTE},
d AS (SELECT symbol, date, sma_fast, sma_slow, sma_fast - sma_slow AS d,
             lag(sma_fast - sma_slow) OVER (PARTITION BY symbol ORDER BY date) AS prev_d FROM ma)
SELECT symbol, date, sma_fast, sma_slow,
       CASE WHEN d > 0 AND prev_d <= 0 THEN 'buy' ELSE 'sell' END AS signal
FROM d WHERE (d > 0 AND prev_d <= 0) OR (d < 0 AND prev_d >= 0)"""

PRICE_RSI_TABLE_SQL = f"""WITH {RSI_CTE}
SELECT symbol, date, close, rsi,
       CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' WHEN rsi IS NOT NULL THEN 'neutral' END AS zone,
       lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) / close - 1 AS fwd_return
FROM rsi"""

FUNDAMENTALS_ASOF_SQL = """
SELECT symbol, report_date, filed_at, eps, book_value_per_share, shares_outstanding,
       upper(trim(currency)) AS currency, versions > 1 AS restated
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, report_date
              ORDER BY filed_at DESC, eps DESC NULLS LAST, book_value_per_share DESC NULLS LAST,
                       shares_outstanding DESC NULLS LAST, currency DESC NULLS LAST) AS rn,
         count(DISTINCT filed_at) OVER (PARTITION BY symbol, report_date) AS versions
  FROM fundamentals) t
WHERE rn = 1"""

KNOWN_FILING_CTE = CLEAN_BARS_CTE + """,
known AS (
  SELECT c.symbol, c.date, c.close, k.eps, k.book_value_per_share
  FROM clean c LEFT JOIN (
    SELECT * FROM (
      SELECT c2.symbol, c2.date, f.eps, f.book_value_per_share,
             row_number() OVER (PARTITION BY c2.symbol, c2.date
                ORDER BY f.report_date DESC, f.filed_at DESC, f.eps DESC NULLS LAST,
                         f.book_value_per_share DESC NULLS LAST) AS rn
      FROM clean c2 JOIN fundamentals f
        ON f.symbol = c2.symbol AND CAST(timezone('UTC', f.filed_at) AS DATE) <= c2.date) z
    WHERE rn = 1) k ON k.symbol = c.symbol AND k.date = c.date)"""

PE_RATIO_SQL = f"""WITH {KNOWN_FILING_CTE}
SELECT symbol, date, close, eps, CASE WHEN eps > 0 THEN close / eps END AS pe FROM known"""

PB_RATIO_SQL = f"""WITH {KNOWN_FILING_CTE}
SELECT symbol, date, close, book_value_per_share,
       CASE WHEN book_value_per_share > 0 THEN close / book_value_per_share END AS pb FROM known"""

VALUATION_SNAPSHOT_SQL = f"""WITH {KNOWN_FILING_CTE},
moves AS (
  SELECT symbol, date, close, eps, book_value_per_share,
         CASE WHEN ch IS NOT NULL THEN greatest(ch, 0.0) END AS gain,
         CASE WHEN ch IS NOT NULL THEN greatest(-ch, 0.0) END AS loss,
         close / prev_close - 1 AS r
  FROM (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ch,
               lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM known) t),
daily AS (
  SELECT symbol, date, r,
         CASE WHEN count(gain) OVER w = 14 AND avg(gain) OVER w + avg(loss) OVER w > 0
              THEN 100 * avg(gain) OVER w / (avg(gain) OVER w + avg(loss) OVER w) END AS rsi,
         CASE WHEN eps > 0 THEN close / eps END AS pe,
         CASE WHEN book_value_per_share > 0 THEN close / book_value_per_share END AS pb
  FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
vol AS (SELECT symbol, stddev_samp(r) * sqrt(252) AS volatility FROM daily GROUP BY symbol),
snap AS (
  SELECT d.symbol, d.date AS as_of, d.rsi, d.pe, d.pb, v.volatility
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM daily) d
  JOIN vol v ON v.symbol = d.symbol WHERE d.rn = 1)
SELECT *,
  CASE WHEN coalesce(rsi > 70, false)::INT + coalesce(pe > 30, false)::INT + coalesce(pb > 5, false)::INT >= 2 THEN 'Overpriced'
       WHEN coalesce(rsi < 30, false)::INT + coalesce(pe > 0 AND pe < 10, false)::INT + coalesce(pb < 1, false)::INT >= 2 THEN 'Underpriced'
       ELSE 'Fair' END AS label
FROM snap"""

RSI_STRATEGY_SHARPE_SQL = f"""WITH {RSI_CTE},
positioned AS (
  SELECT symbol, date,
         close / lag(close) OVER w - 1 AS market_return,
         lag(CASE WHEN rsi < 30 THEN 1 WHEN rsi > 70 THEN -1 ELSE 0 END) OVER w AS prev_position
  FROM rsi WINDOW w AS (PARTITION BY symbol ORDER BY date)),
stats AS (
  SELECT symbol, count(sr) AS n, avg(sr) AS mean_return, stddev_samp(sr) AS volatility
  FROM (SELECT symbol, market_return * prev_position AS sr FROM positioned) t GROUP BY symbol)
SELECT symbol, n, mean_return, volatility,
       CASE WHEN volatility > 0 THEN mean_return / volatility * sqrt(252) END AS sharpe
FROM stats"""
