"""Indicators, cleaning and valuation on small rows built here."""

import datetime as dt

import numpy as np
import pytest

from marketflow.operators import cleaning, indicators, returns

BARS = "symbol string, date date, close double"


def series(spark, closes, symbol="A"):
    rows = [(symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def test_rsi_period_three(spark):
    df = series(spark, [10, 11, 10, 12, 11])
    simple = [r.rsi for r in indicators.rsi_simple(df, 3).orderBy("date").collect()]
    wilder = [r.rsi for r in indicators.rsi_wilder(df, 3).orderBy("date").collect()]
    assert simple[:3] == [None, None, None] and wilder[:3] == [None, None, None]
    assert simple[3] == pytest.approx(75.0) and simple[4] == pytest.approx(50.0)
    assert wilder[3] == pytest.approx(75.0) and wilder[4] == pytest.approx(54.545455, abs=1e-6)


def test_rsi_flat_series_is_null(spark):
    df = series(spark, [5] * 20)
    assert all(r.rsi is None for r in indicators.rsi_simple(df, 14).collect())
    assert all(r.rsi is None for r in indicators.rsi_wilder(df, 14).collect())


def test_symbols_do_not_affect_each_other(spark):
    a = series(spark, [10, 11, 10, 12, 11, 13, 12, 14], "A")
    b = series(spark, [50, 40, 60, 30, 70, 20, 80, 10], "B")
    alone = [r.rsi for r in indicators.rsi_wilder(a, 3).orderBy("date").collect()]
    together = [r.rsi for r in indicators.rsi_wilder(a.unionByName(b), 3).where("symbol = 'A'").orderBy("date").collect()]
    assert alone == together


def test_moving_averages_and_crossovers(spark):
    closes = [10.0] * 3 + [20.0] * 3 + [5.0] * 3
    df = series(spark, closes)
    ma = indicators.moving_averages(df, fast=2, slow=3)
    rows = ma.orderBy("date").collect()
    assert rows[0].sma_fast is None and rows[1].sma_fast == 10.0 and rows[1].sma_slow is None
    signals = {r.date.day: r.signal for r in indicators.crossover_signals(ma).collect()}
    assert signals == {4: "buy", 7: "sell"}


def test_rolling_volatility_needs_full_window(spark):
    df = returns.with_market_return(series(spark, [100 + (i % 3) for i in range(30)]))
    vol = [r.vol_21 for r in returns.rolling_volatility(df, 21).orderBy("date").collect()]
    assert all(v is None for v in vol[:21]) and all(v is not None for v in vol[21:])


def test_clean_bars_keeps_latest_correction_and_quarantines(spark):
    schema = "symbol string, date date, open double, high double, low double, close double, adj_close double, volume bigint, source string, ingested_at timestamp"
    d = dt.date(2024, 1, 2)
    t0, t1 = dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 1, 5, 9)
    rows = [
        ("A", d, 1.0, 1.0, 1.0, 10.0, 10.0, 5, "vendor_a", t0),
        ("A", d, 1.0, 1.0, 1.0, 10.0, 10.0, 5, "vendor_a", t0),
        ("A", d, 1.0, 1.0, 1.0, 11.0, 11.0, None, "vendor_b", t1),
        ("B", d, 1.0, 1.0, 1.0, None, None, 5, "vendor_a", t0),
        ("C", d, 1.0, 1.0, 1.0, 0.0, 0.0, 5, "vendor_a", t0),
    ]
    raw = spark.createDataFrame(rows, schema)
    clean = cleaning.clean_bars(raw).collect()
    assert [(r.symbol, r.close, r.volume) for r in clean] == [("A", 11.0, None)]
    reasons = {r.symbol: r.reason for r in cleaning.quarantined_bars(raw).collect()}
    assert reasons == {"B": "null_close", "C": "nonpositive_close"}


def test_known_filing_respects_filing_dates(spark):
    bars = series(spark, [100.0] * 10)
    fundamentals = spark.createDataFrame(
        [
            ("A", dt.date(2023, 12, 31), dt.datetime(2024, 1, 3, 12), 2.0, 10.0),
            ("A", dt.date(2023, 12, 31), dt.datetime(2024, 1, 6, 12), 4.0, None),
            ("A", dt.date(2023, 9, 30), dt.datetime(2024, 1, 8, 12), 50.0, 50.0),
        ],
        "symbol string, report_date date, filed_at timestamp, eps double, book_value_per_share double",
    )
    known = indicators.known_filings(bars, fundamentals)
    pe = {r.date.day: r.pe for r in indicators.pe_ratio(known).collect()}
    pb = {r.date.day: r.pb for r in indicators.pb_ratio(known).collect()}
    assert pe[2] is None and pe[3] == 50.0 and pe[6] == 25.0 and pe[9] == 25.0
    # The restatement has no book value; the older filing does not fill in.
    assert pb[3] == 10.0 and pb[6] is None


def test_valuation_label(spark):
    df = spark.createDataFrame(
        [("rich", 78.33, 107.75, 20.01), ("cheap", 25.0, 8.0, None), ("mixed", 80.0, None, 0.5)],
        "symbol string, rsi double, pe double, pb double",
    )
    got = {r.symbol: r.label for r in df.select("symbol", indicators.valuation_label().alias("label")).collect()}
    assert got == {"rich": "Overpriced", "cheap": "Underpriced", "mixed": "Fair"}


def test_bar_features_equal_a_loop(spark):
    """Made-up bars, some without a volume or a high."""
    made = np.random.default_rng(2)
    n = 150
    close = np.round(50 + made.normal(0, 1, n).cumsum(), 2)
    high = [None if i == 40 else float(c + 1) for i, c in enumerate(close)]
    volume = [None if i % 17 == 3 else int(v) for i, v in enumerate(made.integers(100, 999, n))]
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [("A", d, 1.0, h, float(c - 1), float(c), v) for d, h, c, v in zip(days, high, close, volume)]
    table = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume long")
    found = indicators.bar_features(table).orderBy("date").collect()
    ema = {12: [close[0]], 26: [close[0]]}
    obv, ranges = [0.0], [None]
    for i in range(1, n):
        for k in ema:
            ema[k].append(ema[k][-1] + 2 / (k + 1) * (close[i] - ema[k][-1]))
        obv.append(obv[-1] + np.sign(close[i] - close[i - 1]) * (volume[i] or 0))
        ranges.append(None if high[i] is None else max(high[i] - close[i] + 1, abs(high[i] - close[i - 1]), abs(close[i] - 1 - close[i - 1])))
    for i, r in enumerate(found):
        assert r.ema_12 == pytest.approx(ema[12][i]) and r.macd == pytest.approx(ema[12][i] - ema[26][i], abs=1e-9)
        assert (r.sma_5 is None) == (i < 4) and (r.sma_20 is None) == (i < 19) == (r.bb_width is None)
        last = ranges[max(0, i - 13) : i + 1]
        assert (r.atr_14 is None) == (len(last) < 14 or None in last)
        if r.atr_14 is not None:
            assert r.atr_14 == pytest.approx(np.mean(last))
        if i >= 19:
            window = obv[i - 19 : i + 1]
            assert r.obv_z == pytest.approx((obv[i] - np.mean(window)) / np.std(window, ddof=1))
            assert r.bb_width == pytest.approx(4 * np.std(close[i - 19 : i + 1]) / r.sma_20)
        assert r["return"] == pytest.approx(close[i] / close[i - 1] - 1 if i else 0)
        assert r.target == (int(close[i + 5] > close[i]) if i + 5 < n else None)
