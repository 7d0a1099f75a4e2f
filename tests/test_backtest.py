"""Backtest rule, grid search and formatting on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from marketflow.operators.cleaning import clean_scores

SCHEMA = "symbol string, date date, close double, pred_prob double"


def day(d):
    return dt.date(2024, 1, d)


def worked_example(spark):
    rows = [
        ("A", day(2), 100.0, 0.70),
        ("A", day(3), 110.0, 0.30),
        ("A", day(4), 99.0, 0.60),
        ("A", day(5), 99.0, None),
        ("A", day(8), 108.9, 0.39),
        ("A", day(9), 119.79, 0.40),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_nan_probability_is_flat_and_repeats_collapse(spark):
    rows = [
        ("A", day(2), 100.0, float("nan")),
        ("A", day(2), 100.0, float("nan")),
        ("A", day(3), 101.0, 0.9),
        ("A", day(3), 101.0, 0.2),
    ]
    scores = clean_scores(spark.createDataFrame(rows, SCHEMA)).orderBy("date").collect()
    assert len(scores) == 2
    assert scores[0].pred_prob is None
    assert scores[1].pred_prob == 0.9


def brute_force_surface(closes, probs, uppers, lowers):
    out = {}
    for u in uppers:
        for lo in lowers:
            rets = []
            for t in range(1, len(closes)):
                prev = closes[t - 1]
                if prev is None or prev == 0:
                    continue
                r = closes[t] / prev - 1
                p = probs[t - 1]
                sig = 0 if p is None else (1 if p > u else (-1 if p < lo else 0))
                rets.append(r * sig)
            n = len(rets)
            vol = float(np.std(rets, ddof=1)) if n >= 2 else None
            mean = float(np.mean(rets)) if n else None
            sharpe = mean / vol * math.sqrt(252) if vol else None
            out[(u, lo)] = (n, mean, vol, sharpe)
    return out
