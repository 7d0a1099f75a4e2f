"""Scaling, sliding samples, splits and metrics on small rows built here."""

import datetime as dt

import pytest

from marketflow.operators import features
from marketflow.plans.forecasting import direction_frame, forecast_frame, scaled_bars

BARS = "symbol string, date date, close double"


def series(spark, closes, symbol="A"):
    rows = [(symbol, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def test_scaling_and_inversion(spark):
    df = scaled_bars(series(spark, [10, 15, 30]))
    rows = df.orderBy("date").collect()
    assert [r.scaled for r in rows] == pytest.approx([-1.0, -0.5, 1.0])
    back = df.select(features.invert_column("scaled").alias("r")).collect()
    assert sorted(r.r for r in back) == pytest.approx([10, 15, 30])


def test_constant_series_scales_to_minus_one(spark):
    rows = scaled_bars(series(spark, [7, 7, 7])).collect()
    assert all(r.scaled == -1.0 for r in rows)


def test_sequences_of_thirty_closes(spark):
    bars = series(spark, range(1, 31))
    samples = forecast_frame(bars).orderBy("date").collect()
    assert len(samples) == 10
    lo, hi = 1, 30

    def unscale(v):
        return (v + 1) / 2 * (hi - lo) + lo

    first, last = samples[0], samples[-1]
    assert [round(unscale(s[0])) for s in first.x] == list(range(1, 20)) and round(unscale(first.y)) == 20
    assert [round(unscale(s[0])) for s in last.x] == list(range(10, 29)) and round(unscale(last.y)) == 29
    assert [s.split for s in samples].count("test") == 2
    longer = features.forecast_samples(scaled_bars(bars), include_last=True).orderBy("date").collect()
    assert len(longer) == 11 and round(unscale(longer[-1].y)) == 30


def test_short_series_gives_no_samples(spark):
    assert forecast_frame(series(spark, range(20))).count() == 0


def test_direction_samples_have_gap_before_test(spark):
    closes = [100 + ((i * 7) % 11) for i in range(80)]
    samples = direction_frame(series(spark, closes)).orderBy("date").collect()
    splits = [s.split for s in samples]
    m = len(samples)
    n_test = round(0.2 * m)
    assert splits[-n_test:] == ["test"] * n_test
    assert splits[-n_test - 5 : -n_test] == ["gap"] * 5
    assert set(splits[: -n_test - 5]) == {"train"}
    assert all(len(s.x) == 19 for s in samples)
