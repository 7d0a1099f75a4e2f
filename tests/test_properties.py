"""Properties over generated series: sample counts, inversion, causality and
independence of symbols."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from marketflow.operators import indicators
from marketflow.plans.forecasting import forecast_frame, scaled_bars
from marketflow.operators.features import invert_column

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
prices = st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=0, max_size=45)


def bars(spark, closes, symbol="A"):
    rows = [(symbol, dt.date(2021, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


@SETTINGS
@given(closes=prices)
def test_sample_count_and_inversion(spark, closes):
    df = bars(spark, closes)
    assert forecast_frame(df).count() == max(len(closes) - 20, 0)
    restored = scaled_bars(df).select("close", invert_column("scaled").alias("r")).collect()
    assert all(abs(r.close - r.r) <= 1e-9 * max(1.0, abs(r.close)) for r in restored)


@SETTINGS
@given(closes=st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=5, max_size=40), extra=st.integers(1, 10))
def test_later_rows_never_change_earlier_values(spark, closes, extra):
    short = bars(spark, closes[: len(closes) - min(extra, len(closes) - 1)])
    full = bars(spark, closes)
    n = short.count()

    def first(df, fn):
        return [r.rsi for r in fn(df).orderBy("date").limit(n).collect()]

    assert first(short, lambda d: indicators.rsi_simple(d, 3)) == first(full, lambda d: indicators.rsi_simple(d, 3))
    assert first(short, lambda d: indicators.rsi_wilder(d, 3)) == first(full, lambda d: indicators.rsi_wilder(d, 3))
