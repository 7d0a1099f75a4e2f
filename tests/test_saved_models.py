"""Saved models: two-way layers, a trained model loaded again, forecasts past the last bar, the leaderboard."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketflow.models import networks, scoring, weights
from marketflow.operators import features
from marketflow.plans import forecasting, models, training
from marketflow.plans.bars import clean_closes


def test_a_trained_model_is_loaded_and_scores_the_same(spark, scratch):
    cfg = training.FitConfig(arch="gru_attention_classifier", input_size=2, hidden=4, epochs=2, bidirectional=True)
    rows = [("S", i, [[float(i % 3), 1.0], [0.5, float(i % 2)]], float(i % 2)) for i in range(20)]
    samples = spark.createDataFrame(rows, "symbol string, date int, x array<array<float>>, y float")
    result = training.fit_pooled(spark, training.training_frame(samples, "y", partitions=2), cfg, 2)
    out = f"{scratch}/saved-model"
    training.save_models(spark, out, [("two_way", cfg, result, ["a", "b"], "logit", 0.5)])
    loaded = models.load(spark, out, "two_way")
    assert loaded.feature_names == ["a", "b"]
    assert [r.consistent for r in models.model_weights_check(spark, out).collect()] == [True]
    x = np.array([r[2] for r in rows])
    want, _ = networks.forward(cfg.arch, result.params, cfg.layers, x)
    got = samples.select("date", scoring.regressor_udf(spark, loaded)(F.col("x")).alias("p")).orderBy("date").toPandas()
    np.testing.assert_allclose(got["p"], want, rtol=1e-6)


def test_next_close_uses_the_last_bar(spark, sf0001):
    closes = clean_closes(spark, sf0001).select("symbol", "date", "close").toPandas().sort_values(["symbol", "date"])
    model = models.load(spark, sf0001, models.GRU_REGRESSOR)
    got = models.next_close_forecast(spark, sf0001).toPandas()
    assert list(got.columns) == ["symbol", "model_id", "last_date", "last_close", "pred"]
    long_enough = closes.groupby("symbol").filter(lambda g: len(g) >= 19)
    assert len(got) == 2 * long_enough["symbol"].nunique()
    for row in got[got["model_id"] == models.GRU_REGRESSOR].itertuples():
        close = closes.loc[closes["symbol"] == row.symbol, "close"].to_numpy()
        low, span = close.min(), (close.max() - close.min()) or 1.0
        x = (2 * (close[-19:] - low) / span - 1).astype(np.float32).astype(float).reshape(1, 19, 1)
        scaled = networks.forward(model.arch, model.weights, model.num_layers, x)[0][0]
        assert row.last_close == close[-1]
        assert row.pred == pytest.approx((scaled + 1) / 2 * span + low, rel=1e-6)


def test_train_range_ignores_the_test_period(spark):
    rows = [("A", dt.date(2024, 1, d), float(c), s) for d, c, s in
            [(1, 5, None), (2, 3, "train"), (3, 7, "train"), (4, 9, "test"), (5, 1, "test")]]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, split string")
    assert {(r.lo, r.hi) for r in features.with_train_range(df).collect()} == {(3.0, 7.0)}


def test_scaler_leak_check_full_error_equals_saved_model_rmse(spark, sf0001):
    got = models.scaler_leak_check(spark, sf0001).toPandas()
    assert list(got.columns) == ["model_id", "symbol", "n", "rmse_full", "rmse_train"]
    want = models.saved_model_rmse(spark, sf0001).where("split = 'test'").toPandas().set_index("model_id")
    for model_id, part in got.groupby("model_id"):
        assert part["n"].sum() == want.loc[model_id, "n"]
        pooled = np.sqrt((part["n"] * part["rmse_full"] ** 2).sum() / part["n"].sum())
        assert pooled == pytest.approx(want.loc[model_id, "rmse"], rel=1e-9)
    # Equal wherever no later close leaves the range of the training period.
    bars = forecasting.forecast_frame(clean_closes(spark, sf0001)).toPandas()
    last_train = bars[bars["split"] == "train"].groupby("symbol")["date"].max()
    closes = clean_closes(spark, sf0001).toPandas()
    for symbol, part in got.groupby("symbol"):
        mine = closes[closes["symbol"] == symbol]
        seen = mine.loc[mine["date"] <= last_train[symbol], "close"]
        if seen.min() == mine["close"].min() and seen.max() == mine["close"].max():
            np.testing.assert_allclose(part["rmse_full"], part["rmse_train"], rtol=1e-6)
