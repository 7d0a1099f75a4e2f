"""Networks, training and scoring: gradients, partition independence,
scoring against a plain per-sample loop, and the weight table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.models import networks, scoring, weights

ARCHS = [
    ("rnn_regressor", 1), ("gru_regressor", 1), ("lstm_regressor", 2),
    ("conv_gru_regressor", 1), ("gru_classifier", 1), ("gru_attention_classifier", 3),
]


def gru_step_loop(params, seq):
    """One sample through a 2-layer GRU and linear head, step by step."""
    h = [np.zeros(params["rnn.weight_hh_l0"].shape[1]) for _ in range(2)]
    for value in seq:
        inp = np.asarray(value, dtype=float)
        for k in range(2):
            wi, wh = params[f"rnn.weight_ih_l{k}"], params[f"rnn.weight_hh_l{k}"]
            bi, bh = params[f"rnn.bias_ih_l{k}"], params[f"rnn.bias_hh_l{k}"]
            n_h = wh.shape[1]
            gi, gh = wi @ inp + bi, wh @ h[k] + bh
            r = 1 / (1 + np.exp(-(gi[:n_h] + gh[:n_h])))
            z = 1 / (1 + np.exp(-(gi[n_h : 2 * n_h] + gh[n_h : 2 * n_h])))
            n = np.tanh(gi[2 * n_h :] + r * gh[2 * n_h :])
            h[k] = (1 - z) * n + z * h[k]
            inp = h[k]
    return float(params["fc.weight"][0] @ h[1] + params["fc.bias"][0])


def synthetic_samples(spark, n=120, steps=6):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        phase = rng.uniform(0, 6.28)
        wave = np.sin(phase + 0.3 * np.arange(steps + 1))
        rows.append(("S" + str(i % 3), i, [[float(v)] for v in wave[:steps]], float(wave[steps]), int(wave[steps] > wave[steps - 1])))
    return spark.createDataFrame(rows, "symbol string, date int, x array<array<float>>, y float, label int")


def test_prediction_timeline_equals_bars_joined_to_forecasts(spark, odd):
    from marketflow.plans import bars, models

    preds = models.predict_regressor(spark, odd)
    closes = bars.close_series(spark, odd).join(preds.select("symbol").distinct(), "symbol", "left_semi")
    joined = closes.join(preds, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        F.col("close").alias("actual"),
        F.when(F.col("split") == "train", F.col("pred")).alias("train_pred"),
        F.when(F.col("split") == "test", F.col("pred")).alias("test_pred"),
    )
    from tests.oracle import assert_same_rows

    assert_same_rows(models.prediction_timeline(spark, odd), joined.toPandas(), ["symbol", "date"], rel=1e-12)


def test_saved_model_errors_and_comparison_follow_the_forecasts(spark, sf001):
    from marketflow.plans import models

    scored = models.regressor_forecasts(spark, sf001, (models.GRU_REGRESSOR, models.RNN_REGRESSOR)).toPandas()
    got = {(r.model_id, r.split): r for r in models.saved_model_rmse(spark, sf001).collect()}
    for mid in (models.GRU_REGRESSOR, models.RNN_REGRESSOR):
        for split, part in scored.groupby("split"):
            err = part["close"] - part[f"pred_{mid}"]
            assert got[(mid, split)].n == len(part)
            assert got[(mid, split)].rmse == pytest.approx(float(np.sqrt((err * err).mean())), rel=1e-9)
    compared = models.compare_models(spark, sf001).toPandas()
    assert len(compared) == int((scored["split"] == "train").sum())


@pytest.mark.parametrize("cell", ["rnn", "gru", "lstm"])
def test_units_of_a_step_lie_together_with_samples_last(cell):
    rng = np.random.default_rng(5)
    gates = {"rnn": 1, "gru": 3, "lstm": 4}[cell] * 4
    w_ih, w_hh, b_ih, b_hh = (rng.normal(size=shape) for shape in ((gates, 2), (gates, 4), gates, gates))
    x = rng.normal(size=(6, 2, 9))
    out, _ = networks.layer_forward(cell, x, w_ih, w_hh, b_ih, b_hh)
    assert out.shape == (6, 4, 9) and all(step.flags.c_contiguous for step in out)
    alone, _ = networks.layer_forward(cell, x[:, :, 3:4], w_ih, w_hh, b_ih, b_hh)
    np.testing.assert_allclose(out[:, :, 3:4], alone, rtol=1e-12)
