"""Whole training jobs with few epochs on the smallest tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketflow.plans import forecasting, training
from marketflow.plans.bars import clean_closes


@pytest.fixture
def few_epochs(monkeypatch):
    monkeypatch.setattr(training, "REGRESSORS", {n: replace(c, epochs=2, hidden=4) for n, c in training.REGRESSORS.items()})
    monkeypatch.setattr(training, "GRU_CLASSIFIER", replace(training.GRU_CLASSIFIER, epochs=2, hidden=4))
    monkeypatch.setattr(training, "ATTENTION_CLASSIFIER", replace(training.ATTENTION_CLASSIFIER, epochs=2, hidden=4))


def test_forecast_jobs_report_every_regressor(spark, sf0001, few_epochs):
    report = {r.model: r for r in training.forecast_train_eval(spark, sf0001).collect()}
    assert set(report) == set(training.REGRESSORS) and all(r.train_rmse > 0 and r.test_rmse > 0 for r in report.values())
    history = training.training_history(spark, sf0001).collect()
    assert {(r.model, r.epoch) for r in history} == {(m, e) for m in training.REGRESSORS for e in (1, 2)}


def test_direction_job_counts_every_test_sample(spark, sf0001, few_epochs):
    samples = forecasting.direction_frame(clean_closes(spark, sf0001)).where("split = 'test'").count()
    report = training.direction_train_eval(spark, sf0001).collect()
    assert {r.model for r in report} == {"gru_classifier", "attention_classifier"}
    assert all(r.tp + r.fp + r.fn + r.tn == samples for r in report)


def test_per_symbol_models_cover_every_series(spark, sf0001, few_epochs):
    rows = training.per_symbol_rmse(spark, sf0001).collect()
    assert rows and all(r.per_symbol_rmse > 0 and r.pooled_rmse > 0 for r in rows)


def test_backtest_of_a_trained_classifier(spark, sf0001, few_epochs):
    bars = clean_closes(spark, sf0001)
    frame = forecasting.unseen_direction_frame(bars)
    known = forecasting.direction_frame(bars)
    assert frame.count() == known.count() and frame.join(known, ["symbol", "date", "split", "label"]).count() == frame.count()
    ends = F.max(F.abs(F.element_at(F.element_at("x", -1), 1)))
    assert frame.where("split = 'train'").agg(ends).first()[0] <= 1.0 + 1e-6
    tested = {r.symbol: r["count"] for r in frame.where("split = 'test'").groupBy("symbol").count().collect()}
    found = training.classifier_backtest(spark, sf0001, epochs=2).collect()
    assert {r.symbol: r.n + 1 for r in found} == tested
    assert found[0].asDict().keys() == {"symbol", "n", "mean_return", "volatility", "sharpe"}
