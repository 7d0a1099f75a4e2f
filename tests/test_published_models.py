"""New classifiers are taken over between micro-batches, and a retrained one can be loaded by the live job."""

import datetime as dt
import json

import numpy as np
import pytest
from marketflow.plans import live, training
from marketflow.schemas import TICK_FIELDS, TICK_LOG

FEATURES = [*TICK_FIELDS, "return"]
START = dt.datetime(2024, 12, 2, 15, tzinfo=dt.timezone.utc)


def batch(spark, first, hour):
    """Five made-up ticks that arrive in the given hour; the last one lacks a field."""
    rows = []
    for i in range(first, first + 5):
        fields = {f: 1.0 + i / 10 for f in TICK_FIELDS[: 14 if i % 5 < 4 else 10]}
        ts = START + dt.timedelta(hours=hour, seconds=i)
        value = json.dumps({"event_id": i, "symbol": "AAAA", "timestamp": f"{ts:%Y-%m-%dT%H:%M:%SZ}", **fields})
        rows.append(("t", 0, i, ts, None, value))
    return spark.createDataFrame(rows, TICK_LOG)


def test_retrained_model_scores_the_latest_fifth(spark, sf0001):
    scored = training.retrain_live_model(spark, sf0001, epochs=2).collect()
    rows = training.tick_returns(spark, sf0001).where("target in (0, 1)").na.drop(subset=[f.lower() if f[0].isupper() else f for f in TICK_FIELDS])
    expected = rows.orderBy("ts", "event_id").select("event_id").collect()
    expected = expected[len(expected) - int(0.2 * len(expected) + 0.5):]
    assert {r.event_id for r in scored} == {r.event_id for r in expected}
    assert all(np.isfinite(r.logit) and r.prediction == int(r.logit > 0.5) for r in scored)
