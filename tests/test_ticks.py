"""Tick decoding and the streamed return on messages built here.

The tick messages below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from marketflow.models.weights import Model
from marketflow.operators import ticks
from marketflow.plans import live as jobs
from marketflow.schemas import TICK_LOG

FEATURES = ["Open", "High", "Low", "Close", "Volume", "sma_5", "sma_20", "ema_12", "ema_26", "rsi_14", "macd", "bb_width", "atr_14", "obv_z", "return"]


def message(event_id, symbol, ts, close, **extra):
    body = {"event_id": event_id, "symbol": symbol, "timestamp": ts, "Close": close}
    body.update(extra)
    return json.dumps(body)


def log_frame(spark, values, start_offset=0, arrival=dt.datetime(2024, 12, 2, 15)):
    rows = [
        ("stock_topic", 0, start_offset + i, arrival + dt.timedelta(seconds=i), None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TICK_LOG)


def test_reject_reasons(spark):
    values = [
        message(1, " qxrt ", "2024-12-02T14:30:00.5Z", 10.0),
        message(2, "QXRT", "2024-12-02 14:30:01", 10.5, target=1),
        '{"event_id": 3, "symbol": "QX',
        message(4.5, "QXRT", "2024-12-02T14:30:02Z", 11.0),
        message("5", "QXRT", "2024-12-02T14:30:02Z", 11.0),
        message(6, "   ", "2024-12-02T14:30:02Z", 11.0),
        message(7, "QXRT", "2024-02-30T14:30:02Z", 11.0),
        message(8, "QXRT", "02/12/2024 14:30", 11.0),
        message(9, "QXRT", "2024-12-02T14:30:03Z", "11.0"),
        message(10, "QXRT", "2024-12-02T14:30:03Z", 0),
        message(11, "QXRT", "2024-12-02T14:30:03Z", None),
        json.dumps({"event_id": 12, "symbol": "QXRT", "timestamp": "2024-12-02T14:30:04Z"}),
        "[1, 2, 3]",
    ]
    decoded = ticks.decode_messages(log_frame(spark, values))
    got = {r.offset: r.reason for r in decoded.select("offset", "reason").collect()}
    assert got == {
        0: None, 1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_symbol",
        6: "bad_timestamp", 7: "bad_timestamp", 8: "bad_close", 9: "bad_close", 10: "bad_close",
        11: "bad_close", 12: "bad_json",
    }
    valid = {r.event_id: r for r in ticks.valid_ticks(decoded).collect()}
    assert valid[1].symbol == "QXRT" and valid[1].ts == dt.datetime(2024, 12, 2, 14, 30, 0, 500000)
    assert valid[2].ts == dt.datetime(2024, 12, 2, 14, 30, 1) and valid[2].target == 1


def land(frame, landing, topic, name):
    """Write one micro-batch worth of messages and place its file in the topic folder."""
    frame.coalesce(1).write.parquet(os.path.join(landing, name))
    part = next(f for f in os.listdir(os.path.join(landing, name)) if f.endswith(".parquet"))
    os.symlink(os.path.join(landing, name, part), os.path.join(topic, f"{name}.parquet"))


def test_malformed_messages_are_rejected(spark):
    """Deliberately corrupted messages: bare and quoted non-numbers, single quotes, trailing text, two objects."""
    good = message(1, "QXRT", "2024-12-02T14:30:00Z", 10.0)
    bad = [
        good.replace("10.0", "NaN"), good.replace("10.0", "Infinity"), good.replace("10.0", '"NaN"'),
        good.replace("10.0", '"Infinity"'), good.replace('"', "'"), good + " tail", good + good, good + "," + good,
    ]
    decoded = ticks.decode_messages(log_frame(spark, [good, *bad]))
    assert ticks.valid_ticks(decoded).count() == 1
    assert ticks.rejected_ticks(decoded).count() == len(bad)


def test_topic_of_one_file_or_many_reads_alike(spark, sf0001, scratch):
    table = spark.read.parquet(os.path.join(sf0001, "tick_log.parquet")).limit(300)
    folder = os.path.join(scratch, "topic-of-many-files")
    table.repartition(3).write.parquet(os.path.join(folder, "tick_log.parquet"))
    out = jobs.run_decoder(spark, folder, os.path.join(scratch, "decoded-many"))
    assert spark.read.parquet(out).count() == 300


def test_each_message_is_parsed_once(spark, sf0001):
    valid = ticks.valid_ticks(ticks.decode_messages(spark.read.parquet(os.path.join(sf0001, "tick_log.parquet"))))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
