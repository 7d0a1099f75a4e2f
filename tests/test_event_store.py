"""Made-up ticks in every order: the stored events equal the batch result after each micro-batch."""

import json
import random
from datetime import datetime, timedelta

import pytest

from marketflow.models.weights import Model
from marketflow.operators import ticks
from marketflow.plans import live
from marketflow.schemas import TICK_LOG
from marketflow.streaming.live import start_file_sink

START = datetime(2024, 12, 2, 15)


def message(offset, event, symbol, happened, arrived, close):
    value = json.dumps({"event_id": event, "symbol": symbol, "Close": close, "timestamp": f"{happened:%Y-%m-%dT%H:%M:%SZ}"})
    return ("t", 0, offset, arrived, None, value)


def batch_result(spark, messages):
    rows = spark.createDataFrame(messages, TICK_LOG)
    found = ticks.tick_returns(ticks.dedupe_ticks(ticks.valid_ticks(ticks.decode_messages(rows))))
    return {r.event_id: (r.symbol, r.ts, r.close, r.copies, round(r["return"], 12)) for r in found.collect()}


def stored(store, spark):
    rows = store.events(spark).collect()
    found = {r.event_id: (r.symbol, r.ts, r.close, r.copies, round(r["return"], 12)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def batches():
    """Six batches of two symbols over ten days: hours and days late, from the future, sent again, and a quiet week."""
    made = random.Random(5)
    happened = [START + timedelta(days=made.choice([0, 0, 1, 9]), minutes=made.randrange(90)) for _ in range(60)]
    events = [(i, made.choice(["AAAA", "AAAA", "BBBB"]), ts, made.randrange(50, 150) / 4) for i, ts in enumerate(happened)]
    events.append((60, "AAAA", datetime(2099, 1, 1), 5.0))
    sent = events + made.sample(events, 15)
    made.shuffle(sent)
    messages = [message(k, i, symbol, ts, START + timedelta(minutes=k), close) for k, (i, symbol, ts, close) in enumerate(sent)]
    messages[7] = (*messages[7][:5], "{broken")
    return [messages[k : k + 13] for k in range(0, len(messages), 13)]


def test_any_order_gives_the_batch_result(spark, scratch, batches):
    store = live.event_store(spark, f"{scratch}/any-order")
    store.open(spark)
    seen = []
    for number, messages in enumerate(batches):
        seen += messages
        store.merge(spark.createDataFrame(messages, TICK_LOG), number)
        assert stored(store, spark) == batch_result(spark, seen)
    assert [(r.offset, r.reason) for r in store.quarantine(spark).collect()] == [(7, "bad_json")]


def test_a_repeated_batch_changes_nothing(spark, scratch, batches):
    class Lost(Exception):
        pass

    def fail(held):
        raise Lost

    path = f"{scratch}/repeated-batch"
    store, broken = live.event_store(spark, path), live.event_store(spark, path)
    broken.derive = fail
    store.open(spark)
    for number, messages in enumerate(batches[:3]):
        rows = spark.createDataFrame(messages, TICK_LOG)
        with pytest.raises(Lost):
            broken.merge(rows, number)
        store.merge(rows, number)
        store.merge(rows, number)
    assert stored(store, spark) == batch_result(spark, [m for messages in batches[:3] for m in messages])
    assert store.quarantine(spark).count() == 1


def test_late_tick_after_restart(spark, scratch):
    """One tick comes ten hours late, in the second run."""
    topic = f"{scratch}/topic-late"
    arrivals = [(1, 0, 0), (2, 2, 2), (3, 12, 1), (4, 13, 13)]
    rows = [message(k, event, "AAAA", START + timedelta(hours=happened), START + timedelta(hours=arrived), 10.0 + event)
            for k, (event, arrived, happened) in enumerate(arrivals)]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, TICK_LOG).coalesce(1).write.mode("append").parquet(topic)
        store = live.run_events(spark, topic, live.event_store(spark, f"{scratch}/events-late"), glob=None, max_files=1)
    assert stored(store, spark) == batch_result(spark, rows)


def test_no_tick_gives_an_empty_table(spark, scratch):
    store = live.event_store(spark, f"{scratch}/no-ticks")
    store.open(spark)
    store.merge(spark.createDataFrame([], TICK_LOG), 0)
    assert store.events(spark).count() == 0


def test_events_as_a_stream_leave_out_replaced_versions(spark, scratch, batches):
    store = live.event_store(spark, f"{scratch}/as-stream")
    store.open(spark)
    for number, messages in enumerate(batches[:3]):
        store.merge(spark.createDataFrame(messages, TICK_LOG), number)
    store.merge(spark.createDataFrame(batches[2], TICK_LOG), 2)
    sink = f"{scratch}/as-stream-sink"
    start_file_sink(store.events(spark, stream=True), "parquet", sink, f"{sink}-checkpoint").awaitTermination()
    found = spark.read.schema(store.schema).parquet(sink)
    assert sorted(map(str, found.collect())) == sorted(map(str, store.events(spark).collect()))


def test_no_usable_message_gives_an_empty_topic(spark, scratch):
    """The broken message is made up for the test."""
    broken = spark.createDataFrame([("t", 0, 0, START, None, "{broken")], TICK_LOG)
    broken.write.parquet(f"{scratch}/unusable/tick_log.parquet")
    messages = live.write_topic(spark, f"{scratch}/unusable")
    assert messages.columns == ["key", "value"] and messages.count() == 0


def test_scored_sequences_are_not_kept(spark, scratch):
    model = Model("c", "gru_attention_classifier", 1, 4, 1, ["Close"], {})
    scored, plain = (live.event_store(spark, f"{scratch}/kept", model, score, steps=20) for score in (True, False))
    assert "x" in plain.schema.names and "x" not in scored.schema.names
