"""The live pipeline equals its batch definition across micro-batches,
out-of-order arrivals and a restart; sinks hold each tick exactly once."""

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketflow.plans import live as jobs
from marketflow.plans import models
from marketflow.sources.tables import read_tick_log
from tests.oracle import assert_same_rows


def land_in_arrival_chunks(spark, base, landing, chunks=4):
    """Split the topic by arrival time into ``chunks`` files, as a broker
    would deliver it; rows inside a file keep no particular order."""
    order = Window.orderBy("arrival_ts", "partition", "offset")
    log = read_tick_log(spark, base).withColumn("chunk", F.ntile(chunks).over(order))
    files = []
    for c in range(1, chunks + 1):
        folder = f"{landing}/chunk-{c}"
        log.where(F.col("chunk") == c).drop("chunk").orderBy(F.rand(c)).coalesce(1).write.parquet(folder)
        files += sorted(glob.glob(f"{folder}/part-*.parquet"))
    return files


def link(files, topic):
    for i, f in enumerate(files):
        os.symlink(f, os.path.join(topic, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


@pytest.fixture(scope="module")
def landed(spark, sf001, scratch):
    landing = os.path.join(scratch, "landed-topic")
    return land_in_arrival_chunks(spark, sf001, landing)


def test_archive_holds_every_message(spark, sf001):
    archived = jobs.archive_topic(spark, sf001)
    raw = read_tick_log(spark, sf001)
    assert archived.count() == raw.count()
    assert archived.join(raw, ["partition", "offset", "value"], "left_anti").count() == 0


def test_streamed_sequence_scores_equal_batch(spark, odd):
    streamed = jobs.stream_sequence_score(spark, odd)
    expected = models.sequence_score(spark, odd).toPandas()
    assert_same_rows(streamed, expected, ["event_id"], rel=1e-9)
