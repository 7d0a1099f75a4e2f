"""Forward raw JSON payloads, landed as text files, onto the tick topic.

Each line of a landed file is one payload. Lines are forwarded unchanged
and without field checks, one message per line and with no key, as the
intake of the live pipeline. The sink is a broker topic when one is given,
else a Parquet folder with the message column; both are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.streaming.live import start_topic_sink


def landed_payloads(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("value"))


def forward_payloads(spark: SparkSession, landing_dir: str, checkpoint: str, path: str | None = None, topic: str | None = None, bootstrap: str | None = None, available_now: bool = True):
    """Start the forwarding query; returns the StreamingQuery."""
    messages = landed_payloads(spark, landing_dir)
    return start_topic_sink(messages, checkpoint, topic=topic, bootstrap=bootstrap, path=path, available_now=available_now)
