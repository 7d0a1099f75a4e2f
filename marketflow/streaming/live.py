"""Live tick pipeline on Structured Streaming: sources, scoring and sinks.

    topic -> decode -> ordered events -> score -> prediction log

* Decoding is stateless (:func:`marketflow.operators.ticks.decode_messages`).
* :class:`marketflow.streaming.store.EventStore` keeps the ordered events. It
  takes ticks in any order and at any delay.
* Scoring is a pandas UDF with broadcast weights.
* File sinks are exactly-once through their metadata log and checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.functions.columns import utc_date
from marketflow.models import scoring
from marketflow.models.published import PublishedModels
from marketflow.models.weights import Model
from marketflow.operators import ticks
from marketflow.schemas import TICK_FIELDS, TICK_LOG

# ------------------------------------------------------------------ sources


def read_topic(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick topic as a stream of (topic, partition, offset, arrival_ts,
    msg_key, value), from Parquet files landed in ``folder``.

    :func:`read_broker_topic` gives the same columns from a broker; the rest
    of the pipeline does not change.
    """
    reader = spark.readStream.schema(TICK_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_broker_topic(spark: SparkSession, bootstrap: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The tick topic from a Kafka-protocol broker, in the landed columns.

    Needs Spark's Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


# ------------------------------------------------------------------ scoring


def with_sequence_scores(events: DataFrame, model: Model, spark: SparkSession) -> DataFrame:
    """Add logit, prob and prediction from each tick's trailing sequence ``x``."""
    score = scoring.sequence_classifier_udf(spark, model)
    return events.withColumn("s", score(F.col("x"))).select("*", "s.logit", "s.prob", "s.prediction").drop("s")


def with_scores(events: DataFrame, model: Model, spark: SparkSession) -> DataFrame:
    """Add logit, prob and the live 0/1 prediction from the model's inputs."""
    score = scoring.classifier_udf(spark, model)
    feats = ticks.feature_vector(events, model.feature_names)
    return events.withColumn("s", score(feats)).select("*", "s.logit", "s.prob", "s.prediction").drop("s")


def with_live_scores(events: DataFrame, published: PublishedModels, ticks_held: DataFrame | None = None) -> DataFrame:
    """Add model_id, logit, prob and prediction by the model that was live when each tick arrived.

    Ticks that arrived before any model was live, or lack an input, have NULL scores.
    The models are looked up by the arrival times in ``ticks_held``, the ticks that
    ``events`` are computed from, if given: that spares computing the events for it.
    """
    spark, arrived = events.sparkSession, F.unix_micros("arrival_ts")
    first, last = (events if ticks_held is None else ticks_held).agg(F.min(arrived), F.max(arrived)).first()
    live = published.live_between(spark, first, last) if first is not None else []
    name, scores = F.lit(None).cast("string"), []
    for version in live:
        mine = (arrived >= version.begin) & (F.lit(True) if version.end is None else arrived < version.end)
        name = F.when(mine, version.model.model_id).otherwise(name)
        inputs = F.when(mine, ticks.feature_vector(events, version.model.feature_names))
        scores.append(scoring.classifier_udf(spark, version.model)(inputs))
    scored = events.select("*", name.alias("model_id"), *[score.alias(f"_s{i}") for i, score in enumerate(scores)])
    return scored.select(
        *events.columns, "model_id",
        *[F.coalesce(F.lit(None).cast(kind), *[F.col(f"_s{i}.{c}") for i in range(len(scores))]).alias(c)
          for c, kind in (("logit", "double"), ("prob", "double"), ("prediction", "int"))])


def closed_minute_bars(valid: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Minute bars of a stream of valid ticks, each emitted once and never revised.

    A bar comes when the newest tick is ``delay`` past its minute. Ticks later
    than that are not in it; the event store has the bars with every tick.
    """
    once = valid.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["event_id"])
    bars = ticks.minute_bars(once, minute=F.window("ts", "1 minute"))
    return bars.select("symbol", F.col("minute.start").alias("minute"), *[c for c in bars.columns if c not in ("symbol", "minute")])


# -------------------------------------------------------------------- sinks


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries with ``n`` shuffle partitions (default: the
    cluster's parallelism).

    Micro-batches are small and not resized while they run. A stateful query
    also fixes its partition count when it first starts. Each query runs on
    its own copy of the session settings, so the session's value is restored
    right after start.
    """
    n = n or spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n)}):
        yield n


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Run the block with other values of some session settings."""
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def start_file_sink(df: DataFrame, fmt: str, path: str, checkpoint: str, partition_by: Sequence[str] = (), options: dict | None = None, available_now: bool = True):
    """An exactly-once file sink (append) with its own checkpoint."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def start_console_log(scored: DataFrame, rows: int = 20):
    """Print each micro-batch of scored ticks (operators watching a run)."""
    return scored.writeStream.format("console").option("numRows", rows).option("truncate", "false").start()


def decoded_frame(raw: DataFrame) -> DataFrame:
    """Decoded messages with ``status`` valid/rejected, for one partitioned sink."""
    d = ticks.decode_messages(raw)
    return d.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected")).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )


PREDICTION_LOG_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("return", T.DoubleType()),
    T.StructField("logit", T.DoubleType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])


def archive_frame(raw: DataFrame) -> DataFrame:
    """Every raw message with its UTC arrival date, value unchanged."""
    return raw.select("partition", "offset", "arrival_ts", "value", utc_date("arrival_ts").alias("arrival_date"))


def topic_messages(events: DataFrame) -> DataFrame:
    """JSON messages keyed by symbol: event_id, symbol, ISO-8601 UTC timestamp,
    the 14 message fields, target and return; NULLs written, never omitted."""
    fields = [F.col(ticks.FEATURE_COLUMNS[f]).alias(f) for f in TICK_FIELDS]
    body = F.struct("event_id", "symbol", F.col("ts").alias("timestamp"), *fields, "target", "return")
    value = F.to_json(
        body,
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return events.select(F.col("symbol").alias("key"), value.alias("value"))


def start_topic_sink(messages: DataFrame, checkpoint: str, topic: str | None = None, bootstrap: str | None = None, path: str | None = None, available_now: bool = True):
    """Publish (key, value) messages: to a broker topic when one is given,
    otherwise to a Parquet folder with the same columns. At-least-once."""
    if bootstrap and topic:
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
    if path is None:
        raise ValueError("give a broker topic or a folder")
    return start_file_sink(messages, "parquet", path, checkpoint, available_now=available_now)
