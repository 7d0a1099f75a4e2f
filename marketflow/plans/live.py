"""Streaming jobs over the tick topic, run as bounded replays of the landed
topic table. Each run writes under its own folder in the shared checkpoint
root: sink tables and their checkpoints side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.models.published import PublishedModels
from marketflow.models.weights import Model
from marketflow.operators import ticks
from marketflow.plans.models import LIVE_CLASSIFIER, load
from marketflow.plans.ticks import TICK_STEPS
from marketflow.session import new_run_dir
from marketflow.streaming import live
from marketflow.streaming.store import EventStore

TOPIC_FILE = "tick_log.parquet"


def _topic(spark: SparkSession, folder: str, glob: str | None, max_files: int | None = None):
    """The topic table, whether it is one file or a folder of part files."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{glob}") if glob else None
    if table is not None:
        store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(table) and store.getFileStatus(table).isDirectory():
            return live.read_topic(spark, f"{folder}/{glob}", None, max_files)
    return live.read_topic(spark, folder, glob, max_files)


def run_decoder(spark: SparkSession, folder: str, out: str, glob: str | None = TOPIC_FILE) -> str:
    """Decode the topic into one table partitioned by status (valid / rejected)."""
    q = live.start_file_sink(
        live.decoded_frame(_topic(spark, folder, glob)), "parquet", f"{out}/decoded", f"{out}/_checkpoints/decoded", ["status"]
    )
    q.awaitTermination()
    return f"{out}/decoded"


EVENT = ", ".join([
    "event_id long, symbol string, ts timestamp", *[f"{c} double" for c in ticks.FEATURE_COLUMNS.values()],
    "target int, arrival_ts timestamp, partition int, offset long, copies long, `return` double",
])


def event_store(
    spark: SparkSession, out: str, model: Model | None = None, score: bool = True, steps: int = 0, log: bool = False,
    published: PublishedModels | None = None,
) -> EventStore:
    """The table of ordered events with their returns, kept in ``out``.

    With ``steps`` each event has the model's inputs of the latest ``steps``
    ticks in ``x``. With a ``model`` and ``score`` it is scored, over that
    sequence, which is then not kept, or else as a single step. With ``published`` models each event is
    scored by the one that was live when it arrived. ``log`` adds the CSV
    prediction log.
    """

    def derive(held: DataFrame) -> DataFrame:
        events = ticks.tick_returns(held, bucket=F.col("cell"))
        if steps:
            inputs = events.withColumn("features", ticks.feature_vector(events, model.feature_names))
            events = ticks.trailing_sequences(inputs, "features", steps, bucket=F.col("cell"))
        if published:
            return live.with_live_scores(events, published, held)
        if not (model and score):
            return events
        return live.with_sequence_scores(events, model, held.sparkSession) if steps else live.with_scores(events, model, held.sparkSession)

    columns = EVENT + (", n_steps int" if steps else "") + (", x array<array<float>>" if steps and not (model and score) else "")
    columns += ", model_id string" if published else ""
    columns += ", logit double, prob double, prediction int" if published or model and score else ""
    log_format = ("csv", live.PREDICTION_LOG_OPTIONS) if log else None
    # A changed tick changes the next return, and a sequence holds the returns of all its steps.
    return EventStore(out, derive, T.StructType.fromDDL(columns), max(steps, 1), log_format, live.PREDICTION_LOG_SCHEMA)


def run_events(spark: SparkSession, folder: str, store: EventStore, glob: str | None = TOPIC_FILE, max_files: int | None = None) -> EventStore:
    """Bring ``store`` up to date with everything landed in ``folder``."""
    with live.state_partitions(spark):
        query = store.start(_topic(spark, folder, glob, max_files))
    query.awaitTermination()
    return store


# ------------------------------------------------------------ registered jobs


def decode_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid decoded messages of the topic (rejects are in the same table)."""
    path = run_decoder(spark, base, new_run_dir(spark, "decode_ticks"))
    d = spark.read.parquet(path).where(F.col("status") == "valid")
    return d.select(*ticks.DECODED_COLUMNS)


def tick_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined messages of the topic with the reason each was refused."""
    path = run_decoder(spark, base, new_run_dir(spark, "tick_rejects"))
    d = spark.read.parquet(path).where(F.col("status") == "rejected")
    return d.select("partition", "offset", "value", "reason")


def stream_features(spark: SparkSession, base: str) -> DataFrame:
    """Every valid message passed through with a return of 0 (no history)."""
    out = new_run_dir(spark, "stream_features")
    valid = ticks.valid_ticks(ticks.decode_messages(_topic(spark, base, TOPIC_FILE)))
    rows = valid.select("partition", "offset", "event_id", "symbol", "close", F.lit(0.0).alias("return"))
    live.start_file_sink(rows, "parquet", f"{out}/features", f"{out}/_checkpoints/features").awaitTermination()
    return spark.read.parquet(f"{out}/features")


def _events(spark: SparkSession, base: str, job: str, score: bool, steps: int = 0, log: bool = False) -> EventStore:
    """The job's events; the model tables are read only for scores and sequences."""
    model = load(spark, base, LIVE_CLASSIFIER) if score or steps else None
    return run_events(spark, base, event_store(spark, new_run_dir(spark, job), model, score, steps, log))


def dedupe_ticks(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base, "dedupe_ticks", False).events(spark).select("event_id", "symbol", "ts", "close", "copies")


def stream_returns(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base, "stream_returns", False).events(spark).select("event_id", "symbol", "ts", "close", "return")


def stream_minute_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars from the events that the stream keeps up to date.

    The stream removes copies and holds each event once across restarts; the
    bars are an aggregate of its table, so they may be rebuilt at any time.
    """
    return ticks.minute_bars(_events(spark, base, "stream_minute_bars", False).events(spark))


def run_closed_bars(spark: SparkSession, folder: str, out: str, glob: str | None = TOPIC_FILE, max_files: int | None = None) -> str:
    valid = ticks.valid_ticks(ticks.decode_messages(_topic(spark, folder, glob, max_files)))
    with live.state_partitions(spark):
        query = live.start_file_sink(live.closed_minute_bars(valid), "parquet", f"{out}/bars", f"{out}/_checkpoints/bars")
    query.awaitTermination()
    return f"{out}/bars"


def closed_minute_bars(spark: SparkSession, base: str) -> DataFrame:
    """Minute bars that will not change any more, for consumers that cannot take revisions."""
    return spark.read.parquet(run_closed_bars(spark, base, new_run_dir(spark, "closed_minute_bars")))


def stream_sequences(spark: SparkSession, base: str) -> DataFrame:
    store = _events(spark, base, "stream_sequences", False, TICK_STEPS)
    return store.events(spark).select("event_id", "symbol", "n_steps", "x")


def stream_score(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base, "stream_score", True).events(spark).select("event_id", "symbol", "logit", "prob", "prediction")


def stream_sequence_score(spark: SparkSession, base: str) -> DataFrame:
    """Streamed ticks, each scored over its trailing 20-step sequence."""
    store = _events(spark, base, "stream_sequence_score", True, TICK_STEPS)
    return store.events(spark).select("event_id", "symbol", "n_steps", "logit", "prob", "prediction")


def live_scoring(spark: SparkSession, base: str) -> DataFrame:
    """The live job: topic to scored ticks in a CSV log, with unusable messages in quarantine, as one query."""
    return _events(spark, base, "live_scoring", True, log=True).published(spark)


def append_predictions(spark: SparkSession, base: str) -> DataFrame:
    return live_scoring(spark, base).select("event_id", "symbol", "prob", "prediction")


def archive_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every raw message landed in Parquet partitioned by arrival date."""
    out = new_run_dir(spark, "archive_topic")
    raw = _topic(spark, base, TOPIC_FILE)
    live.start_file_sink(
        live.archive_frame(raw), "parquet", f"{out}/archive", f"{out}/_checkpoints/archive", ["arrival_date"]
    ).awaitTermination()
    return spark.read.parquet(f"{out}/archive").select("partition", "offset", "arrival_ts", "value", "arrival_date")


def write_topic(spark: SparkSession, base: str) -> DataFrame:
    """Feature messages keyed by symbol, published to a (file-backed) topic."""
    out = new_run_dir(spark, "write_topic")
    store = run_events(spark, base, event_store(spark, out))
    messages = live.topic_messages(store.events(spark, stream=True))
    live.start_topic_sink(messages, f"{out}/_checkpoints/topic", path=f"{out}/topic").awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{out}/topic")
