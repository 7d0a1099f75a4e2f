"""Declared schemas of the landed tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("pred_prob", T.DoubleType()),
])

FUNDAMENTALS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("book_value_per_share", T.DoubleType()),
    T.StructField("shares_outstanding", T.LongType()),
    T.StructField("currency", T.StringType()),
])

ARTICLE = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("content", T.StringType()),
])

NEWS_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
])

TICK_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

MODEL_SPECS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("arch", T.StringType()),
    T.StructField("input_size", T.IntegerType()),
    T.StructField("hidden_size", T.IntegerType()),
    T.StructField("num_layers", T.IntegerType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("bidirectional", T.BooleanType()),
    T.StructField("lookback", T.IntegerType()),
    T.StructField("output", T.StringType()),
    T.StructField("cutoff", T.DoubleType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

# Models saved by training runs: the same columns and the run.
RUN_SPECS = T.StructType([*MODEL_SPECS.fields, T.StructField("run_id", T.StringType())])

MODEL_TENSORS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

# The numeric fields of a tick message, in the order senders write them.
TICK_FIELDS = [
    "Open", "High", "Low", "Close", "Volume", "sma_5", "sma_20", "ema_12",
    "ema_26", "rsi_14", "macd", "bb_width", "atr_14", "obv_z",
]

TABLES = {
    "bars": BARS,
    "model_scores": MODEL_SCORES,
    "fundamentals": FUNDAMENTALS,
    "news_fetches": NEWS_FETCHES,
    "tick_log": TICK_LOG,
    "lexicon": LEXICON,
    "model_specs": MODEL_SPECS,
    "model_tensors": MODEL_TENSORS,
    "run_specs": RUN_SPECS,
    "run_tensors": MODEL_TENSORS,
}
