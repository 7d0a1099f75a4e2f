"""Tick messages: decoding, de-duplication and per-symbol event order.

Decoding is stateless, so the same functions serve batch and streaming
plans. The ordered operators (previous tick, trailing sequences) are the
batch definitions; they avoid one task per symbol: ticks are ordered inside
(symbol, hour) buckets, and what crosses a bucket boundary (the previous
close, the last few values) comes from small per-bucket tables, so a symbol
that holds a large share of all ticks is spread over many tasks and the tick
table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.functions.columns import utc_date
from marketflow.schemas import TICK_FIELDS

# Declared message schema: the sender's fields in order, plus the optional label.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in TICK_FIELDS]
    + [T.StructField("target", T.IntegerType())]
)

# Feature columns of a decoded tick (lower-case names for the message fields).
FEATURE_COLUMNS = {f: f.lower() if f in ("Open", "High", "Low", "Close", "Volume") else f for f in TICK_FIELDS}

_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_tick_time(s: Column) -> Column:
    """UTC instant of 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z' or 'YYYY-MM-DD HH:MM:SS'.

    The text is normalised to the first form with six fraction digits and
    parsed with an explicit zero offset, so the session time zone never
    matters. Anything else, or an impossible date, gives NULL.
    """
    frac = F.regexp_extract(s, r"\.(\d{1,6})Z$", 1)
    norm = F.concat(
        F.substring(s, 1, 10),
        F.lit("T"),
        F.substring(s, 12, 8),
        F.lit("."),
        F.rpad(frac, 6, "0"),
        F.lit("Z"),
    )
    shaped = s.rlike(_ISO_Z) | s.rlike(_PLAIN)
    return F.when(shaped, F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a generated column: filters and columns that use it don't repeat its computation."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def decode_messages(log: DataFrame) -> DataFrame:
    """Parse every message and classify it: ``reason`` is NULL when usable.

    Reasons, in order: ``bad_json`` (not a JSON object, or no integer
    event_id), ``bad_symbol`` (empty after trimming), ``bad_timestamp``,
    ``bad_close`` (missing, null, quoted, not finite or not > 0). Fields that fail to
    convert read as NULL, so one bad field never hides the others.
    """
    # As the only element of an array, so text after the object or a second object shows.
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    found = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(MESSAGE_SCHEMA), options)
    parsed = _computed_once(log.select("partition", "offset", "arrival_ts", "value"), "found", found)
    parsed = parsed.withColumn("m", F.when(F.size("found") == 1, F.get("found", F.lit(0))))
    parsed = _computed_once(parsed, "ts", parse_tick_time(F.col("m.timestamp")))
    symbol = F.upper(F.trim(F.col("m.symbol")))
    close = F.col("m.Close")
    reason = (
        F.when(F.col("m.event_id").isNull(), F.lit("bad_json"))
        .when(F.coalesce(F.length(symbol), F.lit(0)) == 0, F.lit("bad_symbol"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(close.isNull() | F.isnan(close) | ~((close > 0) & (close < float("inf"))), F.lit("bad_close"))
    )
    return parsed.select(
        "partition",
        "offset",
        "arrival_ts",
        "value",
        F.col("m.event_id").alias("event_id"),
        symbol.alias("symbol"),
        "ts",
        *[F.col(f"m.{f}").alias(c) for f, c in FEATURE_COLUMNS.items()],
        F.col("m.target").alias("target"),
        reason.alias("reason"),
    )


DECODED_COLUMNS = ["partition", "offset", "arrival_ts", "event_id", "symbol", "ts", *FEATURE_COLUMNS.values(), "target"]


def valid_ticks(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected_ticks(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def dedupe_ticks(valid: DataFrame) -> DataFrame:
    """One row per event_id: the earliest-arriving copy and the copy count.

    Copies are re-sends of the same message; the earliest arrival wins, then
    the lowest partition and offset. The aggregate is partial map-side.
    """
    payload = [c for c in DECODED_COLUMNS if c not in ("arrival_ts", "partition", "offset", "event_id")]
    first = F.min(F.struct("arrival_ts", "partition", "offset", *payload)).alias("f")
    return valid.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "event_id", *[F.col(f"f.{c}").alias(c) for c in payload], "copies"
    )


def minute_bars(events: DataFrame, keys: Sequence[str] = ("symbol",), minute: Column | None = None) -> DataFrame:
    """Open, high, low, close, volume and tick count per series and clock minute.

    ``events`` holds each tick once. Missing fields are skipped; the order is
    that of (ts, event_id). ``minute`` replaces the grouping by clock minute.
    """
    minute = F.date_trunc("minute", "ts") if minute is None else minute
    order = F.struct("ts", "event_id")
    opened = F.when(F.col("open").isNotNull(), order)
    return events.groupBy(*keys, minute.alias("minute")).agg(
        F.min_by("open", opened).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", order).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("ticks"))


def _hour(ts: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts))


def tick_returns(ticks: DataFrame, keys: Sequence[str] = ("symbol",), bucket: Column | None = None) -> DataFrame:
    """``return`` against the series' previous tick by (ts, event_id); 0 for the first.

    Ticks are ordered inside (symbol, hour) buckets, one shuffle of the tick
    table. The first tick of a bucket takes the last close of the symbol's
    previous non-empty bucket from a small per-bucket table, built with a
    map-side partial aggregate and joined on the same bucket key.
    """
    bucket = _hour() if bucket is None else bucket
    order = F.struct("ts", "event_id")
    rows = ticks.withColumn("_bucket", bucket)
    last = rows.groupBy(*keys, "_bucket").agg(F.max_by("close", order).alias("_last"))
    carry = last.select(
        *keys, "_bucket", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts", "event_id")
    prev = F.coalesce(F.lag("close").over(within), F.col("_carry"))
    ret = F.coalesce(F.try_divide(F.col("close"), prev) - F.lit(1.0), F.lit(0.0))
    return rows.join(carry, [*keys, "_bucket"]).withColumn("return", ret).drop("_bucket", "_carry")


def _last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when there are fewer)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def trailing_sequences(
    rows: DataFrame,
    value: str,
    steps: int = 20,
    keys: Sequence[str] = ("symbol",),
    bucket: Column | None = None,
) -> DataFrame:
    """For each row, the latest ``steps`` values of its series up to and
    including it, oldest first, with their count ``n_steps``.

    Rows are ordered inside (symbol, hour) buckets (one shuffle of the
    table). Each bucket contributes its last ``steps - 1`` values (a top-k
    trimmed before its shuffle); a bucket's halo is the last ``steps - 1``
    values of the preceding buckets, gathered from at most ``steps - 1``
    non-empty buckets. Every list stays bounded by ``steps``.
    """
    bucket = _hour() if bucket is None else bucket
    halo_n = steps - 1
    item = F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id"), F.col(value).alias("v"))
    data = rows.withColumn("_bucket", bucket).withColumn("_item", item)

    latest_first = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("ts"), F.desc("event_id"))
    tails = (
        data.withColumn("_r", F.row_number().over(latest_first))
        .where(F.col("_r") <= halo_n)
        .groupBy(*keys, "_bucket")
        .agg(F.collect_list("_item").alias("_tail"))
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-halo_n, -1)
    halos = tails.select(
        *keys,
        "_bucket",
        _last_n(F.array_sort(F.flatten(F.collect_list("_tail").over(earlier))), halo_n).alias("_halo"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts", "event_id").rowsBetween(-halo_n, 0)
    own = F.collect_list("_item").over(within)
    joined = data.join(halos, [*keys, "_bucket"]).withColumn("_own", own)
    merged = F.array_sort(F.concat(F.coalesce(F.col("_halo"), F.array().cast(joined.schema["_own"].dataType)), F.col("_own")))
    seq = _last_n(merged, steps)
    return (
        joined.withColumn("x", F.transform(seq, lambda e: e["v"]))
        .withColumn("n_steps", F.size("x").cast("int"))
        .drop("_bucket", "_item", "_halo", "_own")
    )


def feature_vector(rows: DataFrame, feature_names: Sequence[str]) -> Column:
    """The model inputs named by ``feature_names``, in that order, as floats.

    Message field names map to decoded columns; ``return`` is the tick return.
    """
    cols = [F.col(FEATURE_COLUMNS.get(name, name)) for name in feature_names]
    return F.array(*cols).cast("array<float>")


def late_ticks(valid: DataFrame, delays: Sequence[int]) -> DataFrame:
    """How many messages a stream would drop as too late, per watermark delay in seconds and UTC day of arrival.

    A message's lag is the newest event time among all messages before it,
    in order of (arrival_ts, partition, offset), minus its own; 0 at least.
    ``max_lag`` is the greatest lag of the day. Messages are put in order
    within a minute of arrival; from earlier minutes only the newest event
    time is needed.
    """
    rows = valid.select("arrival_ts", "partition", "offset", F.unix_micros("ts").alias("us"), F.date_trunc("minute", "arrival_ts").alias("minute"))
    newest = rows.groupBy("minute").agg(F.max("us").alias("newest"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    known = newest.select("minute", F.max("newest").over(earlier).alias("known"))
    before = Window.partitionBy("minute").orderBy("arrival_ts", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips the NULLs of the first minute and of a minute's first message.
    lag = F.greatest(F.greatest(F.max("us").over(before), "known") - F.col("us"), F.lit(0)) / 1e6
    daily = rows.join(known, "minute").select(utc_date("arrival_ts").alias("date"), lag.alias("lag")).groupBy("date").agg(
        F.count("*").alias("messages"), F.max("lag").alias("max_lag"), *[F.count_if(F.col("lag") > d).alias(f"late_{d}") for d in delays])
    per_delay = F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.col(f"late_{d}").alias("late")) for d in delays])
    return daily.select("date", "messages", "max_lag", F.inline(per_delay)).select("delay_seconds", "date", "messages", "late", "max_lag")
