"""Resolve landed deliveries to one clean row per key.

Vendors deliver repeats and late corrections. Every resolution here is a
``groupBy`` on the natural key, so repeats collapse in the map-side partial
aggregate before the shuffle and a symbol with many repeated deliveries does
not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import nan_to_null

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def clean_scores(raw: DataFrame) -> DataFrame:
    """One row per (symbol, date) of model scores.

    NaN probabilities become NULL. Where a key still has several rows, the
    greatest ``pred_prob`` wins (NULL lowest), then the greatest ``close``.
    """
    scores = raw.select("symbol", "date", "close", nan_to_null("pred_prob").alias("pred_prob"))
    # Struct ordering compares field by field with NULL lowest.
    best = F.max(F.struct("pred_prob", "close")).alias("best")
    return (
        scores.groupBy("symbol", "date")
        .agg(best)
        .select("symbol", "date", F.col("best.close").alias("close"), F.col("best.pred_prob").alias("pred_prob"))
    )


TIE_BREAK = ["close", "adj_close", "open", "high", "low", "volume", "source"]


def resolve_bars(raw: DataFrame) -> DataFrame:
    """The winning delivery per (symbol, date) with a quarantine ``reason``.

    The latest ``ingested_at`` wins (a correction replaces the original); on a
    tie the greatest close wins, NULL lowest, then the other fields present.
    ``reason`` is NULL for a usable bar, else ``null_close`` (NULL or NaN) or
    ``nonpositive_close``. Only the columns of ``raw`` travel, so selecting
    fewer columns upstream prunes the scan.
    """
    carried = [c for c in TIE_BREAK if c in raw.columns]
    winner = F.max(F.struct("ingested_at", *carried)).alias("w")
    kept = raw.groupBy("symbol", "date").agg(winner)
    close = F.col("w.close")
    reason = (
        F.when(close.isNull() | F.isnan(close), F.lit("null_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
    )
    in_bar_order = [c for c in ("open", "high", "low", "close", "adj_close", "volume", "source") if c in carried]
    return kept.select(
        "symbol",
        "date",
        *[F.col(f"w.{c}").alias(c) for c in in_bar_order],
        F.col("w.ingested_at").alias("ingested_at"),
        reason.alias("reason"),
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """Usable bars, one per (symbol, date): close known and positive."""
    resolved = resolve_bars(raw)
    return resolved.where(F.col("reason").isNull()).select(*[c for c in BAR_COLUMNS if c in resolved.columns])


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Winning deliveries that cannot be used, with the reason."""
    return resolve_bars(raw).where(F.col("reason").isNotNull())


def fundamentals_asof(raw: DataFrame) -> DataFrame:
    """Latest known version of each (symbol, report_date) filing.

    The latest ``filed_at`` wins, then the greatest eps (NULL lowest).
    ``restated`` flags filings with more than one distinct ``filed_at``;
    ``currency`` is trimmed and upper-cased.
    """
    winner = F.max(
        F.struct("filed_at", "eps", "book_value_per_share", "shares_outstanding", "currency")
    ).alias("w")
    return (
        raw.groupBy("symbol", "report_date")
        .agg(winner, F.count_distinct("filed_at").alias("versions"))
        .select(
            "symbol",
            "report_date",
            F.col("w.filed_at").alias("filed_at"),
            F.col("w.eps").alias("eps"),
            F.col("w.book_value_per_share").alias("book_value_per_share"),
            F.col("w.shares_outstanding").alias("shares_outstanding"),
            F.upper(F.trim(F.col("w.currency"))).alias("currency"),
            (F.col("versions") > 1).alias("restated"),
        )
    )


def profile_bars(raw: DataFrame) -> DataFrame:
    """Per-symbol data-quality profile of raw bar deliveries.

    One aggregate per (symbol, date) also finds that day's winning delivery,
    so ``clean_days`` needs no second pass; a second aggregate rolls the
    days up per symbol on the same partitioning.
    """
    carried = [c for c in TIE_BREAK if c in raw.columns]
    full_row = F.struct(*raw.columns)
    per_day = raw.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(full_row).alias("distinct_rows"),
        F.count_if(F.col("close").isNull() | F.isnan("close")).alias("null_close"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.max(F.struct("ingested_at", *carried)).alias("w"),
    )
    kept = F.col("w.close")
    usable = kept.isNotNull() & ~F.isnan(kept) & (kept > 0)
    return per_day.groupBy("symbol").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.count_if(F.col("distinct_rows") > 1).alias("corrected_days"),
        F.sum("null_close").alias("null_close"),
        F.sum("nonpositive_close").alias("nonpositive_close"),
        F.sum("null_volume").alias("null_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(usable).alias("clean_days"),
    )
