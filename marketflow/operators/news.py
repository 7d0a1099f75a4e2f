"""News search responses: unnesting, de-duplication, dates, text and ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARTICLE_FIELDS = ["title", "description", "url", "published_at", "source_name"]


def scan_news(fetches: DataFrame) -> DataFrame:
    """One row per returned article of each successful fetch, numbered from 1.

    ``posexplode`` runs inside the scan's stage, so no shuffle is needed; a
    repeated article inside one list stays as separate rows.
    """
    ok = fetches.where(F.col("status") == "ok")
    # Field-wise projections (articles.title, ...) let the scan read only
    # these nested fields; the long article bodies are never loaded.
    fields = F.arrays_zip(*[F.col(f"articles.{f}").alias(f) for f in ARTICLE_FIELDS])
    exploded = ok.select("fetch_id", "symbol", "lang", "fetched_at", F.posexplode(fields).alias("pos0", "a"))
    return exploded.select(
        "fetch_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "symbol",
        "lang",
        "fetched_at",
        *[F.col(f"a.{f}").alias(f) for f in ARTICLE_FIELDS],
    )


def dedupe_articles(scanned: DataFrame) -> DataFrame:
    """One row per (symbol, url): the copy from the latest fetch.

    Latest ``fetched_at`` wins, then the greatest ``fetch_id``, then the
    lowest position. The aggregate is partial before the shuffle, so an
    article repeated across thousands of fetches collapses map-side.
    """
    winner = F.max(
        F.struct(
            "fetched_at",
            "fetch_id",
            (-F.col("pos")).alias("neg_pos"),
            "lang",
            "title",
            "description",
            "published_at",
        )
    ).alias("w")
    return (
        scanned.where(F.col("url").isNotNull())
        .groupBy("symbol", "url")
        .agg(winner, F.count(F.lit(1)).alias("copies"))
        .select(
            "symbol",
            "url",
            F.lower(F.trim(F.col("w.lang"))).alias("lang"),
            F.col("w.title").alias("title"),
            F.col("w.description").alias("description"),
            F.col("w.published_at").alias("published_at"),
            "copies",
        )
    )


def published_date(published_at: str = "published_at"):
    """Date written in the first ten characters (YYYY-MM-DD), no zone conversion.

    Anything else (day/month/year text, invalid dates, NULL) gives NULL.
    """
    head = F.substring(F.col(published_at), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def article_text(title: str = "title", description: str = "description"):
    """Title, one space, description; a missing part is an empty string."""
    return F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "), F.coalesce(F.col(description), F.lit("")))


def filter_news(articles: DataFrame, as_of: dt.date | str, days: int = 30, lang: str = "en") -> DataFrame:
    """Articles in ``lang`` dated within ``days`` before ``as_of`` (inclusive)
    whose text names the symbol, ignoring case."""
    as_of_d = F.lit(as_of).cast("date")
    return articles.where(
        (F.col("lang") == F.lit(lang))
        & F.col("pub_date").between(F.date_sub(as_of_d, days), as_of_d)
        & F.lower(F.col("text")).contains(F.lower(F.col("symbol")))
    )


def occurrences(text: str = "text", needle: str = "symbol"):
    """Non-overlapping occurrences of ``needle`` in ``text``, ignoring case."""
    t, n = F.lower(F.col(text)), F.lower(F.col(needle))
    return ((F.length(t) - F.length(F.replace(t, n, F.lit("")))) / F.length(n)).cast("int")


def top_articles(filtered: DataFrame, k: int = 100, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most relevant articles per symbol.

    Relevance counts mentions of the symbol; ties go to the newer date, then
    the smaller url. ``row_number() <= k`` lets Spark trim each partition
    with a window group limit before the final ranking.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("relevance"), F.desc("pub_date"), F.asc("url"))
    return (
        filtered.withColumn("relevance", occurrences())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("symbol", "url", F.col("rank").cast("int").alias("rank"), "relevance", "pub_date", *carry)
    )
