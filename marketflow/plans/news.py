"""News sentiment jobs: raw search responses to daily sentiment beside prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators import frames, news, sentiment
from marketflow.plans.bars import CLEAN_BARS_CTE, clean_closes
from marketflow.sources.tables import read_lexicon, read_news_fetches

AS_OF = "2024-12-13"
DAYS = 30
LANG = "en"
TOP_K = 100


def scan_news(spark: SparkSession, base: str) -> DataFrame:
    return news.scan_news(read_news_fetches(spark, base))


def dedupe_articles(spark: SparkSession, base: str) -> DataFrame:
    return news.dedupe_articles(scan_news(spark, base))


def articles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct articles with their publication date and scored text."""
    return dedupe_articles(spark, base).withColumn("pub_date", news.published_date()).withColumn(
        "text", news.article_text()
    )


def published_date(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base).select("symbol", "url", "published_at", "pub_date")


def article_text(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base).select("symbol", "url", "text")


def filter_news(spark: SparkSession, base: str) -> DataFrame:
    return news.filter_news(articles(spark, base), AS_OF, DAYS, LANG).select("symbol", "url", "pub_date", "text")


def top_articles(spark: SparkSession, base: str) -> DataFrame:
    return news.top_articles(filter_news(spark, base), TOP_K)


def _top_with_text(spark: SparkSession, base: str) -> DataFrame:
    return news.top_articles(filter_news(spark, base), TOP_K, carry=("text",))


def score_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based sentiment of every distinct article's text."""
    return sentiment.rule_score(articles(spark, base), read_lexicon(spark, base))


def daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean of the plain lexicon-sum score over the top articles."""
    scored = sentiment.lexicon_sum_score(_top_with_text(spark, base), read_lexicon(spark, base), carry=("pub_date",))
    return sentiment.daily_mean(scored)


def _with_bars(spark: SparkSession, base: str, daily: DataFrame) -> DataFrame:
    recent = frames.trailing_days(clean_closes(spark, base), AS_OF, DAYS, include_as_of=True)
    return recent.select("symbol", "date", "close").join(daily, ["symbol", "date"], "left").select(
        "symbol", "date", "close", "articles", "sentiment"
    )


def join_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return _with_bars(spark, base, daily_sentiment(spark, base))


def news_sentiment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Whole news job with the rule-based scorer: filter, rank, score, average, join."""
    scored = sentiment.rule_score(_top_with_text(spark, base), read_lexicon(spark, base), carry=("pub_date",))
    return _with_bars(spark, base, sentiment.daily_mean(scored))


def sentiment_return_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, how the day's mean sentiment lines up with the next bar's return.

    Daily sentiment (plain lexicon sum over the top articles) on trading days
    is paired with the close-to-close return from that day to the symbol's
    next clean bar; ``correlation`` is Pearson's r over those pairs, NULL
    with fewer than three pairs or no variation.
    """
    daily = daily_sentiment(spark, base)
    w = Window.partitionBy("symbol").orderBy("date")
    bars = clean_closes(spark, base).select(
        "symbol", "date", (F.try_divide(F.lead("close").over(w), F.col("close")) - F.lit(1.0)).alias("next_return")
    )
    pairs = daily.join(bars, ["symbol", "date"]).where(F.col("next_return").isNotNull())
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("sentiment", "next_return").alias("r"),
    )
    r = F.col("r")
    return stats.select("symbol", "days", F.when((F.col("days") >= 3) & ~F.isnan(r), r).alias("correlation"))


SCAN_NEWS_CTE = """
scanned AS (
  SELECT fetch_id, CAST(pos AS INTEGER) AS pos, symbol, lang, fetched_at,
         a.title AS title, a.description AS description, a.url AS url,
         a.published_at AS published_at, a.source_name AS source_name
  FROM (SELECT fetch_id, symbol, lang, fetched_at, unnest(articles) AS a,
               generate_subscripts(articles, 1) AS pos
        FROM news_fetches WHERE status = 'ok') t)"""

SCAN_NEWS_SQL = f"WITH {SCAN_NEWS_CTE} SELECT * FROM scanned"

ARTICLES_CTE = SCAN_NEWS_CTE + """,
deduped AS (
  SELECT symbol, url, lower(trim(lang)) AS lang, title, description, published_at, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn,
           count(*) OVER (PARTITION BY symbol, url) AS copies
    FROM scanned WHERE url IS NOT NULL) t WHERE rn = 1),
arts AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d') AS DATE) END AS pub_date,
         coalesce(title, '') || ' ' || coalesce(description, '') AS text
  FROM deduped),
filtered AS (
  SELECT symbol, url, pub_date, text FROM arts
  WHERE lang = 'en' AND pub_date BETWEEN DATE '2024-12-13' - INTERVAL 30 DAY AND DATE '2024-12-13'
    AND contains(lower(text), lower(symbol))),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY relevance DESC, pub_date DESC, url) AS INTEGER) AS rank
  FROM (SELECT *, CAST((length(lower(text)) - length(replace(lower(text), lower(symbol), ''))) / length(symbol) AS INTEGER) AS relevance
        FROM filtered) t),
top AS (SELECT * FROM ranked WHERE rank <= 100)"""

DEDUPE_ARTICLES_SQL = f"WITH {ARTICLES_CTE} SELECT * FROM deduped"
PUBLISHED_DATE_SQL = f"WITH {ARTICLES_CTE} SELECT symbol, url, published_at, pub_date FROM arts"
ARTICLE_TEXT_SQL = f"WITH {ARTICLES_CTE} SELECT symbol, url, text FROM arts"
FILTER_NEWS_SQL = f"WITH {ARTICLES_CTE} SELECT * FROM filtered"
TOP_ARTICLES_SQL = f"WITH {ARTICLES_CTE} SELECT symbol, url, rank, relevance, pub_date FROM top"

DAILY_LEXICON_SUM_CTE = ARTICLES_CTE + """,
pieces AS (
  SELECT t.symbol, t.url, regexp_replace(u.piece, '[.,!?]+$', '') AS token
  FROM top t, unnest(regexp_split_to_array(lower(t.text), '[\\s\\p{Z}]+')) AS u(piece)),
sums AS (
  SELECT p.symbol, p.url, sum(l.weight) AS s
  FROM pieces p JOIN lexicon l ON l.token = p.token AND l.kind = 'valence' GROUP BY p.symbol, p.url),
scored AS (
  SELECT t.symbol, t.url, t.pub_date, coalesce(s.s / sqrt(s.s * s.s + 15), 0.0) AS score
  FROM top t LEFT JOIN sums s ON s.symbol = t.symbol AND s.url = t.url),
daily AS (
  SELECT symbol, pub_date AS date, count(*) AS articles, avg(score) AS sentiment
  FROM scored GROUP BY symbol, pub_date)"""

DAILY_SENTIMENT_SQL = f"WITH {DAILY_LEXICON_SUM_CTE} SELECT * FROM daily"

JOIN_SENTIMENT_SQL = (
    f"WITH {DAILY_LEXICON_SUM_CTE},"
    + CLEAN_BARS_CTE
    + """
SELECT c.symbol, c.date, c.close, d.articles, d.sentiment
FROM clean c LEFT JOIN daily d ON d.symbol = c.symbol AND d.date = c.date
WHERE c.date BETWEEN DATE '2024-12-13' - INTERVAL 30 DAY AND DATE '2024-12-13'"""
)

SENTIMENT_RETURN_CORRELATION_SQL = (
    f"WITH {DAILY_LEXICON_SUM_CTE},"
    + CLEAN_BARS_CTE
    + """,
fwd AS (
  SELECT symbol, date, lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1 AS next_return FROM clean),
pairs AS (
  SELECT d.symbol, d.sentiment, f.next_return FROM daily d JOIN fwd f ON f.symbol = d.symbol AND f.date = d.date
  WHERE f.next_return IS NOT NULL),
stats AS (SELECT symbol, count(*) AS days, corr(sentiment, next_return) AS r FROM pairs GROUP BY symbol)
SELECT symbol, days, CASE WHEN days >= 3 AND NOT isnan(r) THEN r END AS correlation FROM stats"""
)
