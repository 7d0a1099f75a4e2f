"""Article handling and sentiment scoring on small rows built here.

The article texts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketflow.operators import news, sentiment

LEXICON = [
    ("strong", "valence", 2.57), ("weak", "valence", -1.53), ("up", "valence", 1.0),
    ("very", "booster", 0.253), ("not", "negator", -0.74), ("but", "contrast", 1.5), (":)", "valence", 0.55),
]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, kind string, weight double")


def test_article_text_and_date(spark):
    df = spark.createDataFrame(
        [(None, "up", "2024-01-01T23:30:00-05:00"), ("T", None, "24/10/2024 21:42"), ("T", "D", "2024-02-30T00:00:00Z")],
        "title string, description string, published_at string",
    )
    rows = df.select(news.article_text().alias("t"), news.published_date().alias("d")).collect()
    assert rows[0].t == " up" and rows[0].d == dt.date(2024, 1, 1)
    assert rows[1].t == "T " and rows[1].d is None
    assert rows[2].d is None


def test_relevance_counts_non_overlapping_mentions(spark):
    df = spark.createDataFrame([("AA", "aaa AA aA")], "symbol string, text string")
    assert df.select(news.occurrences().alias("n")).first().n == 3


def test_lexicon_sum_score(spark):
    arts = spark.createDataFrame([("A", "u1", "Strong, strong! weak."), ("A", "u2", "nothing")], "symbol string, url string, text string")
    got = {r.url: r.score for r in sentiment.lexicon_sum_score(arts, lexicon(spark)).collect()}
    s = 2 * 2.57 - 1.53
    assert got["u1"] == pytest.approx(s / (s * s + 15) ** 0.5)
    assert got["u2"] == 0.0


def test_rule_score_rules(spark):
    arts = spark.createDataFrame(
        [
            ("A", "plain", "strong"),
            ("A", "neg", "not strong"),
            ("A", "boost", "very strong"),
            ("A", "caps", "The results were STRONG"),
            ("A", "contrast", "strong but weak"),
            ("A", "bang", "strong!!"),
            ("A", "emoticon", "fine :)"),
            ("A", "none", ""),
        ],
        "symbol string, url string, text string",
    )
    got = {r.url: r.score for r in sentiment.rule_score(arts, lexicon(spark)).collect()}

    def norm(s):
        return s / (s * s + 15) ** 0.5

    assert got["plain"] == pytest.approx(norm(2.57))
    assert got["neg"] == pytest.approx(norm(2.57 * -0.74))
    assert got["boost"] == pytest.approx(norm(2.57 + 0.253))
    assert got["caps"] == pytest.approx(norm(2.57 + 0.733))
    assert got["contrast"] == pytest.approx(norm(2.57 * 0.5 - 1.53 * 1.5))
    assert got["bang"] == pytest.approx(norm(2.57 + 2 * 0.292))
    assert got["emoticon"] == pytest.approx(norm(0.55))
    assert got["none"] == 0.0


def test_daily_mean_and_join_keep_trading_days(spark):
    scored = spark.createDataFrame(
        [("A", dt.date(2024, 1, 5), 0.5), ("A", dt.date(2024, 1, 5), -0.1), ("A", dt.date(2024, 1, 6), 0.9)],
        "symbol string, pub_date date, score double",
    )
    daily = sentiment.daily_mean(scored)
    bars = spark.createDataFrame([("A", dt.date(2024, 1, 5), 1.0), ("A", dt.date(2024, 1, 8), 2.0)], "symbol string, date date, close double")
    joined = {r.date.day: r.sentiment for r in bars.join(daily, ["symbol", "date"], "left").collect()}
    assert joined[5] == pytest.approx(0.2) and joined[8] is None and 6 not in joined


def test_scan_keeps_repeats_and_drops_errors(spark):
    from marketflow.schemas import NEWS_FETCHES

    art = ("src", None, "t", "d", "https://x/1", "2024-12-01T00:00:00Z", None)
    fetches = spark.createDataFrame(
        [(1, "A", "a", "en", dt.datetime(2024, 12, 2), "ok", 2, [art, art]), (2, "A", "a", "en", dt.datetime(2024, 12, 3), "error", 0, [])],
        NEWS_FETCHES,
    )
    scanned = news.scan_news(fetches)
    assert [r.pos for r in scanned.orderBy("pos").collect()] == [1, 2]
    deduped = news.dedupe_articles(scanned).first()
    assert deduped.copies == 2
    assert scanned.where(F.col("fetch_id") == 2).count() == 0


def test_negators_and_boosters_count_by_their_real_distance(spark):
    lexicon = spark.createDataFrame(
        [("strong", "valence", 2.0), ("not", "negator", -0.74), ("really", "booster", 0.3)], "token string, kind string, weight double")
    texts = ["strong", "not a strong", "not a really strong", "really strong", "really a strong", "not one of all strong"]
    articles = spark.createDataFrame([("A", str(i), t) for i, t in enumerate(texts)], "symbol string, url string, text string")
    got = {int(r.url): r.score for r in sentiment.rule_score(articles, lexicon).collect()}
    squash = lambda s: s / (s * s + 15) ** 0.5
    want = [2.0, -1.48, -0.74 * 2.3, 2.3, 2 + 0.3 * 0.95, 2.0]
    assert [got[i] for i in range(6)] == pytest.approx([squash(s) for s in want])


def test_phrases_and_idioms(spark):
    """Worked examples: an idiom counts as one word, "at least" doesn't negate, "never so good" praises."""
    lexicon = spark.createDataFrame(
        [("good", "valence", 1.9), ("death", "valence", -2.9), ("kiss", "valence", 1.8), ("kiss of death", "valence", -1.5),
         ("of death row", "valence", 3.0), ("never", "negator", -0.74), ("very", "booster", 0.293), ("so", "booster", 0.293)],
        "token string, kind string, weight double")
    cases = {
        "The Kiss of death!": (-1.5, -0.292), "kiss good death": (1.8 + 1.9 - 2.9, 0), "kiss of death row": (-1.5, 0), "at least good": (1.9, 0),
        "the least good": (1.9 * -0.74, 0), "never good": (1.9 * -0.74, 0), "never so good": ((1.9 + 0.293) * 1.25, 0),
        "never this good": (1.9 * 1.25, 0), "of death": (-2.9, 0), "good": (1.9, 0),
    }
    articles = spark.createDataFrame([("A", text, text) for text in cases], "symbol string, url string, text string")
    found = {r.url: r.score for r in sentiment.rule_score(articles, lexicon).collect()}
    assert found == pytest.approx({text: (s + e) / ((s + e) ** 2 + 15) ** 0.5 for text, (s, e) in cases.items()})
