"""Language profiles: plain counting, held-out accuracy and odd rows."""

import os
from collections import Counter

import numpy as np

from marketflow.llm.language_profiles import document_languages, gram_counts, language_profiles, predict_languages


def test_grams_equal_plain_counting():
    text = "Über 12 Ä-b, über"
    words = ["über", "ä", "b", "über"]
    expected = Counter()
    for word in words:
        padded = f" {word} "
        for size in (1, 2, 3):
            expected.update(padded[i : i + size] for i in range(len(padded) - size + 1) if padded[i : i + size] != " ")

    def number(gram):
        return sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))

    grams, counts = gram_counts(text)
    assert dict(zip(grams.tolist(), counts.tolist())) == {number(g): n for g, n in expected.items()}
    assert [len(a) for a in gram_counts("12 .") + gram_counts("") + gram_counts(None)] == [0] * 6


def test_odd_rows(spark):
    """Made-up texts in two invented languages."""
    rng = np.random.default_rng(0)
    speech = {lang: [" ".join(rng.choice(words, 40)) for _ in range(20)] for lang, words in
              {"aa": ["kalo", "mira", "tona"], "bb": ["schru", "wext", "gopf"]}.items()}
    rows = [(i, text, lang, 0.5, "x") for lang, texts in speech.items() for i, text in enumerate(texts)]
    rows += [(50, None, "aa", 0.5, "x"), (51, "", "bb", 0.5, "x"), (52, "kalo mira", None, 0.5, "x"), (None, "wext", None, 0.5, "x"),
             (53, "4 + 5", "aa", 0.5, "x"), (54, "gopf wext " * 100_000, None, 0.5, "x"), (54, "漢字", None, 0.5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, gram string")
    profiles = language_profiles(docs)
    found = predict_languages(docs, profiles).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    named = {r.doc_id: r.lang_pred for r in found if r.doc_id is None or r.doc_id in (50, 51, 52, 53)}
    assert named == {50: "und", 51: "und", 52: "aa", None: "bb", 53: "und"}
    assert sorted(r.lang_pred for r in found if r.doc_id == 54)[-1] == "bb"
    assert {r.lang_pred for r in predict_languages(docs, profiles.limit(0)).collect()} == {"und"}
    assert predict_languages(docs.limit(0), language_profiles(docs.limit(0))).count() == 0


def test_held_out_documents_are_recognised(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").where("text is not null").select("doc_id", "lang")
    held = document_languages(spark, base).where("held_out").join(truth, "doc_id").collect()
    assert len(held) > 300 and sum(r.lang == r.lang_pred for r in held) >= 0.99 * len(held)
