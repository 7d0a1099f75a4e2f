"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed text features gives a
document's score, and ordered thresholds cut the scores into grades. The
expected grade ranks documents; the probability of a grade or better selects
them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import read_table, stored

# Rated documents that the model learns from, at most.
TRAINING_ROWS = 20_000
HASHED = 4096
MEASURES = 8
SHARD_ROWS = 2500
ROUNDS = 3
STEPS = 100
PENALTY = 1e-4
# Letters of any case, digits and marks as classes; bytes beyond ASCII count as letters.
SHAPES = bytes(
    ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: measures first, then hashed words and word endings' shapes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    counts, shapes = Counter(words), Counter(word[-3:] for word in data.translate(SHAPES).split())
    n = max(1, len(words))
    measures = [
        1.0 if words else 0.0,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - len(set(lines)) / len(lines),
        min(3.0, len(data) / n / 8),
        np.log1p(len(words)) / 8,
        sum(c for w, c in counts.items() if len(w) == 1) / n,
    ]
    keys = [MEASURES + crc32(w) % HASHED for w in counts] + [MEASURES + crc32(b"\n" + s) % HASHED for s in shapes]
    values = np.sqrt(np.fromiter([*counts.values(), *shapes.values()], float, len(keys)) / n)
    # Words and shapes weigh alike, whatever the length of the text.
    for part in (slice(0, len(counts)), slice(len(counts), None)):
        values[part] /= np.linalg.norm(values[part]) or 1.0
    return np.array([*range(MEASURES), *keys], np.int64), np.array([*measures, *values])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of grade k+1 or better, in column k."""
    return sigmoid(scores[:, None] - thresholds[None, :])


def improve(weights: np.ndarray, thresholds: np.ndarray, x: np.ndarray, grades: np.ndarray, steps: int) -> np.ndarray:
    """Adam steps on the negative log-likelihood of ``grades``; returns weights and thresholds in one array."""
    k = len(thresholds)
    params = np.concatenate([weights, thresholds])
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        tails = np.column_stack([np.ones(len(x)), tail_probabilities(x @ params[:-k].astype(x.dtype), params[-k:]), np.zeros(len(x))])
        upper, lower = tails[rows, grades], tails[rows, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        # Derivatives of -log(upper - lower) by the score at both thresholds.
        du, dl = -upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.concatenate([(du + dl).astype(x.dtype) @ x / len(x) + PENALTY * params[:-k], np.zeros(k)])
        for j in range(k):
            slope[len(params) - k + j] = -(du[grades == j + 1].sum() + dl[grades == j].sum()) / len(x)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        params[-k:] = np.maximum.accumulate(params[-k:])
    return params


def shard_trainer(weights: np.ndarray, thresholds: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Improves a model on the rated texts of one shard."""

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(shard), len(weights)), np.float32)
        for row, text in enumerate(shard["text"]):
            np.add.at(x[row], *text_features(text))
        params = improve(weights, thresholds, x, shard["grade"].to_numpy(), STEPS)
        return pd.DataFrame({"rows": [len(shard)], "params": [params]})

    return fit


def fit_grades(docs: DataFrame, ratings: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple | None:
    """Weights and thresholds learned from ``ratings`` (doc_id, grade 0, 1, ...); None without two grades.

    At most ``training_rows`` ratings are used, the same ones every time.
    They are dealt into shards that are fitted side by side and averaged.
    """
    job = "quality"
    sample = (
        ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(training_rows)
    )
    # The sample is bounded, so it may be sent to every task.
    rated = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), job)
    grades = rated.agg(F.max("grade"), F.countDistinct("grade"), F.count("*")).first()
    if grades[1] < 2:
        return None
    shards = -(-grades[2] // SHARD_ROWS)
    rated = rated.withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, 1), {shards})"))
    weights, thresholds = np.zeros(MEASURES + HASHED), np.linspace(-1, 1, grades[0]) if grades[0] > 1 else np.zeros(1)

    for _ in range(ROUNDS):
        fitted = rated.groupBy("shard").applyInPandas(
            shard_trainer(weights, thresholds), "rows long, params array<double>").toPandas()
        params = np.average(np.stack(fitted["params"]), axis=0, weights=fitted["rows"])
        weights, thresholds = params[: len(weights)], params[len(weights) :]
    return weights, thresholds


def grade_documents(
    docs: DataFrame, ratings: DataFrame, good: int = 1, least: float = 0.5, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """One row per document: doc_id, expected_grade, good_probability, kept.

    ``good_probability`` is that of the grade ``good`` or better, and ``kept``
    is whether it reaches ``least``. Texts are read whole; a null text counts
    as empty and is graded like any other. Without ratings of two grades
    every document is kept and both figures are null.
    """
    model = fit_grades(docs, ratings, training_rows)
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("good_probability"), F.lit(True).alias("kept"))
    weights, thresholds = model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.empty(len(batch))
            for row, text in enumerate(batch["text"]):
                at, values = text_features(text)
                scores[row] = weights[at] @ values
            tails = tail_probabilities(scores, thresholds)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1),
                                "good_probability": tails[:, good - 1]})

    graded = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, expected_grade double, good_probability double")
    return graded.withColumn("kept", F.col("good_probability") >= least)


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))


def keep_good(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is graded good; nothing else about them changes."""
    rejected = grade_documents(docs, ratings).where("not kept").select("doc_id").distinct()
    return docs.join(stored(rejected, "quality"), "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from three quarters of the ratings.

    ``held_out`` marks the documents whose ratings, if any, were not learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    ratings = quality_ratings(spark, folder).where(~held_out)
    return grade_documents(read_table(spark, folder, "documents"), ratings).withColumn("held_out", held_out)
