"""Language of texts by rank-order profiles (Cavnar and Trenkle).

A language's profile lists its most frequent letter n-grams in order. A text
is listed in the same way, and belongs to the language whose list has its
n-grams in the nearest places. N-grams of one to three characters fit into
one 64-bit number each, so whole texts are counted by sorting numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.common import read_table

PLACES = 400  # n-grams in a profile
UNKNOWN = "und"
SPACE = 32
HELD = 1_000_000  # counted n-grams that a task holds before it adds them up


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text as numbers, ascending, and how often each occurs.

    Case is ignored; whatever is no letter ends a word, and a word's n-grams
    take in the space on either side. No n-gram spans two words.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_letters()[points], points, SPACE).astype(np.int64)
    points = np.concatenate([[SPACE], points, [SPACE]])
    points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
    if len(points) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = points[:-1] << 21 | points[1:]
    triples = (points[:-2] << 42 | pairs[1:])[points[1:-1] != SPACE]
    return np.unique(np.concatenate([points[points != SPACE], pairs, triples]), return_counts=True)


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def language_profiles(docs: DataFrame, places: int = PLACES) -> DataFrame:
    """(lang, gram, place): the ``places`` most frequent n-grams of every language in ``docs`` (text, lang).

    All rows are counted; those without a text or a language are left out.
    Equally frequent n-grams are ordered by their characters.
    """

    def tallies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[list, list]] = {}
        size = 0

        def counted() -> Iterator[pd.DataFrame]:
            for lang, parts in held.items():
                grams, counts = _added(*parts)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

        for batch in batches:
            for lang, text in batch[["lang", "text"]].itertuples(index=False):
                grams, counts = gram_counts(text)
                parts = held.setdefault(lang, ([], []))
                parts[0].append(grams)
                parts[1].append(counts)
                size += len(grams)
                if size > HELD:
                    yield from counted()
                    held.clear()
                    size = 0
        yield from counted()

    known = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = known.mapInPandas(tallies, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select("lang", "gram", "place")


class Profiles:
    """The places of every profile's n-grams, one column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], places: int = PLACES):
        self.places = places
        self.langs = sorted({lang for lang, _, _ in rows})
        column = {lang: i for i, lang in enumerate(self.langs)}
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.table = np.full((len(self.grams) + 1, len(self.langs)), np.inf)
        for lang, gram, place in rows:
            self.table[np.searchsorted(self.grams, gram), column[lang]] = place

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language of a text and how clearly it beats the next one."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        order = np.argsort(-counts, kind="stable")[: self.places]
        # N-grams that occur equally often share the middle of their places.
        _, same, size = np.unique(-counts[order], return_inverse=True, return_counts=True)
        place = (np.cumsum(size) - (size - 1) / 2)[same]
        at = np.searchsorted(self.grams, grams[order])
        known = (at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] == grams[order])
        away = np.abs(self.table[np.where(known, at, len(self.grams))] - place[:, None])
        distance = np.minimum(away, self.places).mean(axis=0) / self.places
        best = int(np.argmin(distance))
        second = np.delete(distance, best).min(initial=1.0)
        total = distance[best] + second
        return self.langs[best], float(second / total) if total else 0.5


def predict_languages(docs: DataFrame, profiles: DataFrame, places: int = PLACES) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, by its whole text.

    ``profiles`` comes from :func:`language_profiles`; at most ``places`` rows
    per language reach the driver. ``score`` is 0.5 where two languages are
    equally near and 1 where only one fits; ties go to the first in order.
    A text that is null or has no letter gives ``und`` with score 0, and so
    does every text when no language was learned. Repeated rows give repeated
    results; other columns are ignored.
    """
    learned = Profiles([tuple(r) for r in profiles.select("lang", "gram", "place").collect()], places)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [learned.nearest(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    ``held_out`` marks the documents whose language was not learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    found = predict_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
