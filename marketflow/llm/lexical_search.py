"""Ranked lexical search for many queries at once.

Queries have many terms in common. Sets of terms that several queries share
are mined first; a document's score over such a set is computed once and
then reused by every query that holds the set. Larger sets are built from
smaller ones, so the queries and their shared sets form a graph without
cycles, in which each document's partial scores flow from terms to queries.

Documents are read once for their terms; only the queries' terms and their
counts are kept for the ranking. Each task returns its best documents per
query, so no task sees more than that of any other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.llm.common import read_table, stored

TOP = 50
ITEMS_AT_ONCE = 1_000  # queries whose terms are sent to every task together
DOCS_AT_ONCE = 1_000  # documents scored together in a task
# ASCII letters and digits and everything beyond ASCII are parts of terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

LEXICAL_RANKING_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM sizes),
found AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY doc_id, term),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2.0::DOUBLE * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM found, corpus GROUP BY term, docs),
parts AS (
  SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total))) AS part
  FROM found JOIN weights USING (term) JOIN sizes USING (doc_id), corpus),
scores AS (SELECT item_id, doc_id, CAST(sum(part) AS BIGINT) AS score FROM wanted JOIN parts USING (term) GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50"""


def split_terms(text: str | None) -> list[str]:
    return [term.decode() for term in (text or "").encode().translate(_TERM_BYTES).split()]


def shared_sums(items: Iterable[Iterable[int]]) -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """Sums to compute so that terms shared by several items are added up once.

    ``items`` holds the terms of each item, as numbers from 0. Returned are
    the sums, each a tuple of parts, and the parts left of each item. A part
    below the number of terms is a term; number ``terms + i`` is the sum i,
    which only uses earlier ones. Terms that occur in exactly the same items
    are joined at once. Then, in rounds, the pairs of parts that most items
    share are joined, until no two items share a pair.
    """
    items = [set(item) for item in items]
    holders: dict[int, list[int]] = {}
    for i, item in enumerate(items):
        for term in item:
            holders.setdefault(term, []).append(i)
    first = max(holders, default=-1) + 1
    sums: list[tuple[int, ...]] = []

    def join(parts: tuple[int, ...], where: Iterable[int]) -> None:
        for i in where:
            items[i].difference_update(parts)
            items[i].add(first + len(sums))
        sums.append(parts)

    alike: dict[tuple[int, ...], list[int]] = {}
    for term in sorted(holders):
        alike.setdefault(tuple(holders[term]), []).append(term)
    for where, terms in alike.items():
        if len(terms) > 1:
            join(tuple(terms), where)
    while True:
        pairs = Counter(pair for item in items for pair in combinations(sorted(item), 2))
        shared = sorted((-n, pair) for pair, n in pairs.items() if n > 1)
        if not shared:
            return sums, [sorted(item) for item in items]
        joined: set[int] = set()
        for _, pair in shared:
            if joined.isdisjoint(pair):
                joined.update(pair)
                join(pair, [i for i, item in enumerate(items) if item.issuperset(pair)])


class Ranking:
    """The best documents of every item among those that one task has seen."""

    def __init__(self, terms: int, sums: list[tuple[int, ...]], items: list[list[int]], top: int):
        self.terms, self.sums, self.items, self.top = terms, sums, items, top
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]

    def add(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, part: np.ndarray) -> None:
        """``docs`` are ids; entry k gives document number doc[k] the score part[k] for term[k]."""
        present, row = np.unique(term, return_inverse=True)
        scores = np.zeros((len(present), len(docs)), np.int64)
        scores[row, doc] = part
        values: list[np.ndarray | None] = [None] * (self.terms + len(self.sums))
        for i, number in enumerate(present):
            values[number] = scores[i]

        def total(parts: Iterable[int]) -> np.ndarray | None:
            result = None
            for value in (values[p] for p in parts):
                if value is not None:
                    result = value if result is None else result + value
            return result

        for i, parts in enumerate(self.sums):
            values[self.terms + i] = total(parts)
        for i, parts in enumerate(self.items):
            score = total(parts)
            if score is None:
                continue
            ids, scored = self.best[i]
            near = np.flatnonzero(score >= (scored[-1] if len(scored) == self.top else 1))
            ids, scored = np.concatenate([ids, docs[near]]), np.concatenate([scored, score[near]])
            order = np.lexsort((ids, -scored))[: self.top]
            self.best[i] = ids[order], scored[order]


def _search(docs: DataFrame, items: list[tuple], item_type: T.DataType, top: int) -> DataFrame:
    """The ``top`` documents of each of ``items`` (item_id, set of terms)."""
    number = {term: i for i, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    encoded = {term.encode(): i for term, i in number.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), DOCS_AT_ONCE):
                rows = []
                for doc_id, text in batch.iloc[begin : begin + DOCS_AT_ONCE][["doc_id", "text"]].itertuples(index=False):
                    words = text.encode().translate(_TERM_BYTES).split()
                    found = Counter(filter(encoded.__contains__, words))
                    rows.append((doc_id, len(words), [encoded[w] for w in found], list(found.values())))
                yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    counted = stored(
        docs.where("doc_id is not null and text is not null").select("doc_id", "text")
        .mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0"),
        "search",
    )
    size, length = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(number), np.int64)
    # One row for each of the items' terms.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
    sums, parts = shared_sums([number[term] for term in terms] for _, terms in items)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = Ranking(len(number), sums, parts, top)
        for batch in batches:
            for begin in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[begin : begin + DOCS_AT_ONCE]
                entries = some["terms"].map(len).to_numpy()
                if not entries.sum():
                    continue
                doc = np.repeat(np.arange(len(some)), entries)
                term, tf = (np.concatenate(some[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
                norm = 50 + 50 * some["n"].to_numpy() * size // length
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
                ranking.add(some["doc_id"].to_numpy(), doc, term, part)
        for (item_id, _), (ids, scores) in zip(items, ranking.best):
            if len(ids):
                yield pd.DataFrame({"item_id": [item_id] * len(ids), "doc_id": ids, "score": scores})

    schema = T.StructType([
        T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return counted.mapInPandas(rank, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` highest-scoring documents of every item.

    ``docs`` (doc_id, text) are scored by their whole texts with BM25 in
    integers, the terms of ``items`` (item_id, text) counting once each.
    Equal scores are ordered by doc_id, and only scores above 0 are returned.
    Rows without a text have no terms; documents without an id are ignored.
    Items that repeat an id are one item with the terms of all its rows.
    Other columns are ignored. Items are taken in blocks of about
    ``ITEMS_AT_ONCE``, each of which reads the documents once.
    """
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    item_type = items.schema["item_id"].dataType
    found = None
    for block in range(blocks):
        texts: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            texts.setdefault(item_id, set()).update(split_terms(text))
        part = _search(docs, sorted(texts.items(), key=lambda item: str(item[0])), item_type, top)
        found = part if found is None else found.union(part)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best, for a look at leaked test data."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
