"""Lexical search against the same ranking in SQL and against sums computed one by one."""

import os
import random

import duckdb
import pytest

from marketflow.llm.lexical_search import LEXICAL_RANKING_SQL, benchmark_matches, rank_documents, shared_sums
from tests.oracle import assert_same_rows, duckdb_frame

DOCS = "doc_id long, text string, rank int, score string, item_id long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with ties, repeated rows, null and empty texts, a very long one and clashing columns."""
    made = random.Random(4)
    words = ["Ära", "one", "Two", "thr33", "four", "five", "six", "é"]
    texts = {i: made.choice([" ", ", ", "\n"]).join(made.choices(words, k=made.randint(1, 9))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " .,", 203: "one " * 100_000, 204: texts[3], 205: texts[3]}
    return spark.createDataFrame([(i, t, 1, "x", 7) for i, t in texts.items()] + [(None, "one two", 1, "x", 7)], DOCS)


def test_ranking_equals_sql(spark, docs):
    items = spark.createDataFrame(
        [(1, "one ONE two"), (2, "two one four é"), (3, "ära"), (4, None), (5, "absent"), (6, ""), (7, "one two four é six")],
        "item_id long, text string")
    con = duckdb.connect()
    con.register("documents", docs.where("doc_id is not null").toPandas())
    con.register("benchmark", items.toPandas())
    assert_same_rows(rank_documents(docs, items), con.execute(LEXICAL_RANKING_SQL).df(), ["item_id", "rank"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_matches_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    tables = ("documents", "benchmark")
    expected = duckdb_frame(base, LEXICAL_RANKING_SQL, tables)
    assert_same_rows(benchmark_matches(spark, base), expected, ["item_id", "rank"])


def test_empty_tables_give_no_rows(docs, spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    nothing = rank_documents(docs, items.limit(0))
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"] and nothing.count() == 0


def test_shared_sums_hold_every_term_once_and_save_additions():
    made = random.Random(1)
    items = [set(range(10)) | set(made.sample(range(10, 60), 12)) for _ in range(40)]
    terms = max(map(max, items)) + 1
    sums, left = shared_sums(items)

    def expand(part):
        return [part] if part < terms else [t for p in sums[part - terms] for t in expand(p)]

    for item, parts in zip(items, left):
        assert sorted(t for p in parts for t in expand(p)) == sorted(item)
    assert sum(map(len, sums)) + sum(map(len, left)) < 0.7 * sum(map(len, items))
