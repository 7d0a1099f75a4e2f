"""Training corpus from raw documents: graded, de-duplicated, cleaned of secrets, mixed and tokenised.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; it
is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketflow.llm import byte_pairs, document_mix, near_duplicates, quality, secrets
from marketflow.llm.common import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality ratings speak against."""
    return quality.keep_good(docs, quality.quality_ratings(spark, folder))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.deduplicate(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return document_mix.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return byte_pairs.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), keep_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", blank_secrets),
    ("mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, folder)
