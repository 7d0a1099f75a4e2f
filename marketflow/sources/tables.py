"""Readers for the landed Parquet tables, each with its declared schema.

``base`` is the folder that holds ``<table>.parquet``; every reader also
accepts a full path through :func:`read_table`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bars")


def read_model_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_scores")


def read_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fundamentals")


def read_news_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_fetches")


def read_tick_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_log")


def read_lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def read_model_specs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_specs")


def read_model_tensors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_tensors")


def load_bars(
    spark: SparkSession,
    base: str,
    symbols: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Raw bars of the chosen symbols with ``start <= date < end``.

    The filters are plain column predicates on the scan, so Parquet row-group
    statistics prune them (they show up as ``PushedFilters``). Repeats and
    corrections are kept; see :func:`marketflow.operators.cleaning.clean_bars`.
    """
    df = read_bars(spark, base)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return df
