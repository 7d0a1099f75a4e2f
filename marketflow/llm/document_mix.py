"""Mixing sources to target weights by entropy balancing.

Each document gets the rate closest to one copy, in relative entropy, under
which its source yields its target number of words. The rates are the
exponential tilt of a convex dual with one multiplier per source, found by
Newton's method, and are then rounded to whole copies.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import WORD_PATTERN, read_table, stored

WEIGHTS = (3.0, 1.0, 2.0)
# Documents of one source and size are ranked in slices of about this many.
SLICE_ROWS = 500

# Shares the budget by weight. A source whose limit is below its share gets
# the limit, and the rest is shared again: in order of limit per weight, a
# source is full if its limit is below its share of what those before it leave.
TARGETS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY source IS NULL, source) - 1 AS place FROM {sources}
), weighted AS (
  SELECT source, source_size, {cap} * source_size AS most, {weights}[place % {n}] AS weight,
         {share} * sum(source_size) OVER () AS budget FROM ranked
), ordered AS (
  SELECT *, coalesce(sum(most) OVER before, 0) AS given, sum(weight) OVER () - coalesce(sum(weight) OVER before, 0) AS open
  FROM weighted
  WINDOW before AS (ORDER BY most / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), levels AS (
  SELECT *, (budget - given) / open AS level, most / weight > (budget - given) / open AS below FROM ordered
)
SELECT source, source_size,
       CASE WHEN below THEN weight * max(CASE WHEN below THEN level END) OVER () ELSE most END AS target
FROM levels
"""


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """(source, source_size, target) from one row per source; see ``mixed_copies``."""
    return sources.sparkSession.sql(
        TARGETS_SQL.format(sources="{sources}", weights=f"array({', '.join(f'{w}D' for w in weights)})", n=len(weights),
                           share=f"{share}D", cap=f"{cap}D"),
        sources=sources,
    )


def tilted_rates(sizes: np.ndarray, counts: np.ndarray, target: float, cap: float) -> np.ndarray:
    """Copies per document of each size, between 0 and ``cap``, whose words add up to ``target``.

    The rate is ``cap / (1 + (cap - 1) * exp(-m * size ** 0.5))``: one copy at
    ``m = 0``, and tilted by the root of the size, so long documents move
    more than short ones but are not wiped out. Newton steps on the dual are
    held inside a bracket that shrinks every time.
    """
    words = sizes * counts
    total = words.sum()
    if target >= cap * total:
        return np.full(len(sizes), cap)
    if target <= 0:
        return np.zeros(len(sizes))
    slope = np.sqrt(sizes / (words @ sizes / total))
    low, high, m = -1.0, 1.0, 0.0

    def rates(m: float) -> np.ndarray:
        return cap / (1 + (cap - 1) * np.exp(np.clip(-m * slope, -700, 700)))

    while words @ rates(low) > target and low > -1e6:
        low *= 2
    while words @ rates(high) < target and high < 1e6:
        high *= 2
    for _ in range(200):
        r = rates(m)
        gap = words @ r - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, m) if gap > 0 else (m, high)
        curve = words @ (slope * r * (1 - r / cap))
        step = m - gap / curve if curve > 0 else low
        m = step if low < step < high else (low + high) / 2
    return rates(m)


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, cap: int) -> np.ndarray:
    """Copies that all documents of each size take together; words missed by one size pass to the next smaller."""
    out, owed = np.zeros(len(sizes), np.int64), 0.0
    for k in np.argsort(-sizes, kind="stable"):
        owed += sizes[k] * counts[k] * rates[k]
        out[k] = min(cap * counts[k], max(0, round(owed / sizes[k])))
        owed -= out[k] * sizes[k]
    return out


def mixed_copies(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: int = 2
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies.

    ``size`` is the number of words. The mix holds ``share`` times all words.
    Sources in code-point order, null last, take the ``weights`` in turn; no
    source gives more than ``cap`` times its words. ``copies`` is 0 to
    ``cap``, and reruns give the same copies.

    Null and blank texts have size 0 and one copy each. Rows that repeat a
    doc_id are documents of their own.
    """
    job = "document_mix"
    rows = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
                       .cast("long").alias("size"))
    sized = stored(rows, job)
    slices = max(1, sized.count() // SLICE_ROWS)
    sized = sized.withColumn("slice", F.expr(f"pmod(xxhash64(doc_id), {slices})"))
    cells = stored(sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), job)
    targets = source_targets(
        cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, float(cap))

    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = batch["size"].to_numpy(float), batch["n"].to_numpy()
        batch["taken"] = counts
        words = sizes > 0
        if words.any():
            rates = tilted_rates(sizes[words], counts[words], float(batch["target"].iloc[0]), cap)
            batch.loc[words, "taken"] = whole_copies(sizes[words], counts[words], rates, cap)
        return batch

    by_size = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    solved = (
        by_size.alias("c").join(stored(targets, job).alias("t"), F.expr("c.source <=> t.source"))
        .select("c.source", "size", "n", "source_size", "target")
        .groupBy("source").applyInPandas(
            solve, "source string, size long, n long, source_size long, target double, taken long")
    )
    before = "sum(n) OVER (PARTITION BY source, size ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    placed = cells.select("source", "size", "slice", F.expr(f"coalesce({before}, 0)").alias("before"))
    keys = F.expr("p.source <=> s.source AND p.size = s.size")
    plan = stored(
        placed.alias("p").join(stored(solved, job).alias("s"), keys)
        .select("p.source", "p.size", "slice", "before", "n", "source_size", "target", "taken"), job)
    number = "row_number() OVER (PARTITION BY d.source, d.size, d.slice ORDER BY xxhash64(doc_id, 1), doc_id)"
    keys = F.expr("d.source <=> p.source AND d.size = p.size AND d.slice = p.slice")
    # Every document of a size takes the whole part; the first by rank take one more.
    return sized.alias("d").join(plan.alias("p"), keys).select(
        "doc_id", "d.source", "d.size", "source_size", "target",
        F.expr(f"taken div n + CASE WHEN before + {number} <= taken % n THEN 1 ELSE 0 END").alias("copies"))


def mix(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as its copies.

    Rows that repeat a doc_id with one source and size share their copies.
    """
    copies = mixed_copies(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    keyed = docs.join(copies.withColumnRenamed("doc_id", "_id"), F.expr("doc_id <=> _id")).where("_copies > 0")
    return keyed.withColumn("_copy", F.explode(F.expr("sequence(1, _copies)"))).select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all documents takes from each."""
    return mixed_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
