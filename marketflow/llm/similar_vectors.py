"""Near-duplicate vectors by PCA-ordered tiled comparison.

Vectors are turned so that the first coordinates carry most of the length.
Blocks of vectors are compared in pairs: products of the leading coordinates
first, then a bound on the rest by the norms of what is left, and only pairs
that can still reach the threshold go on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import connected_components, read_table, stored

# Vectors that the directions are fitted on, at most. Any directions give exact results.
FITTED_ROWS = 20_000
BLOCK = 4096
SLAB = 512
# Coordinates after which the rest is bounded.
LEADING = (16, 32)
SLACK = 1e-4


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """Orthonormal directions, longest first, from a fixed sample of ``vectors``."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).toPandas()
    rows = unit_rows(sample["embedding"])
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def reaching_pairs(x: np.ndarray, y: np.ndarray, turned_x: np.ndarray, turned_y: np.ndarray, least: float):
    """Yield arrays (i, j) of rows whose cosine reaches ``least``, slab by slab."""
    def rest(turned: np.ndarray, cut: int) -> np.ndarray:
        return np.linalg.norm(turned[:, cut:], axis=1)

    first, second = (min(cut, x.shape[1]) for cut in LEADING)
    rest_y = [rest(turned_y, cut) for cut in (first, second)]
    for start in range(0, len(x), SLAB):
        slab = turned_x[start : start + SLAB]
        partial = slab[:, :first] @ turned_y[:, :first].T
        i, j = np.nonzero(partial + np.outer(rest(slab, first), rest_y[0]) >= least - SLACK)
        if len(i) > partial.size // 50:
            # A dense slab is cheaper to finish whole.
            yield tuple(a + b for a, b in zip(np.nonzero(x[start : start + SLAB] @ y.T >= least), (start, 0), strict=True))
            continue
        bound = np.einsum("ij,ij->i", slab[i, first:second], turned_y[j, first:second]) + partial[i, j]
        bound += rest(slab, second)[i] * rest_y[1][j]
        i, j = i[bound >= least - SLACK] + start, j[bound >= least - SLACK]
        reached = np.einsum("ij,ij->i", x[i], y[j]) >= least
        yield i[reached], j[reached]


def compare_blocks(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector within one pair of blocks, and one smaller vector of its component there."""
    tile = tile.sort_values(["block", "vec_id"], ignore_index=True)
    ids, blocks = tile["vec_id"].to_numpy(), tile["block"].to_numpy()
    exact = unit_rows(tile["embedding"])
    turned = np.stack(tile["turned"].to_numpy()).astype(np.float32)
    cut = int(np.searchsorted(blocks, blocks[-1]))
    one, other = (slice(0, cut), slice(cut, None)) if cut else (slice(None), slice(None))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for i, j in reaching_pairs(exact[one], exact[other], turned[one], turned[other], least):
        j = j + cut
        i, j = i[i != j], j[i != j]
        links += np.bincount(i, minlength=len(ids))
        if cut:
            links += np.bincount(j, minlength=len(ids))
        # Join each row with its first partner, then only what is still apart.
        for a, b in zip(*(part[np.unique(i, return_index=True)[1]] for part in (i, j)), strict=True):
            root[max(find(a), find(b))] = min(find(a), find(b))
        tops = np.array([find(k) for k in range(len(ids))])
        for a, b in np.unique(np.column_stack([tops[i], tops[j]])[tops[i] != tops[j]], axis=0):
            root[max(find(a), find(b))] = min(find(a), find(b))
    tops = np.array([find(k) for k in range(len(ids))])
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "top": ids[tops[linked]]})


def block_links(vectors: DataFrame, count: int, least: float, job: str) -> DataFrame:
    """(vec_id, links, top) from every pair of blocks of ``count`` vectors of one length."""
    directions = principal_directions(vectors)
    blocks = -(-count // BLOCK)

    def turn(batches):
        for batch in batches:
            yield batch.assign(turned=list((unit_rows(batch["embedding"]) @ directions).astype(np.float32)))

    turned = stored(
        vectors.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)"))
        .mapInPandas(turn, "vec_id long, embedding array<double>, block int, turned array<float>"), job)
    # Each block meets every other once, and itself.
    tiles = turned.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    return stored(
        tiles.groupBy("low", "high").applyInPandas(
            lambda tile: compare_blocks(tile, least), "vec_id long, links long, top long"), job)


def similar_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, is at least
    ``least``; all pairs are covered. ``component_id`` is the smallest vec_id
    reachable by links and ``kept`` marks that vector.

    Null and zero vectors and vectors with null or non-finite components link
    with nothing, and vectors only with others of their length. A null vec_id
    links with nothing either and is kept. Rows that repeat a vec_id count as
    separate vectors of one node.
    """
    job = "similar_vectors"
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    # Vectors of one length come from one model; there are few lengths.
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()
    if not sizes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, [
        block_links(good.where(F.size("embedding") == size["n"]), size["count"], least, job) for size in sizes])
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("top").alias("b")), job)
    found = stored(counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"), job)
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return similar_groups(read_table(spark, folder, "embeddings"))
