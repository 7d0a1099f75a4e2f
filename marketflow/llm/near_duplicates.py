"""Near-duplicate documents by circulant MinHash.

Two permutations make every signature coordinate: the first scatters word
shingles over a ring, the second ranks the ring's places and is shifted by
one place per coordinate. Bands of coordinates give candidates, and every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import connected_components, read_table, stored

RING_BITS = 20
BANDS = 32
ROWS_PER_BAND = 5
# Documents on each side of one block comparison.
BLOCK = 128

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a text.

    A-Z are lower-cased and words are runs of non-white-space. A text with
    fewer words is one shingle; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = len(hashed) - size + 1
    mixed = hashed[:n].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashed[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


@lru_cache(maxsize=2)
def ranked_ring(coordinates: int) -> np.ndarray:
    """Row p holds the ranks of the ring's places p, p+1, ... (a view, not a copy)."""
    ranks = np.random.default_rng(20).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Smallest rank over the set for each shift of the second permutation."""
    places = (shingles >> np.uint64(64 - RING_BITS)).astype(np.int64)
    ring = ranked_ring(coordinates)
    out = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(places), 20_000):
        np.minimum(out, ring[places[start : start + 20_000]].min(axis=0), out=out)
    return out


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    keys = np.arange(len(coordinates) // rows, dtype=np.uint64) * MIX
    for column in coordinates.reshape(-1, rows).T:
        keys = ((keys ^ (keys >> np.uint64(31))) + column.astype(np.uint64)) * MIX
    return keys.view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) per document; set_key is null for empty sets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text, shingle_words)
                if not len(shingles):
                    out.append((doc_id, 0, None, None))
                    continue
                key = hashlib.blake2b(shingles.tobytes(), digest_size=12).hexdigest()
                out.append((doc_id, len(shingles), key, band_keys(signature(shingles, bands * rows), rows)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_key string, bands array<long>"
    )


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``percent`` similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = lru_cache(maxsize=64)(lambda text: shingle_set(text, shingle_words))
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = shingle_set(one, shingle_words), common(other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    with_a = stored(pairs, "near_duplicates").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def links_in_block(block: pd.DataFrame, shingle_words: int, percent: int) -> pd.DataFrame:
    """Links that join separate components of one block, found by exact comparison.

    Every row marked ``outside`` is compared with every row that isn't. The
    shared counts of all pairs come from products of 0/1 matrices over the
    shingles that occur in several rows.
    """
    sets = [shingle_set(text, shingle_words) for text in block["text"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = times[column] > 1
    column = np.unique(column[repeated], return_inverse=True)[1]
    owner = owner[repeated]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    outside = np.flatnonzero(block["outside"])
    inside = np.flatnonzero(~block["outside"])
    shared = np.zeros((len(outside), len(inside)), np.float32)
    step = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        matrix = np.zeros((len(sets), step), np.float32)
        matrix[owner[low:high], column[low:high] - start] = 1
        shared += matrix[outside] @ matrix[inside].T
    union = sizes[outside][:, None] + sizes[inside][None, :] - shared
    root = {c: c for c in block["component"]}

    def find(c: int) -> int:
        while root[c] != c:
            c = root[c]
        return c

    node, component, found = block["node"].to_numpy(), block["component"].to_numpy(), []
    for i, j in zip(*np.nonzero((shared > 0) & (100 * shared >= percent * union)), strict=True):
        x, y = outside[i], inside[j]
        one, other = find(component[x]), find(component[y])
        if one != other:
            root[one] = other
            found.append((node[x], node[y]))
    return pd.DataFrame(found, columns=["a", "b"])


def links_left(members: DataFrame, labels: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between documents that share a band but are still in two components.

    A document is compared with the whole of the largest component of its
    band, and with all others that share a band with that component. The
    comparison is cut into blocks, so a group of any size spreads over many
    tasks, and only links that join components come back.
    """
    job = "near_duplicates"
    placed = stored(
        members.join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")),
        job,
    )
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    # A band of two has been settled by comparing its members.
    open_bands = stored(
        sizes.groupBy("band").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main"),
                                  F.count("*").alias("parts"))
        .where("parts > 1 and size > 2").select("band", F.col("main.component").alias("main")),
        job,
    )
    outside = stored(
        placed.join(open_bands, "band").where("component <> main").select("main", "node", "component").distinct(), job)
    mains = outside.select("main").distinct()
    inside = stored(
        placed.select(F.col("component").alias("main"), "node", "component").distinct()
        .join(mains, "main", "left_semi").union(outside), job)
    blocks = stored(
        outside.groupBy("main").agg(F.count("*").alias("rows"))
        .join(inside.groupBy("main").agg(F.count("*").alias("columns")), "main")
        .select("main", F.ceil(F.col("rows") / BLOCK).alias("rows"), F.ceil(F.col("columns") / BLOCK).alias("columns")),
        job,
    )

    def spread(side: DataFrame, own: str, other: str, is_outside: bool) -> DataFrame:
        cut = side.join(blocks, "main").withColumn(own, F.expr(f"pmod(xxhash64(node), {own})"))
        cut = cut.withColumn(other, F.explode(F.expr(f"sequence(0, {other} - 1)")))
        return cut.select("main", "rows", "columns", "node", "component", F.lit(is_outside).alias("outside"))

    cells = stored(spread(outside, "rows", "columns", True).union(spread(inside, "columns", "rows", False)), job)
    return (
        cells.join(texts.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("main", "rows", "columns")
        .applyInPandas(lambda block: links_in_block(block, shingle_words, percent), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``100 * shared >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest doc_id reachable by links
    and ``kept`` marks that document. Documents of equal sets form one class,
    and only one member of a class is compared further. Each band's members
    are compared with its best connected one first; those still apart are
    then compared in blocks, so no candidate is left out.

    Null and empty texts link with nothing. A null doc_id gets a null
    component and is kept. Rows that repeat a doc_id count as one document
    with several texts. Other columns of ``docs`` are ignored.
    """
    job = "near_duplicates"
    prints = stored(fingerprints(docs, shingle_words, bands, rows), job)
    classes = stored(
        prints.where("set_key is not null and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
        job,
    )
    banded = classes.select(F.explode("bands").alias("band"), "node")
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), job)
    members = stored(banded.join(shared, "band").select("band", "node", "size"), job)
    company = stored(members.groupBy("node").agg(F.sum("size").alias("company")), job)
    texts = stored(
        docs.select("doc_id", "text").join(company.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), job)

    pivots = stored(
        members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("pivot"))
        .select("band", "pivot.node"), job)
    pairs = members.select("band", F.col("node").alias("a")).join(pivots, "band").where("a <> node")
    links = stored(confirmed(pairs.select("a", F.col("node").alias("b")).distinct(), texts, shingle_words, percent), job)
    labels = connected_components(links, job)
    more = stored(links_left(members, labels, texts, shingle_words, percent), job)
    if not more.isEmpty():
        labels = connected_components(links.union(more), job)

    of_class = stored(
        classes.select("set_key", "node").join(labels, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component")), job)
    return (
        prints.drop("bands").join(of_class, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def deduplicate(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` whose document represents its near-duplicate group.

    Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, **options)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
