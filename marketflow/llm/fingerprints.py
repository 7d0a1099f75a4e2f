"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every shingle is hashed once; the top bits name its bin and the smallest hash
of a bin stands for it. Empty bins borrow from filled ones by optimal
densification, and the low bits of the bins are packed into a hex string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import read_table

BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 63 - BIN_BITS
SHINGLE_WORDS = 5
# Low bits kept of each bin: two hex digits.
KEPT_BITS = 8
# Donor bins tried before all filled bins are ranked.
TRIES = 12


def donor_bin(index: Column, attempt: int) -> Column:
    """The bin that an empty one asks at this attempt; the same for every document."""
    return F.pmod(F.xxhash64(index, F.lit(attempt)), F.lit(BINS)).cast("int")


def with_fingerprint(df: DataFrame, text: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with ``name``, the fingerprint of the column ``text``.

    A text of fewer words than a shingle has one shingle, its words as they
    are; null, empty and blank texts share the fingerprint of no words.
    Letter case and white space do not count. All other columns are kept.
    """
    words, hashes, bins = f"_{name}_words", f"_{name}_hashes", f"_{name}_bins"
    size = F.size(words)
    df = df.withColumn(words, F.transform(
        F.split(F.trim(F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x09-\x0D]", " "))), " +"),
        lambda word: F.xxhash64(word)))
    at = F.sequence(F.lit(0), F.greatest(size - shingle_words, F.lit(0)))
    shingle = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]))
    # One sentinel per bin, above all its hashes, keeps the bins' order when one is empty.
    low = (1 << VALUE_BITS) - 1
    sentinels = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                            lambda b: F.shiftleft(b.cast("long"), VALUE_BITS).bitwiseOR(F.lit(low)))
    positive = F.transform(shingle, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1)))
    df = df.withColumn(hashes, F.sort_array(F.concat(positive, sentinels)))
    first = F.filter(hashes, lambda h, i: (i == 0) | (
        F.shiftright(h, VALUE_BITS) != F.shiftright(F.get(hashes, i - 1), VALUE_BITS)))
    df = df.withColumn(bins, F.transform(first, lambda h: F.nullif(h.bitwiseAND(F.lit(low)), F.lit(low))))
    filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(bins, b).isNotNull())

    def lend(value: Column, index: Column) -> Column:
        asked = [F.get(bins, donor_bin(index, attempt)) for attempt in range(TRIES)]
        ranked = F.array_min(F.transform(filled, lambda b: F.struct(F.xxhash64(index, b), F.get(bins, b).alias("v"))))
        return F.coalesce(value, *asked, ranked["v"])

    kept = F.transform(F.transform(bins, lend), lambda v: F.lpad(
        F.lower(F.hex(v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))), KEPT_BITS // 4, "0"))
    return df.withColumn(name, F.array_join(kept, "")).drop(words, hashes, bins)


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1.

    Kept bits of different bins agree by chance once in ``2**KEPT_BITS``; the
    estimate is corrected for that.
    """
    digits = KEPT_BITS // 4
    same = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0), lambda total, b: total + F.when(
        F.substr(F.col(one), b * digits + 1, F.lit(digits)) == F.substr(F.col(other), b * digits + 1, F.lit(digits)), 1
    ).otherwise(0))
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, columns: list[str], rows_per_range: int = 2000) -> DataFrame:
    """``df`` with ``next_<column>`` from the row of the next larger ``key``, the first row's after the last.

    Keys are cut into ranges of about equal rows. The first row of each range
    is also sent to the range before it, so no range needs another's rows.
    Null keys come first; rows of equal keys follow each other in any order.
    """
    ordered = df.withColumn("_key", F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key")))
    rows = df.count()
    count = min(max(1, rows // rows_per_range), 10_000)
    cuts = df.agg(F.percentile_approx(key, [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    placed = ordered.withColumn("_range", F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col(key))), F.lit(0)))
    # At most one row for each range comes to the driver.
    heads = sorted((r["_range"], r["head"]) for r in placed.groupBy("_range").agg(F.min("_key").alias("head")).collect())
    before = {here: heads[i - 1][0] for i, (here, _) in enumerate(heads)}
    first = F.create_map(*[F.lit(x) for here, head in heads for x in (here, head["key"])]) if heads else None
    if first is None:
        return df.select("*", *[F.lit(None).cast(df.schema[c].dataType).alias(f"next_{c}") for c in columns])
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    is_head = F.col(key).eqNullSafe(first[F.col("_range")])
    sent = placed.withColumn("_copy", F.explode(F.when(is_head, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))))
    sent = sent.withColumn("_to", F.when(F.col("_copy"), previous[F.col("_range")]).otherwise(F.col("_range")))
    order = "PARTITION BY _to ORDER BY _copy, _key"
    found = sent.select("*", *[F.expr(f"lead({c}) OVER ({order})").alias(f"next_{c}") for c in columns])
    return found.where("not _copy").drop("_key", "_range", "_copy", "_to")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness.

    The edited text has the last quarter of a document's characters replaced
    by as many from the start of the next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(with_fingerprint(texts, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    length = F.char_length("text")
    part = F.floor(length / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - part), F.substr("next_text", F.lit(1), part))
    both = both.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                       "next_fingerprint")
    return with_fingerprint(both, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
