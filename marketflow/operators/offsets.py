"""Completeness of consumed topics: which offsets were missed or received again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1_000_000  # offsets of a topic partition that are put in order together


def offset_ranges(received: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets that were missed or received more than once.

    ``received`` has one row (partition, offset) per received message. The
    result has partition, kind ('missing' or 'repeated'), first_offset,
    last_offset (both included) and offsets, the length. An offset is missing
    if it lies between two received ones. A range is as long as possible.

    Offsets are ordered in blocks; only the blocks' first offsets and the
    ranges found in them are ordered over a whole topic partition.
    """
    block = F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block")
    seen = received.select("partition", "offset", block).groupBy("partition", "block", "offset").agg(F.count("*").alias("n"))
    in_block = Window.partitionBy("partition", "block").orderBy("offset")
    after = seen.groupBy("partition", "block").agg(F.min("offset").alias("first")).select(
        "partition", "block", F.lead("first").over(Window.partitionBy("partition").orderBy("block")).alias("after"))
    following = seen.join(after, ["partition", "block"]).withColumn("next", F.coalesce(F.lead("offset").over(in_block), "after"))
    missing = following.where(F.col("next") > F.col("offset") + 1).select(
        "partition", F.lit("missing").alias("kind"), (F.col("offset") + 1).alias("first_offset"), (F.col("next") - 1).alias("last_offset"))
    # Neighbouring offsets keep their distance to their place in order.
    runs = seen.where("n > 1").withColumn("run", F.col("offset") - F.row_number().over(in_block)).groupBy("partition", "block", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    order = Window.partitionBy("partition").orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(order) + 1, F.lit(True)).cast("int")
    repeated = runs.withColumn("begins", begins).withColumn("range", F.sum("begins").over(order)).groupBy("partition", "range").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset")).select(
        "partition", F.lit("repeated").alias("kind"), "first_offset", "last_offset")
    return missing.union(repeated).withColumn("offsets", F.col("last_offset") - F.col("first_offset") + 1)
