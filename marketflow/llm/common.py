"""Helpers shared by the corpus operators: tables between steps, word splitting, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.session import new_run_dir

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared storage and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    ``component`` is the smallest node of the component. Each round maps
    every node to its smallest neighbour and contracts the graph, so a star
    of any size collapses at once and a chain shrinks by a constant factor.
    No round brings nodes or edges to the driver. Empty edges give an empty
    table; self-links and repeated links are harmless.
    """
    graph = stored(edges.where("a <> b").select("a", "b").distinct(), job)
    labels = None
    while not graph.isEmpty():
        both = graph.union(graph.select("b", "a"))
        hook = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("parent")), job
        )
        if labels is None:
            labels = hook.select("node", F.col("parent").alias("component"))
        else:
            step = hook.select(F.col("node").alias("component"), "parent")
            labels = stored(
                labels.join(step, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                job,
            )
        left = hook.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = hook.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        graph = stored(
            graph.join(left, "a").join(right, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            job,
        )
    if labels is None:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
