"""Writing job tables.

Each run writes into its own folder (see :func:`marketflow.session.new_run_dir`)
with mode ``errorifexists``: a rerun produces a new, complete snapshot and
never appends to, or deletes, an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, sort_within: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    if partition_by:
        # Cluster rows of one partition value together so each task writes
        # few files per folder.
        df = df.repartition(*partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
