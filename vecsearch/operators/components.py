"""Connected components of a table of links, by contraction.

Every round, each node joins its smallest neighbour and the links are rewritten between the
joined nodes. A node with links always merges, so the number of linked nodes at least halves
and the loop ends after a logarithmic number of rounds. Each round's tables are written to
the shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.session import scratch_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is the smallest
    node reachable. Null ends and links of a node to itself are ignored."""
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = _stored(links.where(F.col("a") != F.col("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = _stored(both.groupBy(F.col("a").alias("from")).agg(F.least("from", F.min("b")).alias("to")), "steps")
        if labels is None:
            labels = step.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(step, F.col("component") == F.col("from"), "left")
            labels = _stored(moved.select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = links.join(step, F.col("a") == F.col("from")).select(F.col("to").alias("x"), "b")
        ends = ends.join(step, F.col("b") == F.col("from")).select("x", F.col("to").alias("y")).where("x != y")
        links = _stored(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
