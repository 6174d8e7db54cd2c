"""Connected components of an undirected graph of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for the nodes of ``a``
    and ``b`` in ``links``.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours to the smallest, which flattens the graph to stars
    in a number of rounds that grows with the logarithm of its size. Rounds are
    written to the checkpoint folder, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter(
        "high > low").distinct().checkpoint()
    while True:
        both = edges.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("end")).select("end.*")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        # Larger neighbours of a node go to the smallest id around it.
        lifted = both.filter("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # Smaller neighbours of a node, and the node, go to the smallest of them.
        least = lifted.groupBy("high").agg(F.min("low").alias("least"))
        joined = lifted.join(least, "high")
        after = joined.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
