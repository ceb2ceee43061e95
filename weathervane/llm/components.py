"""Connected components of a table of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MOST_BROADCAST_ROWS = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links ``a``, ``b``.

    Alternates two steps until every node hangs directly below the smallest of
    its component: every node's larger neighbours are hung below its smallest
    neighbour, then its smaller ones.  The number of rounds grows with the
    logarithm of the longest path, links never multiply, and a node with very
    many neighbours is only aggregated.  Each round is cut from its lineage by
    a checkpoint.  Up to a million nodes are broadcast, here and where the
    result is joined, so that links aren't shuffled for them.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    edges = edges.distinct().checkpoint()
    while True:
        ends = edges.select(F.explode(F.array(
            F.struct("node", F.col("parent").alias("other")),
            F.struct(F.col("parent").alias("node"), F.col("node").alias("other")))).alias("end")).select("end.*")
        nodes = ends.groupBy("node").agg(
            F.min("other").alias("least"), F.max("other").alias("most"),
            F.max(F.when(F.col("other") < F.col("node"), F.col("other"))).alias("parent")).checkpoint()
        # In a finished component only the smallest node has larger neighbours, and the others have no second parent.
        count, unfinished = nodes.agg(
            F.count("node"), F.expr("count_if(parent > least or parent is not null and most > node)")).first()
        small = F.broadcast if count <= MOST_BROADCAST_ROWS else lambda table: table
        smallest = small(nodes.select("node", F.least("node", "least").alias("component")))
        if not unfinished:
            return smallest
        hung = ends.where("other > node").join(smallest, "node").select(
            F.col("other").alias("node"), F.col("component").alias("parent"))
        least = small(hung.groupBy("node").agg(F.min("parent").alias("least")))
        edges = hung.join(least, "node").select(
            F.when(F.col("parent") > F.col("least"), F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("parent")).checkpoint()
