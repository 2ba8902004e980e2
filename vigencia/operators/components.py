"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.session import use_shared_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; rows with a null
    end are ignored, loops only name a node. Each round hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour. Chains shrink by
    a factor each round, so the rounds grow with the logarithm of the longest
    chain; they end once every node hangs on a node that hangs on itself. A node
    with many neighbours costs one combined minimum and a join that adaptive
    execution can split. Lineage is cut by ``checkpoint`` in the cluster's shared folder.
    """
    use_shared_checkpoints(edges.sparkSession)
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # Every edge points from the larger node to the smaller one; loops keep lone nodes.
    e = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        ends = e.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        low = ends.groupBy("e.a").agg(F.min("e.b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = e.select(F.col("b").alias("a"), F.col("a").alias("far")).join(low, "a").select(F.col("far").alias("a"), F.col("m").alias("b"))
        low = far.groupBy("a").agg(F.min("b").alias("m"))
        e = far.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.a", "e.b").distinct().checkpoint()
        spare, above = e.agg(
            F.count(F.lit(1)) - F.count_distinct("a"), F.count_distinct("b") - F.count_if(F.col("a") == F.col("b"))
        ).first()
        if spare == above == 0:  # one edge a node, and only roots at their ends
            return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
