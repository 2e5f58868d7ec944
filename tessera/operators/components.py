"""Connected components over a bipartite node–key graph.

Many linkage questions ("ids that share an email or a phone", "actors who
shared a film") are connected components of a graph whose edges go from a
node to a key.  Working on node–key edges avoids ever listing the node pairs
that share a key, so a key held by a huge number of nodes costs one
aggregation row, not a quadratic number of pairs.

The graph is contracted round by round.  Every group of nodes moves to the
smallest label it shares a key with, moves are followed one step further
(pointer jumping), and keys whose nodes all carry one label leave the graph.
So the rounds grow with the logarithm of the longest chain, and each round
works on less.  Labels, links and moves are reliable checkpoints in the shared
checkpoint folder: a lost executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (orderable ids, e.g. long); ``edges`` has
    ``node`` and ``key``.  Edges whose node is not in ``nodes`` are ignored.
    Returns ``node, component``.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
    links = (edges.select(F.col(node).alias("c"), F.col(key).alias("k"))
             .where(F.col("c").isNotNull() & F.col("k").isNotNull()).distinct()
             .join(ids.select(F.col("n").alias("c")), "c", "left_semi").checkpoint())
    labels = ids.withColumn("c", F.col("n"))
    while True:
        open_keys = (links.groupBy("k").agg(F.min("c").alias("least"), F.max("c").alias("most"))
                     .where("least < most").select("k", "least"))
        open_links = links.join(open_keys, "k").checkpoint()
        moves = open_links.groupBy("c").agg(F.min("least").alias("to")).where("`to` < c")
        further = moves.select(F.col("c").alias("to"), F.col("to").alias("beyond"))
        moves = (moves.join(further, "to", "left")
                 .select("c", F.coalesce("beyond", "to").alias("to")).checkpoint())
        if moves.isEmpty():
            break
        links = (open_links.join(moves, "c", "left")
                 .select(F.coalesce("to", "c").alias("c"), "k").distinct())
        labels = (labels.join(moves, "c", "left")
                  .select("n", F.coalesce("to", "c").alias("c")).checkpoint())
    return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
