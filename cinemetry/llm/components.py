"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, root).

    ``links`` holds pairs (a, b) in any direction; nulls and self-links are
    ignored.  Each round every node takes the smallest label in its
    neighbourhood, then links are moved from nodes to their labels, so long
    chains halve each round.  The number of rounds grows with the logarithm of
    the longest path.  Rounds are cut with reliable checkpoints.
    """
    edges = materialize(
        links.where("a != b").select(F.least("a", "b").alias("hi"), F.greatest("a", "b").alias("lo"))
        .select(F.col("lo").alias("node"), F.col("hi").alias("near")).distinct())
    while True:
        # Large nodes of each neighbourhood are linked to its smallest node.
        both = edges.unionAll(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("root").alias("near")))
        # Then smaller neighbours are linked to the smallest one.
        down = large.where("node != near").distinct()
        low = down.groupBy("node").agg(F.min("near").alias("root"))
        small = (down.join(low, "node").where("near != root").select(F.col("near").alias("node"), F.col("root").alias("near"))
                 .unionAll(low.select("node", F.col("root").alias("near")))).distinct()
        after = materialize(small)
        if _same(edges, after):
            return after.select("node", F.col("near").alias("root"))
        edges = after


def _same(a: DataFrame, b: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)")),
              F.bit_xor(F.xxhash64("near", "node"))]
    return a.agg(*digest).first() == b.agg(*digest).first()
