"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Each turn first hangs every node's larger neighbours on its smallest
    neighbour, then does the same with the smaller ones; a component ends as a star
    around its smallest node after about log(nodes) turns. Minima are combined before
    the shuffle, and every turn's edges are written to shared storage. Nodes without a
    link to another node do not appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = stored(large, "links")
        small = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        edges = stored(
            large.join(small, F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
