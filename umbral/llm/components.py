"""Connected components of a graph by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umbral.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``root``, both bigint.

    ``links`` has bigint columns ``a`` and ``b``; loops and repeats do no harm.
    ``root`` is one node of the component. Each pass joins every node to the
    neighbour that a fresh random order puts first, then contracts the links, so
    the graph shrinks by a constant factor a pass, long chains included. Nodes
    with very many links are pre-aggregated before the shuffle.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("to"))
        ways = links.select("a", "b").union(links.select("b", "a")).select(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("way"))
        first = stored(ways.groupBy("node").agg(F.min("way").alias("way")).select("node", "way.to"), "contraction")
        labels = stored(
            labels.join(first.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "labels"
        )
        left = links.join(first.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
        both = left.join(first.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
        links = stored(both.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    return labels
