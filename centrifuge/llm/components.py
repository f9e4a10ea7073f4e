"""Connected components of a graph that no machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centrifuge.llm.frames import settled


def component_labels(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns a > b) to the smallest node it reaches, as ``(node, root)``.

    Nodes other than the roots are returned.  Each pass first ties the larger
    neighbours of a node to its smallest neighbour, then its smaller neighbours;
    the number of passes grows with the logarithm of the longest path.  A node's
    smallest neighbour is an aggregate, so a node with very many links shrinks
    before it is shuffled.
    """
    edges, state = settled(links), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = (edges.join(least, edges["b"] == least["node"]).select("a", F.col("m").alias("b"))
                 .where("a != b").distinct())
        large = settled(large)
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.a", "e.b").where("a != b").distinct()
        edges = settled(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
