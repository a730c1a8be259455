"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node, where root is the smallest node it can reach.

    ``links`` has two columns of long ids, in any order, repeats included. Each round
    ties the larger neighbours of a node to its smallest neighbour, then the smaller
    ones, until all nodes hang on their root; long chains shrink by a constant factor
    or better a round. Neighbours are never gathered in one place: a node's smallest is
    an aggregate, joined back to its links.
    """
    a, b = links.columns
    edges = settled(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != state:
        state = now
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        up = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(least, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = settled(down.union(least.select("node", F.col("low").alias("root"))).distinct())
    return edges
