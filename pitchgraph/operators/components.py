"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node reaches over ``links`` (a, b).

    Nodes without links, and the smallest node of each component, have no row.  Links are
    rewired by turns to the smallest neighbour of their larger and of their smaller end
    (Kiveris et al., 2014), so long chains take few rounds, and hubs are only aggregated,
    never gathered.  Nodes may be of any type that has an order.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("a")
        pairs = larger.join(lowest, "a").select(ends, F.col("low").alias("b")).where("a != b").distinct().checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
