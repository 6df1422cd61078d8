"""What changes when one version of a graph replaces another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.sources.ntriples import TRIPLE_COLUMNS


def triple_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every triple of either graph with its ``side``: added, removed or kept.

    Triples are equal if all their parts are, null equalling null; repeated ones count once.
    Both graphs meet in one grouped pass, so neither is joined with the other.
    """
    both = old.select(*TRIPLE_COLUMNS, F.lit(1).alias("side")).unionByName(new.select(*TRIPLE_COLUMNS, F.lit(2).alias("side")))
    sides = both.groupBy(*TRIPLE_COLUMNS).agg(F.bit_or("side").alias("side"))
    return sides.withColumn("side", F.element_at(F.array(*map(F.lit, ("removed", "added", "kept"))), F.col("side")))


def property_changes(changes: DataFrame) -> DataFrame:
    """(s, p, change, n_added, n_removed, n_kept): the properties of a node whose objects differ.

    ``changes`` is the result of ``triple_changes``. A property that the old graph lacks at this
    node is added, one that the new graph lacks removed, any other changed.
    """
    counts = changes.groupBy("s", "p").agg(*(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in ("added", "removed", "kept")))
    change = F.when(F.col("n_removed") + F.col("n_kept") == 0, "added").when(F.col("n_added") + F.col("n_kept") == 0, "removed").otherwise("changed")
    return counts.where("n_added + n_removed > 0").select("s", "p", change.alias("change"), "n_added", "n_removed", "n_kept")
