"""A signed summary of a dataset: one hash tree per group of rows, one root above them all.

Who knows the root can check a single row with its proof, the hashes beside its path, without
the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import stored
from pitchgraph.operators.ranking import global_rank

#: Nodes under one parent, as bits of a rank: runs of 8.
RUN_BITS = 3
#: Levels of the tree that are nested into one row; a block holds 4096 nodes at most.
LEVELS = 4
BLOCK_BITS = RUN_BITS * LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written with its length in bytes, so that no two rows run together."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def has_parents(size: Column, level: int) -> Column:
    """Whether a tree of ``size`` leaves has more than one node at a level, counted from the leaves."""
    return size > (1 << RUN_BITS * level)


def rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of consecutive nodes, with the tree above them as nested structs.

    The digits of a node's place are grouped away one after the other. All nodes of a block are
    dealt to one task first, so that only they are shuffled.
    """
    digits = [F.shiftright("place", RUN_BITS * k).bitwiseAND((1 << RUN_BITS) - 1).alias(f"digit{k}") for k in range(LEVELS)]
    rows = nodes.select(
        "tree", "size", F.shiftright("place", BLOCK_BITS).alias("block"), *digits, F.struct("digest", "row").alias("node"))
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        keys = ["tree", "size", "block", *(f"digit{k}" for k in range(level + 1, LEVELS))]
        run = F.array_sort(F.collect_list(F.struct(f"digit{level}", "node"))).getField("node")
        rows = rows.groupBy(*keys).agg(run.alias("run"))
        digest = F.when(has_parents(F.col("size"), level), joined_digest(F.col("run.digest"))).otherwise(F.col("run")[0]["digest"])
        rows = rows.select(*keys, F.struct(digest.alias("digest"), "run").alias("node"))
    return rows


def proofs_below(node: Column, size: Column, above: Column, level: int = LEVELS - 1) -> Column:
    """Array of all nodes at the bottom of a block, each with the steps from it up to the root."""

    def below(child: Column, place: Column) -> Column:
        others = F.filter(node["run"]["digest"], lambda _, n: n != place)
        step = F.when(has_parents(size, level), F.array(F.struct(place.alias("place"), others.alias("siblings"))))
        steps = F.concat(F.coalesce(step, F.array().cast("array<struct<place:int,siblings:array<string>>>")), above)
        if level:
            return proofs_below(child, size, steps, level - 1)
        return F.struct(child["row"].alias("row"), child["digest"].alias("digest"), steps.alias("proof"))

    found = F.transform(node["run"], below)
    return F.flatten(found) if level else found


def with_proofs(nodes: DataFrame, largest: int, whole: bool = False) -> DataFrame:
    """The rows of all nodes with the roots above them and their proofs.

    ``nodes``: tree, size (of that tree), place (in it, from 0), digest, row. ``largest`` is the
    size of the largest tree. With ``whole`` there is one tree, whose root is the last; otherwise
    the trees' roots, in order of ``tree``, are the leaves of a last tree.
    """
    blocks = stored(rolled_up(nodes))
    tops = blocks.select("tree", "size", "block", "node.digest")
    if largest > 1 << BLOCK_BITS:
        size = F.shiftright(F.col("size") + ((1 << BLOCK_BITS) - 1), BLOCK_BITS)
        upper = tops.select("tree", size.alias("size"), F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("row"))
        above = with_proofs(upper, (largest - 1 >> BLOCK_BITS) + 1, whole)
    elif whole:
        no_steps = F.array().cast("array<struct<place:int,siblings:array<string>>>")
        above = tops.select(F.struct("tree", "block").alias("row"), F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                            no_steps.alias("proof"))
    else:
        roots, count = global_rank(tops, ["tree"], "place")
        roots = roots.select(F.lit(None).cast("string").alias("tree"), F.lit(count).cast("long").alias("size"), "place", "digest",
                             F.struct("tree", "block", "digest").alias("row"))
        above = with_proofs(roots, count, whole=True).withColumn("subroot", F.col("row.digest"))
    # A block and the way up from it meet by grouping: both are one row.
    halves = blocks.select("tree", "block", F.struct("size", "node").alias("below")).unionByName(
        above.select("row.tree", "row.block", F.struct("subroot", "root", "proof").alias("above")), allowMissingColumns=True)
    met = halves.groupBy("tree", "block").agg(F.first("below", True).alias("below"), F.first("above", True).alias("above"))
    leaves = proofs_below(F.col("below.node"), F.col("below.size"), F.col("above.proof"))
    return met.select("above.subroot", "above.root", F.explode(leaves).alias("leaf")).select(
        "leaf.row", "leaf.digest", "subroot", "root", "leaf.proof")


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Adds to every row the root of its group's hash tree, the root of all, and its proof.

    ``leaf`` names the column with the row's digest (see ``row_digest``). A group's leaves stand
    in order of ``key``, equal keys in order of their digests; while there are several nodes,
    every 8 consecutive ones are hashed into one, a last run of fewer too. A lone leaf is its
    group's root. The groups' roots, in order of ``group``, are hashed likewise. Nulls in either
    column come first. ``proof`` lists the steps up to the root: the node's place in its run and
    its siblings' digests. Repeated rows are leaves of their own; an empty table gives an empty
    result. Columns called subroot, root or proof are replaced. Only the columns given are
    shuffled, so pass digests in place of long texts.
    """
    rows = rows.drop("subroot", "root", "proof")
    slim = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    ranked, count = global_rank(slim, ["tree", "key", "digest"], "rank")
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size")).withColumnRenamed("tree", "name")
    nodes = ranked.join(trees, F.col("tree").eqNullSafe(F.col("name"))).withColumn("place", F.col("rank") - F.col("first"))
    largest = trees.agg(F.max("size")).first()[0] or 0
    return with_proofs(nodes.select("tree", "size", "place", "digest", "row"), largest).select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; equal to the known root if the row is unchanged."""

    def parent(digest: Column, step: Column) -> Column:
        before, after = F.slice(step["siblings"], 1, step["place"]), F.slice(step["siblings"], step["place"] + 1, 1 << RUN_BITS)
        return F.sha2(F.concat(F.array_join(before, ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests, from the leaf's up to the root's."""
    return joined_digest(F.flatten(proof["siblings"]))
