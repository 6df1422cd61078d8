"""Statements that follow from a graph and the declared properties of its ontology."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.functions.rdf import CLASSES, NS, RDF_TYPE
from pitchgraph.session import checkpoint_root


def implied(links: DataFrame, properties: DataFrame) -> DataFrame:
    """(s, p, o) that follow from single statements: the other direction of symmetric
    properties, and the classes of subjects and objects.

    ``links`` has s, p, o and ``node``, whether the object is a node.  Several domains are
    alternatives, so they tell nothing about a subject.
    """
    domains = F.array_distinct("domains")
    rules = properties.select(
        F.col("property").alias("p"),
        F.col("symmetric").alias("both_ways"),
        F.when(F.size(domains) == 1, F.element_at(domains, 1)).alias("domain"),
        F.when(F.col("kind") == "object", F.col("range")).alias("target"),
    )
    back = F.struct(F.col("o").alias("s"), "p", F.col("s").alias("o"))

    def typed(node: str, cls: str) -> Column:
        return F.struct(F.col(node).alias("s"), F.lit(RDF_TYPE).alias("p"), F.col(cls).alias("o"))

    turned = F.col("node") & F.col("both_ways")
    facts = F.array(
        F.when(turned, back),
        F.when(F.col("domain").isNotNull(), typed("s", "domain")),
        F.when(turned & F.col("domain").isNotNull(), typed("o", "domain")),
        F.when(F.col("node") & F.col("target").isNotNull(), typed("o", "target")),
        F.when(turned & F.col("target").isNotNull(), typed("s", "target")),
    )
    return links.join(rules, "p").select(F.inline(F.array_compact(facts))).distinct()


def inferred_facts(triples: DataFrame, properties: DataFrame, classes: Sequence[str] = CLASSES, namespace: str = NS) -> DataFrame:
    """(s, p, o, conflict): all that follows from ``triples`` without being among them.

    Every rule has one premise, so each pass looks only at what the last one added.  conflict
    tells that s belongs to two or more of ``classes``, which are disjoint.
    """
    checkpoint_root(triples.sparkSession)
    known = triples.where("o_kind != 'literal'").select("s", "p", "o")
    fresh = triples.select("s", "p", "o", (F.col("o_kind") != "literal").alias("node"))
    added = None
    while True:
        new = implied(fresh, properties).join(known, ["s", "p", "o"], "left_anti").checkpoint()
        if added is not None and new.isEmpty():
            break
        added = new if added is None else added.unionByName(new)
        known = known.unionByName(new)
        fresh = new.withColumn("node", F.lit(True))
    disjoint = known.where((F.col("p") == RDF_TYPE) & F.col("o").isin([namespace + c for c in classes]))
    torn = disjoint.groupBy("s").agg(F.count_distinct("o").alias("n")).where("n > 1").select("s", F.lit(True).alias("torn"))
    return added.join(torn, "s", "left").select("s", "p", "o", F.coalesce("torn", F.lit(False)).alias("conflict"))
