"""Inference on a small graph made up for the test, with properties that feed one another."""

from __future__ import annotations

from pitchgraph.functions.rdf import NS, RDF_TYPE
from pitchgraph.operators.inference import inferred_facts

PROPERTIES = [
    ("knows", "object", [NS + "Player"], NS + "Player", True),
    ("owns", "object", ["Person", "Firm"], NS + "Club", False),
    ("age", "datatype", [NS + "Player"], "integer", False),
    (RDF_TYPE, "object", [], "Class", False),
]


def test_rules_apply_until_nothing_follows(spark):
    properties = spark.createDataFrame(PROPERTIES, "property string, kind string, domains array<string>, range string, symmetric boolean")
    triples = spark.createDataFrame(
        [("a", "knows", "b", "iri"), ("c", "owns", "a", "iri"), ("d", "age", "7", "literal"), ("d", "other", "a", "iri"), ("e", "knows", "x", "literal")],
        "s string, p string, o string, o_kind string")
    found = {tuple(r) for r in inferred_facts(triples, properties).collect()}
    player, club = NS + "Player", NS + "Club"
    assert found == {
        ("b", "knows", "a", False), ("a", RDF_TYPE, player, True), ("b", RDF_TYPE, player, False), ("a", RDF_TYPE, club, True),
        ("d", RDF_TYPE, player, False), ("e", RDF_TYPE, player, False),
        (player, RDF_TYPE, "Class", False), (club, RDF_TYPE, "Class", False), ("Class", RDF_TYPE, "Class", False),
    }


def test_nothing_follows_from_an_empty_graph(spark):
    properties = spark.createDataFrame(PROPERTIES, "property string, kind string, domains array<string>, range string, symmetric boolean")
    assert inferred_facts(spark.createDataFrame([], "s string, p string, o string, o_kind string"), properties).isEmpty()
