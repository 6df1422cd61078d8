"""Queries that need a step's rows several times store them, instead of working them out again from the whole graph."""

from __future__ import annotations

import pytest

from conftest import data_root
from pitchgraph.functions.rdf import NS, RDF_TYPE
from pitchgraph.plans.graph import differences, encode, player_groups, split_triples_by_player, standardize_features
from pitchgraph.plans.graph_faults import unseen_entity_report


@pytest.fixture
def triples(spark, tmp_path):
    rows = [(f"{NS}Player_{i}_20", RDF_TYPE, f"{NS}Player", "iri", None, None) for i in range(10)]
    rows += [(f"{NS}Club_1_20", f"{NS}signed", f"{NS}Player_3_20", "iri", None, None)]
    path = str(tmp_path / "graph")
    spark.createDataFrame(rows, "s string, p string, o string, o_kind string, datatype string, lang string").write.parquet(path)
    return spark.read.parquet(path)


def test_players_are_sought_once(triples):
    groups = player_groups(triples)
    assert groups.count() == 10
    assert not groups.inputFiles()


def test_split_triples_are_stored_for_encoding(triples):
    encoded, entities, _ = encode(split_triples_by_player(triples, player_groups(triples)))
    assert (encoded.count(), entities.count()) == (11, 12)
    assert not set(encoded.inputFiles()) & set(triples.inputFiles())


def test_features_are_stored_for_scaling(spark):
    files = standardize_features(spark, f"{data_root()}/odd").inputFiles()
    assert files and all("/features/" in f for f in files)


def test_differences_of_two_sets(spark):
    left, right = (spark.createDataFrame(rows, "a int, b string") for rows in ([(1, None), (2, "x"), (3, "y")], [(1, None), (2, "z")]))
    assert differences(left, right) == (2, 1)
    assert differences(left, left) == (0, 0)


def test_split_triples_are_stored_for_the_report(spark):
    files = unseen_entity_report(spark, f"{data_root()}/odd").inputFiles()
    assert files and all("/split_triples/" in f for f in files)
