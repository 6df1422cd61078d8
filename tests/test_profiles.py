"""Column profiles, samples and league roll-ups, compared with pandas over the same tables."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import assert_same_rows, data_root, duck_for
from pitchgraph.plans import clubs, graph, players

TABLES = ("players_raw", "clubs_raw")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return f"{data_root()}/{request.param}"


def shares(folder, count, names):
    """Counts and percentages of the columns in which ``count`` finds any value."""
    rows = []
    for table in TABLES:
        frame = pd.read_parquet(f"{folder}/{table}.parquet")
        found = [(c, int(count(frame[c]).sum())) for c in frame.columns]
        rows += [(table, c, n, 100 * n / len(frame)) for c, n in found if n]
    return pd.DataFrame(rows, columns=["table_name", "column_name", *names])


def test_null_profile(spark, folder):
    assert_same_rows(clubs.column_null_profile(spark, folder), shares(folder, lambda c: c.isna(), ["n_null", "pct_null"]))


def test_blank_profile(spark, folder):
    assert_same_rows(clubs.column_blank_profile(spark, folder), shares(folder, lambda c: c == "", ["n_blank", "pct_blank"]))


def test_sparse_columns(spark, folder):
    frame = pd.read_parquet(f"{folder}/clubs_raw.parquet")
    expected = []
    for c in frame.columns:
        null, blank = 100 * frame[c].isna().mean(), 100 * (frame[c] == "").mean()
        if max(null, blank) >= 30:
            expected.append((c, "null", null) if null >= 30 else (c, "blank", blank))
    assert_same_rows(clubs.sparse_club_columns(spark, folder), pd.DataFrame(expected, columns=["column_name", "reason", "pct"]))
    assert set(clubs.kept_club_columns(spark, folder)) == set(frame.columns) - {c for c, *_ in expected}


def test_approximate_results_are_near_the_exact_ones(spark, folder):
    con = duck_for(folder)
    exact = dict(con.execute("SELECT league_name, count(DISTINCT player_id) FROM players_raw WHERE league_name <> '' GROUP BY 1").fetchall())
    found = {r["league_name"]: r["n_players"] for r in players.approx_players_per_league(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_club_triples_state_every_value_once(spark, folder):
    frame = pd.read_parquet(f"{folder}/clubs_raw.parquet").drop_duplicates(["team_id", "fifa_version"])
    triples = clubs.club_graph_triples(spark, folder).toPandas()
    assert not triples.duplicated().any()
    counts = triples["p"].str.rsplit("/", n=1).str[-1].value_counts()
    for column in ("overall", "domestic_prestige", "transfer_budget_eur", "club_worth_eur"):
        assert counts[column] == frame[column].notna().sum()
    assert counts["part_of_league"] == frame["league_id"].notna().sum()
    assert counts["rival_with"] == frame["rival_team"].notna().sum()
    budget = triples[triples["p"].str.endswith("/transfer_budget_eur")]["o"].astype(float)
    assert sorted(budget) == sorted(frame["transfer_budget_eur"].dropna())


def test_features_are_standardized_over_training_players(spark, folder):
    z = graph.standardize_features(spark, folder).toPandas()
    train = z[z["split"] == "train"]
    for column in ("overall_z", "age_z", "physic_z"):
        assert abs(train[column].mean()) < 1e-9
        assert abs(train[column].std(ddof=0) - 1) < 1e-9
    assert z["iri"].is_unique
