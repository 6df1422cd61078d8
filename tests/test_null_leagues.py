"""Look-ups where the crosswalk has null ids or a club has no league name. Rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck_for
from pitchgraph.plans import careers, club_groups, clubs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The odd tables; each league has a second crosswalk row without an id, and some clubs no league name."""
    out, given = str(tmp_path_factory.mktemp("nulls")), f"{data_root()}/odd"
    for name in ("players_raw", "clubs_raw", "league_crosswalk"):
        rows = spark.read.parquet(f"{given}/{name}.parquet")
        if name == "league_crosswalk":
            rows = rows.unionByName(rows.selectExpr("league_name", "league_nationality_name", "CAST(null AS long) league_id", "league_level"))
        if name == "clubs_raw":
            rows = rows.selectExpr("* EXCEPT (league_name)", "CASE WHEN team_id % 5 <> 0 THEN league_name END league_name")
        rows.coalesce(1).write.parquet(f"{out}/tmp-{name}")
        part = next(f for f in os.listdir(f"{out}/tmp-{name}") if f.endswith(".parquet"))
        os.rename(f"{out}/tmp-{name}/{part}", f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(("query", "sql"), [
    (careers.player_league_lookup, careers.PLAYER_LEAGUE_LOOKUP_SQL),
    (clubs.crosswalk_league_ids, clubs.CROSSWALK_LEAGUE_IDS_SQL),
    (club_groups.fill_club_prestige, club_groups.FILL_CLUB_PRESTIGE_SQL),
])
def test_nulls_do_not_win(spark, folder, query, sql):
    expected = duck_for(folder).execute(sql).df()
    assert len(expected) > 400
    assert_same_rows(query(spark, folder), expected)
