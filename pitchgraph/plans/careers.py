"""Queries that follow players from season to season: transfers, loans, join dates and leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchgraph.functions.columns import binary_flag, composite_key, mint_iri
from pitchgraph.functions.rdf import NS
from pitchgraph.operators.graph import explode_triples, triple
from pitchgraph.plans.clubs import smallest_league
from pitchgraph.plans.players import parse_join_date
from pitchgraph.session import scratch_path
from pitchgraph.sources.tables import PLAYER_KEY, distinct_clubs, distinct_players, read_table


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of club between a player's successive seasons; null means no club."""
    career = Window.partitionBy("player_id").orderBy("fifa_version")
    seasons = distinct_players(spark, data_dir).select(
        *PLAYER_KEY,
        F.lag("fifa_version").over(career).alias("from_version"),
        F.lag("club_team_id").over(career).alias("from_team_id"),
        F.col("club_team_id").alias("to_team_id"),
    )
    return seasons.where(F.col("from_version").isNotNull() & ~F.col("from_team_id").eqNullSafe(F.col("to_team_id")))


PLAYER_TRANSFERS_SQL = """
WITH p AS (SELECT DISTINCT player_id, fifa_version, club_team_id FROM players_raw),
prev AS (SELECT a.player_id, a.fifa_version, max(b.fifa_version) AS from_version
         FROM p a JOIN p b ON a.player_id = b.player_id AND b.fifa_version < a.fifa_version GROUP BY 1, 2)
SELECT prev.*, b.club_team_id AS from_team_id, a.club_team_id AS to_team_id
FROM prev JOIN p a USING (player_id, fifa_version)
JOIN p b ON b.player_id = prev.player_id AND b.fifa_version = prev.from_version
WHERE a.club_team_id IS DISTINCT FROM b.club_team_id
"""


def players_without_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons at a club whose joining date is missing or no date, with their loan flag."""
    free = F.coalesce((F.col("club_name") == "") | (F.col("league_name") == ""), F.lit(False))
    undated = distinct_players(spark, data_dir).where(parse_join_date(F.col("club_joined_date")).isNull() & ~free)
    return undated.select(
        *PLAYER_KEY, "long_name", "club_name", binary_flag(F.col("club_loaned_from"), "", invert=True).alias("on_loan")
    )


PLAYERS_WITHOUT_JOIN_DATE_SQL = """
SELECT DISTINCT player_id, fifa_version, long_name, club_name,
       CAST(CASE WHEN club_loaned_from <> '' THEN 1 WHEN club_loaned_from = '' THEN 0 END AS INTEGER) AS on_loan
FROM players_raw
WHERE NOT coalesce(club_name = '' OR league_name = '', false)
  AND NOT coalesce(regexp_full_match(club_joined_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(club_joined_date, '%Y-%m-%d') IS NOT NULL, false)
"""


def player_league_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, id and level of each player season's league, from the crosswalk.

    The country is that of the player's club in its latest version, so a missing club season
    does no harm.  Where the crosswalk lacks the league there, as for clubs that play abroad,
    it is the only country that the crosswalk has for the league's name.
    """
    league_name = F.trim("league_name").alias("league_name")
    players = distinct_players(spark, data_dir).select(*PLAYER_KEY, "club_team_id", "club_name", league_name)
    homes = distinct_clubs(spark, data_dir).groupBy(
        F.col("team_id").alias("club_team_id"), F.col("team_name").alias("club_name"), league_name
    ).agg(F.max_by("nationality_name", "fifa_version").alias("country"))
    leagues = read_table(spark, data_dir, "league_crosswalk").groupBy(
        league_name, F.col("league_nationality_name").alias("country")
    ).agg(smallest_league().alias("best"))
    leagues = leagues.select("league_name", "country", F.struct("country", "best.league_id", "best.league_level").alias("home"))
    only = leagues.groupBy("league_name").agg(F.count(F.lit(1)).alias("n"), F.first("home").alias("abroad")).where("n = 1")
    found = (
        players.join(homes, ["club_team_id", "club_name", "league_name"], "left")
        .join(leagues, ["league_name", "country"], "left")
        .join(only, "league_name", "left")
        .withColumn("league", F.coalesce("home", "abroad"))
    )
    return found.select(*PLAYER_KEY, F.col("league.country").alias("league_country"), "league.league_id", "league.league_level")


PLAYER_LEAGUE_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT player_id, fifa_version, club_team_id, club_name, trim(league_name) AS league_name FROM players_raw),
c AS (SELECT team_id, team_name, trim(league_name) AS league_name, arg_max(nationality_name, fifa_version) AS country
      FROM clubs_raw GROUP BY 1, 2, 3),
w AS (SELECT DISTINCT trim(league_name) AS league_name, league_nationality_name AS country, league_id, league_level
      FROM league_crosswalk),
h AS (SELECT p.*, CASE
        WHEN EXISTS (SELECT 1 FROM w WHERE w.league_name = p.league_name AND w.country = c.country) THEN c.country
        WHEN (SELECT count(DISTINCT country) FROM w WHERE w.league_name = p.league_name) = 1
        THEN (SELECT min(country) FROM w WHERE w.league_name = p.league_name) END AS league_country
      FROM p LEFT JOIN c ON p.club_team_id = c.team_id AND p.club_name = c.team_name AND p.league_name = c.league_name),
r AS (SELECT *, row_number() OVER (PARTITION BY league_name, country ORDER BY league_id NULLS LAST, league_level NULLS LAST) AS i FROM w)
SELECT h.player_id, h.fifa_version, h.league_country, r.league_id, r.league_level
FROM h LEFT JOIN r ON r.i = 1 AND r.league_name = h.league_name AND r.country = h.league_country
"""


def loan_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The club that lends each player on loan, found by its name in that version.

    The player's own club is no candidate, and a name that several clubs share tells no lender.
    The links found are also written as ``on_loan_from`` triples, to ``out_dir``.
    """
    lent = distinct_players(spark, data_dir).where(F.col("club_loaned_from") != "").select(
        *PLAYER_KEY, "club_team_id", F.col("club_loaned_from").alias("lender_name"), F.trim("club_loaned_from").alias("name"))
    named = distinct_clubs(spark, data_dir).groupBy("fifa_version", F.trim("team_name").alias("name")).agg(F.collect_set("team_id").alias("teams"))
    others = F.filter(F.coalesce("teams", F.array().cast("array<long>")), lambda t: ~t.eqNullSafe(F.col("club_team_id")))
    found = lent.join(named, ["fifa_version", "name"], "left").withColumn("others", others)
    links = found.select(
        *PLAYER_KEY, "lender_name", F.size("others").cast("long").alias("n_candidates"),
        F.when(F.size("others") == 1, F.element_at("others", 1)).alias("lender_team_id"))
    player, lender = (mint_iri(NS, cls, composite_key(key, "fifa_version")) for cls, key in (("Player", "player_id"), ("Club", "lender_team_id")))
    explode_triples(links, [triple(player, NS + "on_loan_from", lender, "iri")]).write.parquet(out_dir or scratch_path(spark, "loan_links"))
    return links


LOAN_LINKS_SQL = """
WITH p AS (SELECT DISTINCT player_id, fifa_version, club_team_id, club_loaned_from AS lender_name
           FROM players_raw WHERE club_loaned_from <> ''),
c AS (SELECT DISTINCT team_id, fifa_version, trim(team_name) AS name FROM clubs_raw)
SELECT player_id, p.fifa_version, lender_name, count(team_id) AS n_candidates,
       CASE WHEN count(team_id) = 1 THEN min(team_id) END AS lender_team_id
FROM p LEFT JOIN c ON c.fifa_version = p.fifa_version AND c.name = trim(lender_name) AND team_id IS DISTINCT FROM club_team_id
GROUP BY player_id, p.fifa_version, lender_name
"""
