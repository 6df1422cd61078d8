"""Telling apart leagues that share a name, by hand-kept lists of their clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.plans.clubs import FRIENDLY
from pitchgraph.plans.players import SMALL_LEAGUE_MAX_CLUBS
from pitchgraph.sources.tables import distinct_clubs, distinct_players, read_table


def relabel_or_drop(seasons: DataFrame, lists: DataFrame) -> DataFrame:
    """Gives seasons of listed clubs their real league and drops unlisted clubs of shared league names.

    Of several rules (rule_no, league_name, club_name, new_league_name) for one club the one with the
    smallest rule_no holds.  Adds ``listed``: whether a rule decided.  Names are compared as they
    stand; null equals nothing, so seasons without a league or club name follow no rule.
    """
    by_club = lists.groupBy("league_name", "club_name").agg(F.min_by("new_league_name", "rule_no").alias("_new"))
    shared = lists.where("league_name IS NOT NULL").select("league_name").distinct().withColumn("_shared", F.lit(True))
    found = seasons.join(by_club, ["league_name", "club_name"], "left").join(shared, "league_name", "left")
    listed = F.col("_new").isNotNull()
    return found.where(listed | F.col("_shared").isNull()).select(
        *[F.coalesce("_new", "league_name").alias(c) if c == "league_name" else F.col(c) for c in seasons.columns],
        listed.alias("listed"),
    )


def trimmed(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumns({c: F.trim(c) for c in names})


def tell_apart_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league that each player and club season really belongs to.

    Club lists decide where leagues share a name.  Other leagues stay, unless their players show
    at most eight clubs over all versions; seasons of such leagues are dropped.
    """
    players = distinct_players(spark, data_dir)
    free = F.coalesce((F.col("club_name") == "") | (F.col("league_name") == ""), F.lit(False))
    clubs = trimmed(distinct_clubs(spark, data_dir), "league_name").where(~F.col("league_name").eqNullSafe(FRIENDLY))
    seasons = players.where(~free).select(F.lit("player").alias("kind"), F.col("player_id").alias("id"), "fifa_version", "league_name", "club_name").unionByName(
        clubs.select(F.lit("club").alias("kind"), F.col("team_id").alias("id"), "fifa_version", "league_name", F.col("team_name").alias("club_name"))
    )
    lists = trimmed(read_table(spark, data_dir, "league_club_lists"), "league_name", "club_name", "new_league_name")
    named = relabel_or_drop(trimmed(seasons, "league_name", "club_name"), lists)
    small = trimmed(players, "league_name").groupBy("league_name").agg(F.count_distinct("club_team_id").alias("n")).where(F.col("n").between(1, SMALL_LEAGUE_MAX_CLUBS))
    undersized = small.select(F.col("league_name").alias("small_league"))
    kept = named.join(undersized, ~F.col("listed") & (F.col("league_name") == F.col("small_league")), "left_anti")
    return kept.select("kind", "id", "fifa_version", "league_name")


TELL_APART_LEAGUES_SQL = """
WITH s AS (
  SELECT DISTINCT 'player' AS kind, player_id AS id, fifa_version, trim(league_name) AS league, trim(club_name) AS club
  FROM players_raw WHERE NOT coalesce(club_name = '' OR league_name = '', false)
  UNION
  SELECT 'club', team_id, fifa_version, trim(league_name), trim(team_name)
  FROM clubs_raw WHERE trim(league_name) IS DISTINCT FROM 'Friendly International'),
d AS (SELECT s.*,
        (SELECT arg_min(trim(new_league_name), rule_no) FROM league_club_lists r
         WHERE trim(r.league_name) = s.league AND trim(r.club_name) = s.club) AS found,
        EXISTS (SELECT 1 FROM league_club_lists r WHERE trim(r.league_name) = s.league) AS shared,
        EXISTS (SELECT 1 FROM (SELECT trim(league_name) AS l FROM players_raw GROUP BY 1
                               HAVING count(DISTINCT club_team_id) BETWEEN 1 AND 8) WHERE l = s.league) AS small
      FROM s)
SELECT kind, id, fifa_version, coalesce(found, league) AS league_name FROM d
WHERE found IS NOT NULL OR NOT (shared OR small)
"""
