"""Queries that draw on clubs of the same kind: rivals of rivals, and prestige of like clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.columns import OVERALL_BANDS, bucketize
from pitchgraph.operators.components import connected_components
from pitchgraph.operators.imputation import impute_group_mean_then_min
from pitchgraph.plans.clubs import (
    CLUB_PRESTIGE_BACKFILL_SQL,
    CROSSWALK_LEAGUE_IDS_SQL,
    FRIENDLY,
    club_prestige_backfill,
    crosswalk_league_ids,
)
from pitchgraph.plans.sql_text import OVERALL_RANGE_SQL
from pitchgraph.sources.tables import CLUB_KEY, distinct_clubs, read_table


def club_rivalry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of clubs that rivalries tie each club to, directly or not, in each version."""
    clubs = distinct_clubs(spark, data_dir).select("fifa_version", "team_id", "rival_team")
    further = read_table(spark, data_dir, "club_rivalries").select("fifa_version", "team_id", F.col("rival_team_id").alias("rival_team"))
    named = clubs.unionByName(further).where("rival_team IS NOT NULL AND rival_team != team_id").distinct()
    seasons = clubs.select("fifa_version", "team_id")
    rivals = seasons.withColumnRenamed("team_id", "rival_team")
    real = named.join(seasons, ["fifa_version", "team_id"], "left_semi").join(rivals, ["fifa_version", "rival_team"], "left_semi")
    links = real.select(
        F.struct("fifa_version", "team_id").alias("a"), F.struct("fifa_version", F.col("rival_team").alias("team_id")).alias("b")
    )
    groups = connected_components(links).select("node.fifa_version", "node.team_id", F.col("component.team_id").alias("component_id"))
    placed = seasons.join(groups, ["fifa_version", "team_id"], "left").withColumn("component_id", F.coalesce("component_id", "team_id"))
    sizes = placed.groupBy("fifa_version", "component_id").agg(F.count(F.lit(1)).alias("n_clubs"))
    return placed.join(sizes, ["fifa_version", "component_id"]).select("fifa_version", "team_id", "component_id", "n_clubs")


CLUB_RIVALRY_COMPONENTS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT fifa_version AS v, team_id AS t FROM clubs_raw),
n AS (SELECT fifa_version AS v, team_id AS a, rival_team AS b FROM clubs_raw
      UNION SELECT fifa_version, team_id, rival_team_id FROM club_rivalries),
e AS (SELECT n.* FROM n JOIN c x ON x.v = n.v AND x.t = n.a JOIN c y ON y.v = n.v AND y.t = n.b),
l AS (SELECT v, a, b FROM e UNION SELECT v, b, a FROM e),
r AS (SELECT v, t AS a, t AS b FROM c UNION SELECT r.v, r.a, l.b FROM r JOIN l ON l.v = r.v AND l.a = r.b)
SELECT v AS fifa_version, a AS team_id, min(b) AS component_id, count(*) AS n_clubs FROM r GROUP BY v, a
"""

PRESTIGE = ["domestic_prestige", "international_prestige"]


def fill_club_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prestige still missing after the back-fill, from clubs of like rating in the same league."""
    clubs = distinct_clubs(spark, data_dir).where(~F.col("league_name").eqNullSafe(FRIENDLY))
    banded = clubs.select(*CLUB_KEY, bucketize(F.col("overall"), OVERALL_BANDS).alias("overall_range"))
    leagues = crosswalk_league_ids(spark, data_dir).select(*CLUB_KEY, "league_id")
    rows = banded.join(leagues, CLUB_KEY).join(club_prestige_backfill(spark, data_dir), CLUB_KEY)
    filled = impute_group_mean_then_min(rows, PRESTIGE, ["overall_range", "league_id"], round_fill=True)
    return filled.select(*CLUB_KEY, *[F.col(c).cast("long").alias(c) for c in PRESTIGE])


def _filled(column: str) -> str:
    group = "PARTITION BY overall_range, league_id"
    return f"CAST(coalesce({column}, round_even(avg({column}) OVER ({group}), 0), min({column}) OVER ()) AS BIGINT) AS {column}"


FILL_CLUB_PRESTIGE_SQL = f"""
WITH b AS ({CLUB_PRESTIGE_BACKFILL_SQL}), i AS ({CROSSWALK_LEAGUE_IDS_SQL}),
c AS (SELECT DISTINCT team_id, fifa_version, {OVERALL_RANGE_SQL} AS overall_range FROM clubs_raw
      WHERE league_name IS DISTINCT FROM 'Friendly International')
SELECT team_id, fifa_version, {', '.join(_filled(c) for c in PRESTIGE)}
FROM c JOIN b USING (team_id, fifa_version) JOIN i USING (team_id, fifa_version)
"""
