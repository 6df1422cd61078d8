"""Which seasons still lack a value once every fill has run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.operators.imputation import impute_group_mean_then_min
from pitchgraph.operators.profiling import rows_with_nulls
from pitchgraph.plans import club_groups, clubs, players
from pitchgraph.sources.tables import CLUB_KEY, PLAYER_KEY, distinct_players

CLUB_COLUMNS = [*clubs.FINANCES, *club_groups.PRESTIGE]
PLAYER_COLUMNS = [
    "value_eur", *players.OUTFIELD_STATS, "goalkeeping_speed", "position_category", "club_position", "work_rate", "body_type",
]


def seasons_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player and club seasons that have nulls after all imputation, with the columns concerned.

    Free agents, keepers without keeper speed and friendly sides are left out, as in the graph.
    """
    filled = club_groups.fill_club_prestige(spark, data_dir).join(clubs.impute_club_finances(spark, data_dir), CLUB_KEY)
    typed = players.typed_players(players.with_bands(distinct_players(spark, data_dir)))
    valued = impute_group_mean_then_min(typed, ["value_eur"], players.VALUE_STRATUM)
    free = F.coalesce((F.col("club_name") == "") | (F.col("league_name") == ""), F.lit(False))
    signed = players.fill_keeper_columns(valued).where(~free).withColumn("club_position", F.col("_role"))

    def gaps(rows: DataFrame, kind: str, key: list[str], columns: list[str]) -> DataFrame:
        return rows_with_nulls(rows, key, columns).select(F.lit(kind).alias("kind"), F.col(key[0]).alias("id"), key[1], "missing")

    return gaps(filled, "club", CLUB_KEY, CLUB_COLUMNS).unionByName(gaps(signed, "player", PLAYER_KEY, PLAYER_COLUMNS))


def _missing(columns: list[str]) -> str:
    cases = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in sorted(columns))
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


SEASONS_WITH_GAPS_SQL = f"""
WITH fin AS ({clubs.IMPUTE_CLUB_FINANCES_SQL}), pre AS ({club_groups.FILL_CLUB_PRESTIGE_SQL}),
val AS ({players.IMPUTE_PLAYER_VALUE_SQL}), kee AS ({players.FILL_KEEPER_STATS_SQL}), ban AS ({players.PLAYER_BANDS_SQL}),
typ AS ({players.TYPED_PLAYER_ROWS_SQL}), fre AS ({players.PLAYERS_WITHOUT_CLUB_SQL}),
raw AS (SELECT DISTINCT player_id, fifa_version, work_rate, body_type FROM players_raw),
g AS (
  SELECT 'club' AS kind, team_id AS id, fifa_version, {_missing(CLUB_COLUMNS)} AS missing
  FROM pre JOIN fin USING (team_id, fifa_version)
  UNION ALL
  SELECT 'player', player_id, fifa_version, {_missing(PLAYER_COLUMNS)}
  FROM kee JOIN val USING (player_id, fifa_version) JOIN ban USING (player_id, fifa_version)
  JOIN typ USING (player_id, fifa_version) JOIN raw USING (player_id, fifa_version)
  ANTI JOIN fre USING (player_id, fifa_version))
SELECT * FROM g WHERE len(missing) > 0
"""
