"""Loading the raw tables.

Raw player and club rows may repeat exactly; rows sharing an entity and version are
copies, so de-duplicating on that two-column key equals a whole-row ``distinct`` while
hashing two longs instead of ~80 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYER_KEY = ["player_id", "fifa_version"]
CLUB_KEY = ["team_id", "fifa_version"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw player seasons, one row per (player_id, fifa_version)."""
    return read_table(spark, data_dir, "players_raw").dropDuplicates(PLAYER_KEY)


def distinct_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw club seasons, one row per (team_id, fifa_version)."""
    return read_table(spark, data_dir, "clubs_raw").dropDuplicates(CLUB_KEY)
