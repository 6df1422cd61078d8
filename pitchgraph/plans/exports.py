"""Text exports of player and club seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.plans.players import typed_player_rows
from pitchgraph.session import scratch_path
from pitchgraph.sources.csv_exports import csv_records, write_csv
from pitchgraph.sources.tables import CLUB_KEY, PLAYER_KEY, distinct_clubs, distinct_players

PLAYER_FIELDS = [*PLAYER_KEY, "long_name", "club_name", "league_name", "value_eur", "wage_eur"]
TYPED_FIELDS = ["joined_date_filled", "on_loan", "preferred_foot", "club_position"]
CLUB_FIELDS = [*CLUB_KEY, "team_name", "league_name", "overall", "transfer_budget_eur", "club_worth_eur", "whole_team_average_age"]


def write_csv_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes typed player and club seasons as semicolon-separated text; returns each season's record."""
    out_dir = out_dir or scratch_path(spark, "exports")
    typed = typed_player_rows(spark, data_dir).select(*PLAYER_KEY, *TYPED_FIELDS)
    players = distinct_players(spark, data_dir).select(*PLAYER_FIELDS).join(typed, PLAYER_KEY)
    clubs = distinct_clubs(spark, data_dir).select(*CLUB_FIELDS)
    lines = []
    for name, rows in (("players", players), ("clubs", clubs)):
        write_csv(rows, f"{out_dir}/{name}")
        lines.append(rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("id"), "fifa_version", csv_records(rows).alias("line")))
    return lines[0].unionByName(lines[1])
