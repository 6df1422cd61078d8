"""Builders for reference SQL text (DuckDB dialect) shared by several queries.

The SQL states the same rules as the Spark plans (bands, position categories, de-duplicated
inputs) so that tests can compare both engines on the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pitchgraph.functions.columns import AGE_BANDS, OVERALL_BANDS, POSITION_CATEGORIES, PRESTIGE_BANDS


def bands_case(col: str, bands: Sequence[tuple[float | None, str]]) -> str:
    arms = " ".join(
        f"WHEN {col} <= {upper} THEN '{label}'" if upper is not None else f"ELSE '{label}'" for upper, label in bands
    )
    return f"CASE WHEN {col} IS NULL THEN NULL {arms} END"


def position_case(col: str) -> str:
    token = f"trim(split_part({col}, ',', 1))"
    arms = " ".join(f"WHEN '{code}' THEN '{cat}'" for code, cat in POSITION_CATEGORIES.items())
    return f"CASE {token} {arms} ELSE NULL END"


AGE_GROUP_SQL = bands_case("age", AGE_BANDS)
OVERALL_RANGE_SQL = bands_case("overall", OVERALL_BANDS)
POSITION_CATEGORY_SQL = position_case("player_positions")


def prestige_case(col: str) -> str:
    return bands_case(col, PRESTIGE_BANDS + [(None, None)]).replace("ELSE 'None'", "ELSE NULL")


BANDED_PLAYERS_CTE = f"""
banded AS (
  SELECT p.*,
         {POSITION_CATEGORY_SQL} AS position_category,
         {AGE_GROUP_SQL} AS age_group,
         {OVERALL_RANGE_SQL} AS overall_range
  FROM (SELECT DISTINCT * FROM players_raw) p
)"""
