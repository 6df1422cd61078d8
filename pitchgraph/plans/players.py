"""Queries over raw player seasons: typing, bands, fills, panels, samples and profiles.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  Inputs are
de-duplicated on (player_id, fifa_version), which equals a whole-row distinct because
rows sharing that key are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.columns import (
    AGE_BANDS,
    OVERALL_BANDS,
    binary_flag,
    bucketize,
    composite_key,
    default_date,
    first_token_category,
    recode_squad_role,
)
from pitchgraph.operators import profiling
from pitchgraph.operators.imputation import impute_group_mean_then_min
from pitchgraph.operators.sampling import complete_panel, stratified_sample
from pitchgraph.plans.sql_text import AGE_GROUP_SQL, BANDED_PLAYERS_CTE, OVERALL_RANGE_SQL, POSITION_CATEGORY_SQL
from pitchgraph.session import scratch_path
from pitchgraph.sources.tables import PLAYER_KEY, distinct_players, read_table

PANEL_VERSIONS = (21, 22, 23, 24)
SAMPLE_SEED = 1120
SAMPLE_PER_STRATUM = 20
STRATUM = ["overall_range", "age_group", "position_category"]
OUTFIELD_STATS = ["pace", "shooting", "passing", "dribbling", "defending", "physic"]


def with_bands(players: DataFrame) -> DataFrame:
    """Adds position_category, age_group and overall_range, the strata of fills and samples."""
    return players.select(
        "*",
        first_token_category(F.col("player_positions")).alias("position_category"),
        bucketize(F.col("age"), AGE_BANDS).alias("age_group"),
        bucketize(F.col("overall"), OVERALL_BANDS).alias("overall_range"),
    )


def player_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position category, age band and rating band of each player season."""
    return with_bands(distinct_players(spark, data_dir)).select(
        *PLAYER_KEY, "position_category", "age_group", "overall_range"
    )


PLAYER_BANDS_SQL = f"""
SELECT player_id, fifa_version,
       {POSITION_CATEGORY_SQL} AS position_category,
       {AGE_GROUP_SQL} AS age_group,
       {OVERALL_RANGE_SQL} AS overall_range
FROM (SELECT DISTINCT player_id, fifa_version, player_positions, age, overall FROM players_raw)
"""

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_join_date(text):
    """yyyy-MM-dd calendar date; blank, null or invalid text gives null."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def typed_players(players: DataFrame) -> DataFrame:
    """Typed join date (with default), loan flag, foot flag and squad-role code."""
    joined = parse_join_date(F.col("club_joined_date"))
    return players.select(
        "*",
        joined.alias("_joined"),
        binary_flag(F.col("club_loaned_from"), "", invert=True).alias("on_loan"),
        binary_flag(F.col("preferred_foot"), "Right").alias("_foot"),
        recode_squad_role(F.col("club_position")).alias("_role"),
    )


def typed_player_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed player fields; rows whose non-blank date text fails to parse are quarantined."""
    typed = typed_players(distinct_players(spark, data_dir))
    bad = typed.where(
        F.col("club_joined_date").isNotNull() & (F.trim(F.col("club_joined_date")) != "") & F.col("_joined").isNull()
    ).select(*PLAYER_KEY, "club_joined_date", F.lit("unparseable club_joined_date").alias("reason"))
    bad.write.parquet(quarantine_path or scratch_path(spark, "typed_player_rows_quarantine"))
    return typed.select(
        *PLAYER_KEY,
        F.col("_joined").alias("club_joined_date"),
        default_date(F.col("_joined"), F.col("fifa_version")).alias("joined_date_filled"),
        "on_loan",
        F.col("_foot").alias("preferred_foot"),
        F.col("_role").alias("club_position"),
    )


TYPED_PLAYER_ROWS_SQL = r"""
WITH p AS (SELECT DISTINCT player_id, fifa_version, club_joined_date, club_loaned_from, preferred_foot, club_position
           FROM players_raw),
t AS (
  SELECT *, CASE WHEN regexp_full_match(club_joined_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(club_joined_date, '%Y-%m-%d')::DATE END AS d
  FROM p)
SELECT player_id, fifa_version, d AS club_joined_date,
       coalesce(d, make_date(CAST(1999 + fifa_version AS BIGINT), 8, 1)) AS joined_date_filled,
       CAST(CASE WHEN club_loaned_from IS NULL THEN NULL WHEN club_loaned_from <> '' THEN 1 ELSE 0 END AS INTEGER) AS on_loan,
       CAST(CASE WHEN preferred_foot IS NULL THEN NULL WHEN preferred_foot = 'Right' THEN 1 ELSE 0 END AS INTEGER) AS preferred_foot,
       CAST(CASE WHEN club_position IS NULL THEN NULL WHEN club_position = 'RES' THEN 0
                 WHEN club_position = 'SUB' THEN 1 ELSE 2 END AS INTEGER) AS club_position
FROM t
"""


def players_without_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons whose club or league name is exactly empty (free agents)."""
    p = distinct_players(spark, data_dir)
    return p.where((F.col("club_name") == "") | (F.col("league_name") == "")).select(*PLAYER_KEY)


PLAYERS_WITHOUT_CLUB_SQL = """
SELECT DISTINCT player_id, fifa_version FROM players_raw WHERE club_name = '' OR league_name = ''
"""

VALUE_STRATUM = ["position_category", "age_group", "overall_range", "league_level"]


def impute_player_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value filled by stratum mean, then by the table minimum, with its source."""
    p = with_bands(distinct_players(spark, data_dir)).select(*PLAYER_KEY, *VALUE_STRATUM, "value_eur")
    p = p.withColumn("filled_by", F.when(F.col("value_eur").isNotNull(), F.lit("own")))
    filled = impute_group_mean_then_min(p, ["value_eur"], VALUE_STRATUM, flag="filled_by")
    return filled.select(*PLAYER_KEY, "value_eur", "filled_by")


IMPUTE_PLAYER_VALUE_SQL = f"""
WITH {BANDED_PLAYERS_CTE.strip()},
m AS (SELECT position_category, age_group, overall_range, league_level, avg(value_eur) AS mv
      FROM banded GROUP BY ALL),
mn AS (SELECT min(value_eur) AS v FROM banded)
SELECT b.player_id, b.fifa_version,
       CAST(coalesce(b.value_eur, m.mv, mn.v) AS DOUBLE) AS value_eur,
       CASE WHEN b.value_eur IS NOT NULL THEN 'own' WHEN m.mv IS NOT NULL THEN 'stratum'
            WHEN mn.v IS NOT NULL THEN 'minimum' END AS filled_by
FROM banded b
LEFT JOIN m ON b.position_category IS NOT DISTINCT FROM m.position_category
  AND b.age_group IS NOT DISTINCT FROM m.age_group
  AND b.overall_range IS NOT DISTINCT FROM m.overall_range
  AND b.league_level IS NOT DISTINCT FROM m.league_level
CROSS JOIN mn
"""


def fill_keeper_columns(players: DataFrame) -> DataFrame:
    """Zero-fill stats that do not apply; drop keepers lacking keeper speed.

    Needs ``position_category``.  Keepers get 0 for null outfield stats; everyone else
    gets 0 for a null keeper speed.
    """
    keeper = F.coalesce(F.col("position_category") == "GK", F.lit(False))
    out = players.where(~keeper | F.col("goalkeeping_speed").isNotNull())
    for c in OUTFIELD_STATS:
        out = out.withColumn(c, F.when(keeper, F.coalesce(F.col(c), F.lit(0).cast("long"))).otherwise(F.col(c)))
    return out.withColumn(
        "goalkeeping_speed",
        F.when(keeper, F.col("goalkeeping_speed")).otherwise(F.coalesce(F.col("goalkeeping_speed"), F.lit(0).cast("long"))),
    )


def fill_keeper_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural zero fills for keepers and outfield players."""
    p = with_bands(distinct_players(spark, data_dir))
    return fill_keeper_columns(p).select(*PLAYER_KEY, *OUTFIELD_STATS, "goalkeeping_speed")


FILL_KEEPER_STATS_SQL = f"""
WITH b AS (SELECT DISTINCT player_id, fifa_version, pace, shooting, passing, dribbling, defending, physic,
                  goalkeeping_speed, coalesce({POSITION_CATEGORY_SQL} = 'GK', false) AS gk
           FROM players_raw)
SELECT player_id, fifa_version,
  CASE WHEN gk THEN coalesce(pace, 0) ELSE pace END AS pace,
  CASE WHEN gk THEN coalesce(shooting, 0) ELSE shooting END AS shooting,
  CASE WHEN gk THEN coalesce(passing, 0) ELSE passing END AS passing,
  CASE WHEN gk THEN coalesce(dribbling, 0) ELSE dribbling END AS dribbling,
  CASE WHEN gk THEN coalesce(defending, 0) ELSE defending END AS defending,
  CASE WHEN gk THEN coalesce(physic, 0) ELSE physic END AS physic,
  CASE WHEN gk THEN goalkeeping_speed ELSE coalesce(goalkeeping_speed, 0) END AS goalkeeping_speed
FROM b WHERE NOT gk OR goalkeeping_speed IS NOT NULL
"""


def complete_panel_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with the largest number of seasons in versions 21 to 24."""
    raw = read_table(spark, data_dir, "players_raw")
    return complete_panel(raw, "player_id", "fifa_version", PANEL_VERSIONS)


COMPLETE_PANEL_PLAYERS_SQL = """
WITH c AS (SELECT player_id, count(DISTINCT fifa_version) AS n_seasons FROM players_raw
           WHERE fifa_version BETWEEN 21 AND 24 GROUP BY player_id)
SELECT player_id, CAST(n_seasons AS BIGINT) AS n_seasons FROM c WHERE n_seasons = (SELECT max(n_seasons) FROM c)
"""


def sample_players(players: DataFrame) -> DataFrame:
    """Stratified sample of complete-panel player seasons in versions 21 to 24.

    ``players``: distinct player seasons with bands.
    """
    in_range = players.where(F.col("fifa_version").isin(*PANEL_VERSIONS))
    panel = complete_panel(in_range, "player_id", "fifa_version", PANEL_VERSIONS).select("player_id")
    eligible = in_range.join(panel, "player_id", "left_semi")
    return stratified_sample(
        eligible, STRATUM, composite_key("player_id", "fifa_version"), SAMPLE_PER_STRATUM, SAMPLE_SEED
    )


def stratified_player_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 player seasons per (rating band, age band, position) stratum, seed 1120."""
    return sample_players(with_bands(distinct_players(spark, data_dir))).select(*PLAYER_KEY, *STRATUM)


STRATIFIED_PLAYER_SAMPLE_SQL = f"""
WITH {BANDED_PLAYERS_CTE.strip()},
r AS (SELECT * FROM banded WHERE fifa_version BETWEEN 21 AND 24),
c AS (SELECT player_id, count(DISTINCT fifa_version) AS n FROM r GROUP BY player_id),
e AS (SELECT r.* FROM r JOIN c USING (player_id) WHERE c.n = (SELECT max(n) FROM c)),
o AS (SELECT *, row_number() OVER (
        PARTITION BY overall_range, age_group, position_category
        ORDER BY md5('1120:' || player_id || '_' || fifa_version), player_id || '_' || fifa_version) AS rn FROM e)
SELECT player_id, fifa_version, overall_range, age_group, position_category FROM o WHERE rn <= 20
"""


def sample_player_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season in versions 21 to 24 of each sampled player."""
    players = distinct_players(spark, data_dir)
    sampled = sample_players(with_bands(players)).select("player_id").distinct()
    return (
        players.where(F.col("fifa_version").isin(*PANEL_VERSIONS))
        .join(sampled, "player_id", "left_semi")
        .select(*PLAYER_KEY)
    )


SAMPLE_PLAYER_HISTORIES_SQL = f"""
WITH s AS ({STRATIFIED_PLAYER_SAMPLE_SQL})
SELECT DISTINCT player_id, fifa_version FROM players_raw
WHERE fifa_version BETWEEN 21 AND 24 AND player_id IN (SELECT player_id FROM s)
"""


def player_version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons, players, clubs and free agents per game version."""
    p = distinct_players(spark, data_dir)
    return p.groupBy("fifa_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("player_id").alias("n_players"),
        F.count_distinct("club_team_id").alias("n_clubs"),
        F.count_if(F.col("club_name") == "").alias("n_free"),
    )


PLAYER_VERSION_COVERAGE_SQL = """
SELECT fifa_version, count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
       count(DISTINCT club_team_id) AS n_clubs, count(*) FILTER (WHERE club_name = '') AS n_free
FROM (SELECT DISTINCT * FROM players_raw) GROUP BY fifa_version
"""


def _named_league_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "players_raw")
    return raw.where(F.col("league_name").isNotNull() & (F.col("league_name") != ""))


def league_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """League names mapping to several league ids or levels (null counts as a value)."""
    rows = _named_league_rows(spark, data_dir)
    found = profiling.dependency_violations(rows, "league_name", ["league_id", "league_level"])
    return found.select("league_name", F.col("n_league_id").alias("n_ids"), F.col("n_league_level").alias("n_levels"))


LEAGUE_ID_CONFLICTS_SQL = """
WITH g AS (
  SELECT league_name,
         count(DISTINCT league_id) + max(CASE WHEN league_id IS NULL THEN 1 ELSE 0 END) AS n_ids,
         count(DISTINCT league_level) + max(CASE WHEN league_level IS NULL THEN 1 ELSE 0 END) AS n_levels
  FROM players_raw WHERE league_name IS NOT NULL AND league_name <> '' GROUP BY league_name)
SELECT league_name, CAST(n_ids AS BIGINT) AS n_ids, CAST(n_levels AS BIGINT) AS n_levels FROM g
WHERE n_ids > 1 OR n_levels > 1
"""

SMALL_LEAGUE_MAX_CLUBS = 8


def small_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leagues with at most eight distinct clubs over all versions."""
    rows = _named_league_rows(spark, data_dir).where(F.col("club_team_id").isNotNull())
    counts = rows.groupBy("league_name").agg(F.count_distinct("club_team_id").alias("n_clubs"))
    return counts.where(F.col("n_clubs") <= SMALL_LEAGUE_MAX_CLUBS)


SMALL_LEAGUES_SQL = """
SELECT league_name, count(DISTINCT club_team_id) AS n_clubs FROM players_raw
WHERE league_name IS NOT NULL AND league_name <> '' AND club_team_id IS NOT NULL
GROUP BY league_name HAVING count(DISTINCT club_team_id) <= 8
"""


def approx_players_per_league(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct players per league from HyperLogLog sketches, exact for small leagues.

    Sketches merge map-side, so a league holding a large share of rows costs one sketch
    per task.  Leagues whose estimate is below ``exact_below`` are recounted exactly over
    their own rows only, so small counts are exact.
    """
    rows = _named_league_rows(spark, data_dir).select("league_name", "player_id")
    est = rows.groupBy("league_name").agg(F.approx_count_distinct("player_id", rsd).alias("n_est"))
    small = est.where(F.col("n_est") <= exact_below).select("league_name")
    exact = rows.join(small, "league_name", "left_semi").groupBy("league_name").agg(
        F.count_distinct("player_id").alias("n_exact")
    )
    return est.join(exact, "league_name", "left").select(
        "league_name", F.coalesce("n_exact", "n_est").cast("long").alias("n_players")
    )


def _distinct_values(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return distinct_players(spark, data_dir).select(col)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, interpolated quartiles, mean, max and null count of key ratings and value."""
    rows = distinct_players(spark, data_dir)
    return profiling.numeric_summary(rows, ["overall", "potential", "age", "value_eur"])


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
       avg({c}) AS mean, CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS n_null
FROM (SELECT DISTINCT * FROM players_raw)"""
    for c in ("overall", "potential", "age", "value_eur")
)


def overall_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of overall ratings on a 512-point grid."""
    return profiling.density_table(_distinct_values(spark, data_dir, "overall"), "overall", 512)


OVERALL_DENSITY_SQL = """
WITH v AS (SELECT CAST(overall AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM players_raw) WHERE overall IS NOT NULL),
s AS (SELECT count(*) AS n, coalesce(stddev_samp(x), 0) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, min(x) AS lo, max(x) AS hi, min(x) AS ax FROM v),
b AS (SELECT *, 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) WHEN sd > 0 THEN sd
                           WHEN abs(ax) > 0 THEN abs(ax) ELSE 1 END * pow(n, -0.2) AS bw FROM s),
g AS (SELECT CAST(i AS INTEGER) AS point_index,
             (lo - 3 * bw) + i * ((hi + 3 * bw) - (lo - 3 * bw)) / 511 AS gx, n, bw FROM b, range(512) t(i))
SELECT point_index, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point_index, gx, n, bw
"""

VALUE_BOX_STATS_SQL = """
WITH v AS (SELECT value_eur AS x FROM (SELECT DISTINCT * FROM players_raw) WHERE value_eur IS NOT NULL),
o AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM v),
p AS (SELECT count(*) AS n, floor((count(*) + 3) / 2) / 2 AS h FROM v),
q AS (SELECT n,
        (SELECT avg(x) FROM o WHERE i IN (floor(p.h), ceil(p.h))) AS lower_hinge,
        (SELECT avg(x) FROM o WHERE i IN (floor((p.n + 1) / 2), ceil((p.n + 1) / 2))) AS median,
        (SELECT avg(x) FROM o WHERE i IN (floor(p.n + 1 - p.h), ceil(p.n + 1 - p.h))) AS upper_hinge
      FROM p)
SELECT n,
  (SELECT min(x) FROM v WHERE x >= lower_hinge - 1.5 * (upper_hinge - lower_hinge)) AS lower_whisker,
  lower_hinge, median, upper_hinge,
  (SELECT max(x) FROM v WHERE x <= upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS upper_whisker,
  (SELECT count(*) FROM v WHERE x < lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                             OR x > upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS n_outliers
FROM q
"""


def value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey box-plot numbers of market value."""
    return profiling.box_stats(_distinct_values(spark, data_dir, "value_eur"), "value_eur")


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of market value (rank error well under one percent)."""
    return profiling.approx_quartiles(_distinct_values(spark, data_dir, "value_eur"), "value_eur")
