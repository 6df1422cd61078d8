"""Queries over raw club seasons and the league crosswalk, plus table-level profiles.

Club tables are far smaller than player tables, but every plan is written for both to
grow: lookups against the fixed crosswalk use a size-checked broadcast, per-club means
are windows over a club's few seasons, and everything else is a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.columns import OVERALL_BANDS, PRESTIGE_BANDS, bucketize, composite_key, mint_iri, round_half_even
from pitchgraph.functions.rdf import NS, XSD_FLOAT, XSD_INTEGER, XSD_STRING
from pitchgraph.operators import profiling
from pitchgraph.operators.graph import Attribute, attrs, entity_triples
from pitchgraph.operators.imputation import backfill_periods, impute_cascade, minmax_scale, weighted_index
from pitchgraph.operators.joins import checked_broadcast
from pitchgraph.plans.sql_text import OVERALL_RANGE_SQL, prestige_case
from pitchgraph.session import scratch_path
from pitchgraph.sources.tables import CLUB_KEY, distinct_clubs, distinct_players, read_table

FRIENDLY = "Friendly International"
TRUST_CUTOFF = 16
RATINGS = ["overall", "attack", "midfield", "defence"]
FINANCES = ["transfer_budget_eur", "club_worth_eur"]


def smallest_league() -> Column:
    """Of several crosswalk rows of one league, the one with the smallest id, then level; nulls come last."""
    return F.min(F.struct(F.col("league_id").isNull(), "league_id", F.col("league_level").isNull(), "league_level"))


def crosswalk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crosswalk row per (league_name, league_nationality_name): the smallest league_id."""
    cw = read_table(spark, data_dir, "league_crosswalk").distinct()
    best = cw.groupBy("league_name", "league_nationality_name").agg(smallest_league().alias("_b"))
    return best.select("league_name", "league_nationality_name", "_b.league_id", "_b.league_level")


def with_crosswalk_ids(clubs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replaces the club's league_id and league_level with the crosswalk's; no match gives null."""
    cw = checked_broadcast(
        crosswalk.select(
            F.col("league_name").alias("_cw_name"),
            F.col("league_nationality_name").alias("_cw_country"),
            F.col("league_id").alias("_cw_id"),
            F.col("league_level").alias("_cw_level"),
        )
    )
    cond = (clubs["league_name"] == cw["_cw_name"]) & (clubs["nationality_name"] == cw["_cw_country"])
    joined = clubs.join(cw, cond, "left")
    return (
        joined.withColumn("league_id", F.col("_cw_id"))
        .withColumn("league_level", F.col("_cw_level"))
        .drop("_cw_name", "_cw_country", "_cw_id", "_cw_level")
    )


def league_countries(crosswalk: DataFrame) -> DataFrame:
    """(league_name, league_country): leagues whose name only one country of the crosswalk uses."""
    countries = crosswalk.groupBy(F.trim("league_name").alias("league_name")).agg(
        F.min("league_nationality_name").alias("league_country"), F.max("league_nationality_name").alias("_last")
    )
    return countries.where(F.col("league_country") == F.col("_last")).drop("_last")


def with_league_ids(rows: DataFrame, country: Column, crosswalk: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Sets each row's league country, id and level from its league name and ``country``.

    Names are compared without spaces around them.  Where the crosswalk lacks the league in
    that country, as for clubs that play abroad, ``rules`` (league_name, league_country) tell
    the league's country; by default, those of ``league_countries``.  No match gives null ids.
    """
    known = crosswalk.groupBy(
        F.trim("league_name").alias("league_name"), F.col("league_nationality_name").alias("_country")
    ).agg(smallest_league().alias("_league"))
    rules = league_countries(crosswalk) if rules is None else rules
    rows = rows.withColumns({"league_name": F.trim("league_name"), "_country": country}).drop("league_id", "league_level")
    at_home = known.select("league_name", "_country", F.col("_league").alias("_home"))
    abroad = rules.join(known.withColumnRenamed("_country", "league_country"), ["league_name", "league_country"])
    joined = rows.join(at_home, ["league_name", "_country"], "left").join(abroad, "league_name", "left")
    league = F.coalesce("_home", "_league")
    return joined.select(
        *rows.drop("_country").columns,
        F.when(F.col("_home").isNull() & F.col("_league").isNotNull(), F.col("league_country"))
        .otherwise(F.col("_country"))
        .alias("league_nationality_name"),
        league["league_id"].alias("league_id"),
        league["league_level"].alias("league_level"),
    )


def crosswalk_league_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """League id and level of each club season from the hand-kept crosswalk."""
    clubs = distinct_clubs(spark, data_dir)
    return with_crosswalk_ids(clubs, crosswalk_lookup(spark, data_dir)).select(*CLUB_KEY, "league_id", "league_level")


CROSSWALK_CTE = """
cw AS (SELECT league_name, league_nationality_name, min(league_id) AS league_id,
              arg_min(league_level, league_id) AS league_level
       FROM (SELECT DISTINCT * FROM league_crosswalk) GROUP BY league_name, league_nationality_name),
cx AS (SELECT c.* EXCLUDE (league_id, league_level), cw.league_id, cw.league_level
       FROM (SELECT DISTINCT * FROM clubs_raw) c
       LEFT JOIN cw ON c.league_name = cw.league_name AND c.nationality_name = cw.league_nationality_name)"""

CROSSWALK_LEAGUE_IDS_SQL = f"""
WITH {CROSSWALK_CTE.strip()}
SELECT team_id, fifa_version, league_id, league_level FROM cx
"""


def club_prestige_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early prestige replaced by each club's rounded mean over trusted later versions."""
    clubs = distinct_clubs(spark, data_dir).select(*CLUB_KEY, "domestic_prestige", "international_prestige")
    out = backfill_periods(
        clubs,
        "team_id",
        "fifa_version",
        TRUST_CUTOFF,
        ["domestic_prestige", "international_prestige"],
        overwrite_trusted=["domestic_prestige"],
    )
    return out.select(*CLUB_KEY, "domestic_prestige", "international_prestige")


CLUB_PRESTIGE_BACKFILL_SQL = """
WITH c AS (SELECT DISTINCT team_id, fifa_version, domestic_prestige, international_prestige FROM clubs_raw),
m AS (SELECT team_id,
             CAST(round_even(avg(domestic_prestige) FILTER (WHERE fifa_version > 16), 0) AS BIGINT) AS dm,
             CAST(round_even(avg(international_prestige) FILTER (WHERE fifa_version > 16), 0) AS BIGINT) AS im
      FROM c GROUP BY team_id)
SELECT c.team_id, c.fifa_version, m.dm AS domestic_prestige,
       CASE WHEN c.fifa_version <= 16 THEN m.im ELSE c.international_prestige END AS international_prestige
FROM c JOIN m USING (team_id)
"""

FINANCE_LEVELS = [
    ["ib", "overall_range", "league_level", "db"],
    ["ib", "overall_range", "league_level"],
    ["db", "league_level"],
]


def with_club_bands(clubs: DataFrame) -> DataFrame:
    return clubs.select(
        "*",
        bucketize(F.col("overall"), OVERALL_BANDS).alias("overall_range"),
        bucketize(F.col("international_prestige"), PRESTIGE_BANDS).alias("ib"),
        bucketize(F.col("domestic_prestige"), PRESTIGE_BANDS).alias("db"),
    )


def impute_club_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and worth filled in three passes of group means, each seeing earlier fills."""
    clubs = with_club_bands(distinct_clubs(spark, data_dir)).select(
        *CLUB_KEY, "overall_range", "ib", "db", "league_level", *FINANCES
    )
    return impute_cascade(clubs, FINANCES, FINANCE_LEVELS).select(*CLUB_KEY, *FINANCES)


def _finance_pass(prev: str, keys: list[str]) -> str:
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    cols = ", ".join(keys)
    return f"""(SELECT t.* REPLACE (coalesce(t.transfer_budget_eur, g.mb) AS transfer_budget_eur,
                          coalesce(t.club_worth_eur, g.mw) AS club_worth_eur)
   FROM {prev} t LEFT JOIN (SELECT {cols}, avg(transfer_budget_eur) AS mb, avg(club_worth_eur) AS mw
                            FROM {prev} GROUP BY {cols}) g ON {on})"""


IMPUTE_CLUB_FINANCES_SQL = f"""
WITH b AS (SELECT DISTINCT team_id, fifa_version, league_level, transfer_budget_eur, club_worth_eur,
                  {OVERALL_RANGE_SQL} AS overall_range,
                  {prestige_case('international_prestige')} AS ib,
                  {prestige_case('domestic_prestige')} AS db
           FROM clubs_raw),
p1 AS {_finance_pass('b', FINANCE_LEVELS[0])},
p2 AS {_finance_pass('p1', FINANCE_LEVELS[1])},
p3 AS {_finance_pass('p2', FINANCE_LEVELS[2])}
SELECT team_id, fifa_version, transfer_budget_eur, club_worth_eur FROM p3
"""


def league_seasons(clubs_with_ids: DataFrame) -> DataFrame:
    """Club seasons rolled up per (league_id, fifa_version); the four ratings rounded half to even."""
    eligible = clubs_with_ids.where(F.col("league_id").isNotNull() & (F.col("league_name") != FRIENDLY))
    return eligible.groupBy("league_id", "fifa_version").agg(
        F.count(F.lit(1)).alias("n_clubs"),
        *[round_half_even(F.avg(c)).cast("long").alias(c) for c in RATINGS],
        *[F.avg(c).alias(c) for c in FINANCES],
        F.avg("whole_team_average_age").alias("whole_team_average_age"),
        F.avg("international_prestige").alias("ip"),
    )


def league_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings and finances of each league season from crosswalk-keyed clubs."""
    clubs = with_crosswalk_ids(distinct_clubs(spark, data_dir), crosswalk_lookup(spark, data_dir))
    return league_seasons(clubs).drop("ip")


LEAGUE_SEASON_RATINGS_SQL = f"""
WITH {CROSSWALK_CTE.strip()}
SELECT league_id, fifa_version, count(*) AS n_clubs,
       CAST(round_even(avg(overall), 0) AS BIGINT) AS overall, CAST(round_even(avg(attack), 0) AS BIGINT) AS attack,
       CAST(round_even(avg(midfield), 0) AS BIGINT) AS midfield, CAST(round_even(avg(defence), 0) AS BIGINT) AS defence,
       avg(transfer_budget_eur) AS transfer_budget_eur, avg(club_worth_eur) AS club_worth_eur,
       avg(whole_team_average_age) AS whole_team_average_age
FROM cx WHERE league_id IS NOT NULL AND league_name <> 'Friendly International'
GROUP BY league_id, fifa_version
"""

PRESTIGE_WEIGHTS = {"ip_scaled": 0.3, "transfer_budget_eur_scaled": 0.3, "club_worth_eur_scaled": 0.6}


def prestige_index(leagues: DataFrame) -> DataFrame:
    """Adds league_prestige: weighted sum of min-max scaled prestige, budget and worth, rounded."""
    scaled = minmax_scale(leagues, ["ip", *FINANCES])
    return scaled.withColumn("league_prestige", weighted_index(PRESTIGE_WEIGHTS))


def league_prestige_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prestige index of each league season (weights 0.3, 0.3, 0.6; values up to 12)."""
    clubs = with_crosswalk_ids(distinct_clubs(spark, data_dir), crosswalk_lookup(spark, data_dir))
    return prestige_index(league_seasons(clubs)).select("league_id", "fifa_version", "league_prestige")


LEAGUE_PRESTIGE_INDEX_SQL = f"""
WITH {CROSSWALK_CTE.strip()},
l AS (SELECT league_id, fifa_version, avg(international_prestige) AS ip, avg(transfer_budget_eur) AS b,
             avg(club_worth_eur) AS w
      FROM cx WHERE league_id IS NOT NULL AND league_name <> 'Friendly International' GROUP BY league_id, fifa_version),
s AS (SELECT min(ip) AS ip0, max(ip) AS ip1, min(b) AS b0, max(b) AS b1, min(w) AS w0, max(w) AS w1 FROM l)
SELECT league_id, fifa_version,
       CAST(round_even(0.3 * (1 + 9 * (ip - ip0) / nullif(ip1 - ip0, 0))
                     + 0.3 * (1 + 9 * (b - b0) / nullif(b1 - b0, 0))
                     + 0.6 * (1 + 9 * (w - w0) / nullif(w1 - w0, 0)), 0) AS BIGINT) AS league_prestige
FROM l CROSS JOIN s
"""


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """String keys and node addresses of player and club seasons and what they point at."""
    players = distinct_players(spark, data_dir).select(
        F.lit("player").alias("kind"),
        composite_key("player_id", "fifa_version").alias("entity_key"),
        composite_key("club_team_id", "fifa_version").alias("ref_key"),
        F.lit("Player").alias("_cls"),
    )
    clubs = distinct_clubs(spark, data_dir).select(
        F.lit("club").alias("kind"),
        composite_key("team_id", "fifa_version").alias("entity_key"),
        composite_key("rival_team", "fifa_version").alias("ref_key"),
        F.lit("Club").alias("_cls"),
    )
    both = players.unionByName(clubs)
    return both.select(
        "kind",
        "entity_key",
        F.concat(F.lit(NS), F.col("_cls"), F.lit("_"), F.col("entity_key")).alias("iri"),
        "ref_key",
        mint_iri(NS, "Club", F.col("ref_key")).alias("ref_iri"),
    )


ENTITY_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT 'player' AS kind, player_id || '_' || fifa_version AS entity_key,
         club_team_id || '_' || fifa_version AS ref_key, 'Player' AS cls FROM players_raw
  UNION ALL
  SELECT DISTINCT 'club', team_id || '_' || fifa_version, rival_team || '_' || fifa_version, 'Club' FROM clubs_raw)
SELECT kind, entity_key, 'http://kg.example/fc/' || cls || '_' || entity_key AS iri, ref_key,
       'http://kg.example/fc/Club_' || ref_key AS ref_iri
FROM k
"""


def existing_rivalries(clubs: DataFrame) -> DataFrame:
    """(fifa_version, team_id, rival_team) where the rival club season exists."""
    seasons = clubs.select(F.col("team_id").alias("rival_team"), "fifa_version").distinct()
    pairs = clubs.where(F.col("rival_team").isNotNull()).select("fifa_version", "team_id", "rival_team")
    return pairs.join(seasons, ["rival_team", "fifa_version"], "left_semi")


def rivalry_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way rivalry links between existing club seasons, one row per directed edge."""
    pairs = existing_rivalries(distinct_clubs(spark, data_dir))
    forward = pairs.select("fifa_version", "team_id", F.col("rival_team").alias("rival_team_id"))
    backward = pairs.select("fifa_version", F.col("rival_team").alias("team_id"), F.col("team_id").alias("rival_team_id"))
    return forward.unionByName(backward).distinct()


RIVALRY_EDGES_SQL = """
WITH c AS (SELECT DISTINCT team_id, fifa_version, rival_team FROM clubs_raw),
p AS (SELECT c.fifa_version, c.team_id, c.rival_team FROM c
      WHERE c.rival_team IS NOT NULL
        AND EXISTS (SELECT 1 FROM c d WHERE d.team_id = c.rival_team AND d.fifa_version = c.fifa_version))
SELECT fifa_version, team_id, rival_team AS rival_team_id FROM p
UNION
SELECT fifa_version, rival_team, team_id FROM p
"""

CLUB_LITERALS: list[Attribute] = (
    [Attribute("team_name", "name", XSD_STRING)]
    + attrs(XSD_INTEGER, "overall", "attack", "midfield", "defence", "domestic_prestige", "international_prestige")
    + attrs(XSD_FLOAT, "transfer_budget_eur", "club_worth_eur", "starting_xi_average_age", "whole_team_average_age")
)


def club_triples(clubs: DataFrame, literals=CLUB_LITERALS) -> DataFrame:
    """Typed club nodes with literals, a league link and a (one-way, unchecked) rival link.

    ``clubs`` must hold one row per (team_id, fifa_version), which makes the triples distinct.
    """
    return entity_triples(
        clubs,
        "Club",
        composite_key("team_id", "fifa_version"),
        literals,
        links=[
            ("part_of_league", "League", composite_key("league_id", "fifa_version")),
            ("rival_with", "Club", composite_key("rival_team", "fifa_version")),
        ],
    )


def club_graph_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw club seasons as typed club nodes with rating literals and league and rival links."""
    return club_triples(distinct_clubs(spark, data_dir))


def club_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of club seasons named by player rows that exist in the club table."""
    keys = (
        read_table(spark, data_dir, "players_raw")
        .where(F.col("club_team_id").isNotNull())
        .select(F.col("club_team_id").alias("team_id"), "fifa_version")
        .distinct()
    )
    clubs = read_table(spark, data_dir, "clubs_raw").select("team_id", "fifa_version").distinct()
    flagged = keys.join(clubs.withColumn("_hit", F.lit(1)), ["team_id", "fifa_version"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_keys"), F.count("_hit").alias("n_matched")
    ).select("n_keys", "n_matched", F.try_divide(F.col("n_matched").cast("double"), F.col("n_keys")).alias("share"))


CLUB_KEY_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT club_team_id, fifa_version FROM players_raw WHERE club_team_id IS NOT NULL),
c AS (SELECT DISTINCT team_id, fifa_version FROM clubs_raw),
m AS (SELECT count(*) AS n_keys, count(c.team_id) AS n_matched
      FROM k LEFT JOIN c ON c.team_id = k.club_team_id AND c.fifa_version = k.fifa_version)
SELECT n_keys, n_matched, CASE WHEN n_keys = 0 THEN NULL ELSE n_matched / n_keys END AS share FROM m
"""


def league_crosswalk_template(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct league and country pairs of the clubs and whether the crosswalk covers each.

    The template is also written as semicolon-separated text with a header, the file a
    person edits to extend the crosswalk.
    """
    pairs = (
        read_table(spark, data_dir, "clubs_raw")
        .where(F.col("league_name").isNotNull() & (F.col("league_name") != FRIENDLY))
        .select("league_name", F.col("nationality_name").alias("league_nationality_name"))
        .distinct()
    )
    cw = read_table(spark, data_dir, "league_crosswalk").select("league_name", "league_nationality_name").distinct()
    out = pairs.join(checked_broadcast(cw.withColumn("_in", F.lit(True))), ["league_name", "league_nationality_name"], "left")
    template = out.select("league_name", "league_nationality_name", F.coalesce("_in", F.lit(False)).alias("in_crosswalk"))
    template.write.option("sep", ";").option("header", True).option("nullValue", "NA").csv(
        path or scratch_path(spark, "league_crosswalk_template")
    )
    return template


LEAGUE_CROSSWALK_TEMPLATE_SQL = """
SELECT DISTINCT c.league_name, c.nationality_name AS league_nationality_name,
       EXISTS (SELECT 1 FROM league_crosswalk w WHERE w.league_name = c.league_name
               AND w.league_nationality_name = c.nationality_name) AS in_crosswalk
FROM clubs_raw c WHERE c.league_name IS NOT NULL AND c.league_name <> 'Friendly International'
"""


def sparse_club_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club columns at least 30% null, or else at least 30% blank, which cleaning drops."""
    return profiling.sparse_columns(read_table(spark, data_dir, "clubs_raw"), 30.0)


def kept_club_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The club columns the cleaning job keeps."""
    return profiling.drop_sparse_columns(read_table(spark, data_dir, "clubs_raw"), 30.0)[1]


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares of every column of the raw player and club tables."""
    return profiling.null_profile(read_table(spark, data_dir, "players_raw"), "players_raw").unionByName(
        profiling.null_profile(read_table(spark, data_dir, "clubs_raw"), "clubs_raw")
    )


def column_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty-text counts and shares of every text column of the raw player and club tables."""
    return profiling.blank_profile(read_table(spark, data_dir, "players_raw"), "players_raw").unionByName(
        profiling.blank_profile(read_table(spark, data_dir, "clubs_raw"), "clubs_raw")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct-row, column, entity and version counts of the raw tables."""
    return profiling.table_counts(read_table(spark, data_dir, "players_raw"), "players_raw", "player_id").unionByName(
        profiling.table_counts(read_table(spark, data_dir, "clubs_raw"), "clubs_raw", "team_id")
    )


TABLE_COUNTS_SQL = """
SELECT 'players_raw' AS table_name, (SELECT count(*) FROM players_raw) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM players_raw)) AS n_distinct_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'players_raw') AS n_columns,
       (SELECT count(DISTINCT player_id) FROM players_raw) AS n_entities,
       (SELECT count(DISTINCT fifa_version) FROM players_raw) AS n_versions
UNION ALL
SELECT 'clubs_raw', (SELECT count(*) FROM clubs_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM clubs_raw)),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'clubs_raw'),
       (SELECT count(DISTINCT team_id) FROM clubs_raw), (SELECT count(DISTINCT fifa_version) FROM clubs_raw)
"""



def league_strength_over_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean club overall of each league season and its rank among leagues of that version.

    Rank 1 is the strongest league of the version; equal means share a rank.  League seasons
    per version number in the hundreds, so the ranking window per version stays small.
    """
    from pyspark.sql import Window

    clubs = with_crosswalk_ids(distinct_clubs(spark, data_dir), crosswalk_lookup(spark, data_dir))
    eligible = clubs.where(F.col("league_id").isNotNull() & (F.col("league_name") != FRIENDLY))
    means = eligible.groupBy("league_id", "fifa_version").agg(
        F.avg("overall").alias("mean_overall"), F.count(F.lit(1)).alias("n_clubs")
    )
    w = Window.partitionBy("fifa_version").orderBy(F.col("mean_overall").desc())
    return means.withColumn("strength_rank", F.rank().over(w))


LEAGUE_STRENGTH_OVER_VERSIONS_SQL = f"""
WITH {CROSSWALK_CTE.strip()},
m AS (SELECT league_id, fifa_version, avg(overall) AS mean_overall, count(*) AS n_clubs FROM cx
      WHERE league_id IS NOT NULL AND league_name <> 'Friendly International' GROUP BY league_id, fifa_version)
SELECT *, CAST(rank() OVER (PARTITION BY fifa_version ORDER BY mean_overall DESC) AS INTEGER) AS strength_rank FROM m
"""
