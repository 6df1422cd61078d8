"""Queries over a saved graph (one N-Triples statement per line) and the ontology table.

Every query parses ``graph_lines`` with the splittable line parser, then works on the
distinct ``triples`` DataFrame with joins and aggregations keyed by node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.columns import hash_order
from pitchgraph.functions.rdf import NS, RDF_TYPE
from pitchgraph.operators import validation
from pitchgraph.operators.graph import (
    entity_attributes,
    merge_graphs,
    nodes_of_class,
    ontology_triples as expand_ontology,
)
from pitchgraph.operators.graph_features import (
    edge_list,
    induced_subgraph,
    node_index as number_nodes,
    normalized_edges,
    propagate_scalar,
)
from pitchgraph.operators.imputation import standardize
from pitchgraph.operators.joins import checked_broadcast
from pitchgraph.operators.ranking import global_rank, split_by_position
from pitchgraph.operators.similarity import topk_search
from pitchgraph.session import checkpoint_root, scratch_path
from pitchgraph.sources.ntriples import TRIPLE_COLUMNS, format_triples, parse_ntriples, read_triples
from pitchgraph.sources.tables import read_table

PLAYER_IRI_RE = "^" + NS.replace(".", r"\.") + r"Player_([0-9]+)_[0-9]+$"
SPLIT_SEED = 1120


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a scratch folder once, for several passes over it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of the saved graph table, parsed once and stored for all passes over them."""
    return stored(read_triples(read_table(spark, data_dir, "graph_lines")), "triples")


def load_graph_ntriples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the saved graph; write the triples table and a quarantine table of rejected lines."""
    out = out_dir or scratch_path(spark, "graph")
    lines = read_table(spark, data_dir, "graph_lines").persist()
    triples, rejected = parse_ntriples(lines)
    rejected.write.parquet(f"{out}/quarantine")
    triples.write.parquet(f"{out}/triples")
    return spark.read.parquet(f"{out}/triples")


def differences(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """How many rows only ``left`` has, and how many only ``right``; each has no row twice."""
    both = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    sides = both.groupBy(*left.columns).agg(F.sum("_side").alias("_side"))
    return tuple(sides.agg(F.count_if(F.col("_side") > 0), F.count_if(F.col("_side") < 0)).first())


def write_graph_ntriples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the triple set as N-Triples text, re-read it and check nothing was lost or added."""
    out = out_dir or scratch_path(spark, "ntriples")
    triples = load_triples(spark, data_dir)
    format_triples(triples).write.text(out)
    text = spark.read.text(out).withColumnRenamed("value", "line")
    back, rejected = parse_ntriples(text, spread=False)
    n_rejected = rejected.count()
    missing, extra = differences(triples, back)
    if n_rejected or missing or extra:
        raise ValueError(f"round trip changed the graph: {missing} lost, {extra} added, {n_rejected} rejected")
    return text


def graph_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instances per class, plus the total number of distinct triples."""
    return validation.class_counts(load_triples(spark, data_dir))



def graph_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct term of the graph with its kind, datatype and language."""
    return validation.graph_terms(load_triples(spark, data_dir))


def ontology_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema statements expanded from the ontology property table."""
    return expand_ontology(read_table(spark, data_dir, "ontology_properties"))


def graph_with_ontology(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loaded graph united with the ontology statements; the merged table is written."""
    out = out_dir or scratch_path(spark, "merged_graph")
    merged = merge_graphs(load_triples(spark, data_dir), ontology_triples(spark, data_dir))
    merged.write.parquet(out)
    return spark.read.parquet(out)


def iri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, seasonal key and base id of each address, and its local name."""
    t = load_triples(spark, data_dir)
    terms = t.select(F.col("s").alias("iri")).unionByName(
        t.where(F.col("o_kind") == "iri").select(F.col("o").alias("iri"))
    ).distinct()
    pattern = "^" + NS.replace(".", r"\.") + "(Player|Club|League)_(.*)$"
    matched = F.col("iri").rlike(pattern)
    key = F.when(matched, F.regexp_extract("iri", pattern, 2))
    head = F.substring_index(key, "_", 1)
    return terms.select(
        "iri",
        F.substring_index("iri", "/", -1).alias("local_name"),
        F.when(matched, F.regexp_extract("iri", pattern, 1)).alias("cls"),
        key.alias("entity_key"),
        F.when(head.rlike("^[0-9]+$"), head).alias("base_id"),
    )


PLAYER_COLUMNS = [
    ("name", "name", "string", "min"),
    ("overall", "overall", "long", "min"),
    ("potential", "potential", "long", "min"),
    ("age", "age", "long", "min"),
    ("physic", "physic", "long", "min"),
    ("mentality_composure", "mentality_composure", "long", "min"),
    ("position_category", "position_category", "string", "min"),
    ("work_rate", "work_rate", "string", "min"),
]
DEFAULT_WORK_RATE = "Medium/Medium"


def player_attributes(triples: DataFrame) -> DataFrame:
    """One typed row per player node (smallest value when a fact repeats)."""
    players = nodes_of_class(triples, "Player")
    rows = entity_attributes(triples, players, PLAYER_COLUMNS)
    return rows.select(
        F.col("node").alias("iri"),
        *[c for c, *_ in PLAYER_COLUMNS if c != "work_rate"],
        F.coalesce("work_rate", F.lit(DEFAULT_WORK_RATE)).alias("work_rate"),
    )


def player_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player nodes' literals pivoted into typed columns, with defaults for absent facts."""
    return player_attributes(load_triples(spark, data_dir))


def work_rate_split(players: DataFrame) -> DataFrame:
    w = F.col("work_rate")
    has_sep = F.instr(w, "/") > 0
    return players.select(
        "iri",
        F.when(has_sep, F.substring_index(w, "/", 1)).otherwise(w).alias("work_attack"),
        F.when(has_sep, w.substr(F.instr(w, "/") + 1, F.length(w))).alias("work_defence"),
    )


def work_rate_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacking and defensive halves of each player's work rate (default Medium/Medium)."""
    return work_rate_split(player_attribute_table(spark, data_dir))


def players_without_club_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with no plays_for link and clubs with no part_of_league link."""
    t = load_triples(spark, data_dir)
    players = validation.missing_relation(t, "Player", "plays_for").select(
        "node", F.lit("plays_for").alias("missing")
    )
    clubs = validation.missing_relation(t, "Club", "part_of_league").select(
        "node", F.lit("part_of_league").alias("missing")
    )
    return players.unionByName(clubs)


def invalid_edge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose object is not of the class the property expects."""
    return validation.invalid_targets(load_triples(spark, data_dir))


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nodes without any link other than their type statement."""
    return validation.isolated_nodes(load_triples(spark, data_dir))


DEFAULT_LIMITS: dict[str, int] = {}


def graph_report(triples: DataFrame) -> DataFrame:
    """The nine size and fault counts of a graph, one row per check."""
    t = triples.persist()
    plays_for = validation.invalid_targets(t, {"plays_for": "Club"})
    competes_in = validation.invalid_targets(t, {"competes_in": "League"})
    parts = [
        ("triples", t),
        ("players", nodes_of_class(t, "Player")),
        ("clubs", nodes_of_class(t, "Club")),
        ("leagues", nodes_of_class(t, "League")),
        ("players_without_plays_for", validation.missing_relation(t, "Player", "plays_for")),
        ("clubs_without_part_of_league", validation.missing_relation(t, "Club", "part_of_league")),
        ("plays_for_not_club", plays_for),
        ("competes_in_not_league", competes_in),
        ("isolated_nodes", validation.isolated_nodes(t)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n") for name, df in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def validate_graph(spark: SparkSession, data_dir: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Graph size and fault counts; fails when a count exceeds its configured limit."""
    report = graph_report(load_triples(spark, data_dir)).cache()
    bounds = DEFAULT_LIMITS if limits is None else limits
    if bounds:
        over = [(r["check"], r["n"]) for r in report.collect() if r["check"] in bounds and r["n"] > bounds[r["check"]]]
        if over:
            raise ValueError(f"graph checks over their limits: {over}")
    return report


def player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All triples whose subject is a requested address, once per request."""
    requests = read_table(spark, data_dir, "search_requests").select("request_id", F.col("player_iri").alias("s"))
    return requests.join(load_triples(spark, data_dir), "s").select("request_id", *TRIPLE_COLUMNS)


def node_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nodes numbered from 0: players, clubs, leagues, each by address."""
    return number_nodes(load_triples(spark, data_dir))


def graph_nodes_edges(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = number_nodes(triples)
    return nodes, edge_list(triples, nodes)


def node_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges between indexed nodes, one per link triple."""
    return graph_nodes_edges(load_triples(spark, data_dir))[1]


def entity_triple_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal facts, outgoing links and incoming links of each typed node."""
    t = load_triples(spark, data_dir)
    nodes = number_nodes(t).select(F.col("iri"), F.col("cls"))
    out_stats = t.groupBy(F.col("s").alias("iri")).agg(
        F.count_if(F.col("o_kind") == "literal").alias("n_literals"),
        F.count_if((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE)).alias("n_out"),
    )
    in_stats = t.where(F.col("o_kind") == "iri").groupBy(F.col("o").alias("iri")).agg(F.count(F.lit(1)).alias("n_in"))
    return (
        nodes.join(out_stats, "iri", "left")
        .join(in_stats, "iri", "left")
        .select(
            "iri",
            "cls",
            F.coalesce("n_literals", F.lit(0)).cast("long").alias("n_literals"),
            F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
            F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
        )
    )


def gcn_propagation_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised neighbourhood pass of each node's overall rating, self-loops added."""
    t = load_triples(spark, data_dir)
    nodes, edges = graph_nodes_edges(t)
    overall = entity_attributes(
        t, nodes.select(F.col("iri").alias("node")), [("overall", "overall", "long", "max")]
    ).select(F.col("node").alias("iri"), F.col("overall").cast("double").alias("_o"))
    x = nodes.join(overall, "iri", "left").select("node_id", F.coalesce("_o", F.lit(0.0)).alias("x"))
    h = propagate_scalar(normalized_edges(edges, nodes), x)
    return nodes.select("node_id").join(h, "node_id", "left").select("node_id", F.coalesce("h", F.lit(0.0)).alias("h"))


def random_splits(nodes: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(node_id, iri, split): nodes shuffled in hash order of their address and cut 60/20/20."""
    ranked, n = global_rank(nodes, [hash_order(seed, F.col("iri")), F.col("iri")], "_pos")
    return ranked.select("node_id", "iri", split_by_position(F.col("_pos"), n).alias("split"))


def random_node_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 60/20/20 split of all indexed nodes."""
    return random_splits(number_nodes(load_triples(spark, data_dir))).select("node_id", "split")


def player_groups(triples: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(iri, player_group, split): player addresses split 60/20/20 by base player id."""
    ends = triples.select(F.col("s").alias("iri")).unionByName(
        triples.where(F.col("o_kind") == "iri").select(F.col("o").alias("iri"))
    )
    checkpoint_root(triples.sparkSession)
    # Stored, as the ranking and the join below would each search all triples for them.
    players = ends.where(F.col("iri").rlike(PLAYER_IRI_RE)).distinct().withColumn(
        "player_group", F.regexp_extract("iri", PLAYER_IRI_RE, 1)
    ).checkpoint()
    groups = players.select("player_group").distinct()
    ranked, n = global_rank(groups, [hash_order(seed, F.col("player_group")), F.col("player_group")], "_pos")
    split = ranked.select("player_group", split_by_position(F.col("_pos"), n).alias("split"))
    return players.join(split, "player_group").select("iri", "player_group", "split")


def player_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players split by base id so that all seasons of one player share a split."""
    return player_groups(load_triples(spark, data_dir))


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and player nodes per split, and groups found in more than one split."""
    g = player_groups(load_triples(spark, data_dir)).persist()
    group_splits = g.groupBy("player_group").agg(F.count_distinct("split").alias("_n_splits"))
    per = (
        g.join(group_splits, "player_group")
        .groupBy("split")
        .agg(
            F.count_distinct("player_group").alias("n_groups"),
            F.count(F.lit(1)).alias("n_nodes"),
            F.count_distinct(F.when(F.col("_n_splits") > 1, F.col("player_group"))).alias("n_shared"),
        )
    )
    total = g.select("player_group").distinct().count()
    splits = spark.range(1).select(F.explode(F.array(*map(F.lit, ("train", "validation", "test")))).alias("split"))
    counts = splits.join(per, "split", "left").fillna(0, ["n_groups", "n_nodes", "n_shared"])
    return counts.select(
        "split",
        "n_groups",
        (F.lit(100.0) * F.col("n_groups") / F.lit(max(1, total))).alias("pct_groups"),
        "n_nodes",
        F.col("n_shared").cast("long").alias("n_shared"),
    )


def split_subgraph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training nodes of the random split and the edges inside them, renumbered from 0."""
    t = load_triples(spark, data_dir)
    nodes, edges = graph_nodes_edges(t)
    train = random_splits(nodes).where(F.col("split") == "train")
    renumbered, sub_edges = induced_subgraph(nodes, edges, train)
    renumbered.write.parquet(out_dir or scratch_path(spark, "train_nodes"))
    return sub_edges


STANDARDIZED = [
    ("overall", "overall_z"),
    ("age", "age_z"),
    ("physic", "physic_z"),
    ("pace", "pace_z"),
    ("mentality_composure", "composure_z"),
]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player features z-scored with mean and population deviation of training players."""
    t = load_triples(spark, data_dir)
    players = nodes_of_class(t, "Player")
    feats = entity_attributes(t, players, [(c, c, "long", "max") for c, _ in STANDARDIZED])
    split = player_groups(t).select(F.col("iri").alias("node"), "split")
    rows = stored(feats.join(split, "node", "left"), "features")
    z = standardize(rows, [c for c, _ in STANDARDIZED], fit_on=F.col("split") == "train")
    return z.select(F.col("node").alias("iri"), "split", *[F.col(c + "_z").alias(name) for c, name in STANDARDIZED])


def split_triples_by_player(triples: DataFrame, groups: DataFrame) -> DataFrame:
    """Triples owned by the player at their subject, else at their IRI object, with its split.

    ``groups`` holds every player address of ``triples``, so the owner is known before the join.
    """
    at_object = (F.col("o_kind") == "iri") & F.col("o").rlike(PLAYER_IRI_RE)
    owner = F.when(F.col("s").rlike(PLAYER_IRI_RE), F.col("s")).when(at_object, F.col("o"))
    owned = triples.select(*TRIPLE_COLUMNS, owner.alias("_owner"))
    return owned.join(groups.select(F.col("iri").alias("_owner"), "split"), "_owner").select(*TRIPLE_COLUMNS, "split")


def triple_split_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-touching triple with its owning player's split."""
    t = load_triples(spark, data_dir)
    return split_triples_by_player(t, player_groups(t))


SPLIT_ORDER = ("train", "validation", "test")


def first_split(col: str) -> Column:
    """Of a group's splits, the first in SPLIT_ORDER.  Compared by number, as Spark sorts the rows to find the least text."""
    names = F.array(*map(F.lit, SPLIT_ORDER))
    return F.element_at(names, F.min(F.array_position(names, F.col(col))).cast("int"))


def encode(split_triples: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(encoded h, r, t, split; entity dictionary; relation dictionary) from split triples.

    Entity ids rank the distinct texts of subjects and objects in binary order (a literal
    and an IRI with equal text share one id); relation ids rank the predicates.  When
    ``out_dir`` is given, the dictionaries and sizes are written there.
    """
    spark = split_triples.sparkSession
    # Both dictionaries and the encoding read them.
    split_triples = stored(split_triples.select("s", "p", "o", "split"), "split_triples")
    labels = split_triples.select(F.col("s").alias("label")).unionByName(
        split_triples.select(F.col("o").alias("label"))
    ).distinct()
    entities, n_ent = global_rank(labels, ["label"], "id")
    relations, n_rel = global_rank(split_triples.select(F.col("p").alias("label")).distinct(), ["label"], "id")
    ent_s = entities.select(F.col("label").alias("s"), F.col("id").alias("h"))
    ent_o = entities.select(F.col("label").alias("o"), F.col("id").alias("t"))
    rel = checked_broadcast(relations.select(F.col("label").alias("p"), F.col("id").alias("r")))
    encoded = (
        split_triples.join(ent_s, "s")
        .join(rel, "p")
        .join(ent_o, "o")
        .groupBy("h", "r", "t")
        .agg(first_split("split").alias("split"))
    )
    if out_dir is not None:
        entities.select("id", "label").write.parquet(f"{out_dir}/entities")
        relations.select("id", "label").write.parquet(f"{out_dir}/relations")
        encoded.write.parquet(f"{out_dir}/encoded")
        encoded = spark.read.parquet(f"{out_dir}/encoded")
        sizes = encoded.groupBy("split").agg(F.count(F.lit(1)).alias("n_triples")).select(
            "split", F.lit(n_ent).alias("n_entities"), F.lit(n_rel).alias("n_relations"), "n_triples"
        )
        sizes.write.parquet(f"{out_dir}/sizes")
    return encoded, entities, relations


def encode_triples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split triples rewritten as dense entity and relation ids from one shared dictionary."""
    t = load_triples(spark, data_dir)
    encoded, _, _ = encode(split_triples_by_player(t, player_groups(t)), out_dir or scratch_path(spark, "encoded"))
    return encoded


def vocabulary_codes(values: DataFrame, col: str) -> DataFrame:
    """(value, code): distinct non-null values ranked in binary order."""
    vocab = values.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    ranked, _ = global_rank(vocab, ["value"], "code")
    return ranked.select("value", F.col("code").cast("int").alias("code"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-vocabulary codes of position and both work-rate halves (missing gets 0)."""
    players = player_attribute_table(spark, data_dir)
    parts = work_rate_split(players)
    rows = players.select("iri", "position_category").join(parts, "iri").persist()
    pos_codes = checked_broadcast(vocabulary_codes(rows, "position_category"))
    work_values = rows.select(F.col("work_attack").alias("w")).unionByName(rows.select(F.col("work_defence").alias("w")))
    work_codes = checked_broadcast(vocabulary_codes(work_values, "w"))

    def coded(df: DataFrame, col: str, codes: DataFrame, name: str) -> DataFrame:
        c = codes.select(F.col("value").alias(col), F.col("code").alias(name))
        return df.join(c, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))

    out = coded(rows, "position_category", pos_codes, "position_code")
    out = coded(out, "work_attack", work_codes, "work_attack_code")
    out = coded(out, "work_defence", work_codes, "work_defence_code")
    return out.select("iri", "position_code", "work_attack_code", "work_defence_code")


# Attribute re-ranking weights: position match, physic, composure, work rate match.
ATTRIBUTE_WEIGHTS = {"position": 0.25, "physic": 0.10, "composure": 0.10, "work_rate": 0.10}


def _attribute_score(weights: dict[str, float]):
    import numpy as np

    def equal_term(q, c):
        qv = q.to_numpy(dtype=object)[:, None]
        cv = c.to_numpy(dtype=object)[None, :]
        present = (q.notna().to_numpy()[:, None]) & (c.notna().to_numpy()[None, :])
        return np.where(present & (qv == cv), 1.0, 0.0)

    def rating_term(q, c):
        qv = q.to_numpy(dtype="float64", na_value=np.nan)[:, None]
        cv = c.to_numpy(dtype="float64", na_value=np.nan)[None, :]
        out = 1.0 - np.abs(qv - cv) / 100.0
        return np.where(np.isnan(out), 0.0, out)

    def score(qblock, batch):
        s = weights["position"] * equal_term(qblock["position_category"], batch["position_category"])
        s = s + weights["physic"] * rating_term(qblock["physic"], batch["physic"])
        s = s + weights["composure"] * rating_term(qblock["mentality_composure"], batch["mentality_composure"])
        return np.round(s + weights["work_rate"] * equal_term(qblock["work_rate"], batch["work_rate"]), 9)

    return score


PROFILE = ["position_category", "physic", "mentality_composure", "work_rate"]


def attribute_rerank(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five other players per request by attribute similarity alone.

    Players with equal attributes share a profile, and only profiles are compared: their
    number has a ceiling however many players there are.  Of the rows that rank before an
    answer, at most ``own`` are seasons of the requested player, so the best ``k + own``
    profiles, with the first ``k + own`` players of each, hold the whole answer.
    """
    from pyspark.sql import Window

    checkpoint_root(spark)
    attributes = player_attributes(load_triples(spark, data_dir))
    profile = F.to_json(F.struct(*PROFILE), {"ignoreNullFields": "false"}).alias("profile")
    base = F.regexp_extract("iri", PLAYER_IRI_RE, 1).alias("base_id")
    players = attributes.select("iri", base, *PROFILE, profile).checkpoint()
    own = players.groupBy("base_id").count().agg(F.max("count")).first()[0] or 0
    wanted = k + own

    requests = read_table(spark, data_dir, "search_requests").select("request_id", F.col("player_iri").alias("iri"))
    queries = requests.join(players, "iri").withColumnsRenamed({"base_id": "own_id", "profile": "own_profile"})
    profiles = players.groupBy("profile", *PROFILE).agg(F.min("iri").alias("first_iri"))
    found = topk_search(
        profiles,
        queries.select("own_profile", *PROFILE).distinct(),
        "own_profile",
        _attribute_score(ATTRIBUTE_WEIGHTS),
        wanted,
        "first_iri",
        "own_profile string, score double, first_iri string, profile string",
    )
    place = F.row_number().over(Window.partitionBy("profile").orderBy("iri"))
    members = players.select("profile", "base_id", F.col("iri").alias("candidate"), place.alias("place"))
    pairs = (
        queries.select("request_id", "own_id", "own_profile")
        .join(found.select("own_profile", "score", "profile"), "own_profile")
        .join(members.where(F.col("place") <= wanted), "profile")
        .where(F.col("base_id") != F.col("own_id"))
    )
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(F.col("score").desc(), "candidate"))
    return pairs.select("request_id", rank.alias("rank"), "candidate", "score").where(F.col("rank") <= k)
