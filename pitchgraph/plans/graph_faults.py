"""Checks and completion of a saved graph by its ontology, and triples that a link predictor cannot rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.rdf import NS, RDF_TYPE, XSD_STRING
from pitchgraph.operators.inference import inferred_facts
from pitchgraph.plans.graph import first_split, load_graph_ntriples, player_groups, split_triples_by_player, stored
from pitchgraph.plans.graph_sql import GROUP_SPLIT_CTE, TRIPLE_SPLIT_CTE, TRIPLES_CTE, TYPE
from pitchgraph.session import scratch_path
from pitchgraph.sources.ntriples import TRIPLE_COLUMNS
from pitchgraph.sources.tables import read_table


def ontology_faults(triples: DataFrame, properties: DataFrame) -> DataFrame:
    """(s, p, fault, n): statements that break what ``properties`` declares.

    Faults are ``undeclared`` (no such property), ``domain`` and ``range`` (a node or value of
    the wrong class or type) and ``cardinality`` (too many or too few objects, none included).
    """
    is_type = F.col("p") == RDF_TYPE
    classes = triples.where(is_type & (F.col("o_kind") == "iri")).groupBy(F.col("s").alias("node")).agg(F.collect_set("o").alias("classes"))
    declared = properties.select(F.col("property").alias("p"), "kind", "domains", "range", "cardinality")

    literal = F.col("o_kind") == "literal"
    of_class = F.col("range").isNull() | F.array_contains("classes", F.col("range"))
    of_type = F.col("range").isNull() | (F.coalesce("datatype", F.lit(XSD_STRING)) == F.col("range"))
    in_range = F.coalesce(F.when(F.col("kind") == "object", ~literal & of_class).otherwise(literal & of_type), F.lit(False))
    at_object = (F.col("o") == F.col("node")) & ~literal & (F.col("kind") == "object")
    facts = triples.where(~is_type).join(declared, "p", "left").join(classes, at_object, "left")
    counts = facts.groupBy("s", "p").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~in_range).alias("n_range"),
        F.first("kind").alias("kind"),
        F.first("domains").alias("domains"),
    )

    known = F.col("kind").isNotNull()
    in_domain = (F.size("domains") == 0) | F.coalesce(F.arrays_overlap("classes", "domains"), F.lit(False))
    faults = F.array_compact(F.array(
        F.when(~known, F.struct(F.lit("undeclared").alias("fault"), F.col("n"))),
        F.when(known & ~in_domain, F.struct(F.lit("domain").alias("fault"), F.col("n"))),
        F.when(known & (F.col("n_range") > 0), F.struct(F.lit("range").alias("fault"), F.col("n_range").alias("n"))),
    ))
    stated = counts.join(classes, F.col("s") == F.col("node"), "left").select("s", "p", F.explode(faults).alias("f"))

    limits = declared.where("cardinality IS NOT NULL").select("p", "cardinality", F.explode("domains").alias("cls"))
    due = classes.select(F.col("node").alias("s"), F.explode("classes").alias("cls")).join(limits, "cls").select("s", "p", "cardinality").distinct()
    miscounted = due.join(counts.select("s", "p", "n"), ["s", "p"], "left").fillna(0, ["n"]).where("n != cardinality")
    return stated.select("s", "p", "f.fault", "f.n").unionByName(miscounted.select("s", "p", F.lit("cardinality").alias("fault"), "n"))


def check_graph_against_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of the saved graph's statements against the ontology's property table."""
    return ontology_faults(load_graph_ntriples(spark, data_dir), read_table(spark, data_dir, "ontology_properties"))


CHECK_GRAPH_AGAINST_ONTOLOGY_SQL = f"""
WITH {TRIPLES_CTE.strip()},
ty AS (SELECT s AS node, o AS cls FROM triples WHERE {TYPE}),
f AS (SELECT * FROM triples WHERE p <> '{RDF_TYPE}'),
op AS (SELECT property AS p, kind, domains, range AS rng, cardinality FROM ontology_properties),
dom AS (SELECT DISTINCT ty.node AS s, op.p FROM ty JOIN op ON list_contains(op.domains, ty.cls)),
n AS (SELECT s, p, count(*) AS n FROM f GROUP BY s, p)
SELECT s, p, 'undeclared' AS fault, n FROM n WHERE p NOT IN (SELECT p FROM op)
UNION ALL
SELECT n.s, n.p, 'domain', n.n FROM n JOIN op ON n.p = op.p LEFT JOIN dom ON dom.s = n.s AND dom.p = n.p
WHERE len(op.domains) > 0 AND dom.s IS NULL
UNION ALL
SELECT f.s, f.p, 'range', count(*) FROM f JOIN op ON f.p = op.p LEFT JOIN ty ON ty.node = f.o AND ty.cls = op.rng
WHERE CASE WHEN op.kind = 'object' THEN f.o_kind = 'literal' OR (op.rng IS NOT NULL AND ty.node IS NULL)
           ELSE f.o_kind <> 'literal' OR coalesce(f.datatype, '{XSD_STRING}') <> op.rng END
GROUP BY f.s, f.p
UNION ALL
SELECT dom.s, dom.p, 'cardinality', coalesce(n.n, 0) FROM dom JOIN op ON dom.p = op.p
LEFT JOIN n ON n.s = dom.s AND n.p = dom.p WHERE coalesce(n.n, 0) <> op.cardinality
"""


def unseen_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out triples per split and relation, and how many have an end that training never shows."""
    triples = load_graph_ntriples(spark, data_dir)
    split = split_triples_by_player(triples, player_groups(triples)).groupBy("s", "p", "o").agg(first_split("split").alias("split"))
    split = stored(split, "split_triples")
    train, held_out = split.where("split = 'train'"), split.where("split != 'train'")
    entities = train.select(F.explode(F.array("s", "o")).alias("entity")).distinct()
    heads = entities.select(F.col("entity").alias("s"), F.lit(True).alias("head"))
    tails = entities.select(F.col("entity").alias("o"), F.lit(True).alias("tail"))
    relations = train.select("p", F.lit(True).alias("relation")).distinct()
    marked = held_out.join(heads, "s", "left").join(tails, "o", "left").join(relations, "p", "left")
    return marked.groupBy("split", "p").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.count_if(F.col("head").isNull()).alias("n_head_unseen"),
        F.count_if(F.col("tail").isNull()).alias("n_tail_unseen"),
        F.count_if(F.col("head") & F.col("tail") & F.col("relation")).alias("n_rankable"),
    )


UNSEEN_ENTITY_REPORT_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {GROUP_SPLIT_CTE.strip()}, {TRIPLE_SPLIT_CTE.strip()},
x AS (SELECT s, p, o, min(CASE split WHEN 'train' THEN 1 WHEN 'validation' THEN 2 ELSE 3 END) AS k FROM tsplit GROUP BY s, p, o),
e AS (SELECT s AS e FROM x WHERE k = 1 UNION SELECT o FROM x WHERE k = 1)
SELECT CASE k WHEN 2 THEN 'validation' ELSE 'test' END AS split, p, count(*) AS n_triples,
       count(*) FILTER (WHERE s NOT IN (FROM e)) AS n_head_unseen,
       count(*) FILTER (WHERE o NOT IN (FROM e)) AS n_tail_unseen,
       count(*) FILTER (WHERE s IN (FROM e) AND o IN (FROM e) AND p IN (SELECT p FROM x WHERE k = 1)) AS n_rankable
FROM x WHERE k > 1 GROUP BY k, p
"""


def infer_graph_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements that the ontology implies but the saved graph lacks; the completed graph is written to ``out_dir``."""
    triples = load_graph_ntriples(spark, data_dir)
    facts = inferred_facts(triples, read_table(spark, data_dir, "ontology_properties"))
    kind = F.when(F.startswith("o", F.lit("_:")), "bnode").otherwise("iri")
    nothing = F.lit(None).cast("string")
    added = facts.select("s", "p", "o", kind.alias("o_kind"), nothing.alias("datatype"), nothing.alias("lang"))
    triples.select(*TRIPLE_COLUMNS).unionByName(added).write.parquet(out_dir or scratch_path(spark, "completed_graph"))
    return facts


INFER_GRAPH_FACTS_SQL = f"""
WITH RECURSIVE {TRIPLES_CTE.strip()},
r AS (SELECT property, "symmetric" AS both_ways, kind, range AS rng, CASE WHEN len(list_distinct(domains)) = 1 THEN domains[1] END AS dom
      FROM ontology_properties),
a AS (
  SELECT DISTINCT s, p, o, o_kind <> 'literal' AS node FROM triples
  UNION
  SELECT CASE k WHEN 2 THEN a.s ELSE a.o END, CASE k WHEN 1 THEN a.p ELSE '{RDF_TYPE}' END,
         CASE k WHEN 1 THEN a.s WHEN 2 THEN r.dom ELSE r.rng END, true
  FROM a JOIN r ON a.p = r.property CROSS JOIN (VALUES (1), (2), (3)) rule(k)
  WHERE CASE k WHEN 1 THEN a.node AND r.both_ways WHEN 2 THEN r.dom IS NOT NULL
             ELSE a.node AND r.kind = 'object' AND r.rng IS NOT NULL END),
torn AS (SELECT s FROM a WHERE node AND p = '{RDF_TYPE}' AND o IN ('{NS}Player', '{NS}Club', '{NS}League')
         GROUP BY s HAVING count(DISTINCT o) > 1)
SELECT s, p, o, s IN (FROM torn) AS conflict FROM a
WHERE node AND (s, p, o) NOT IN (SELECT (s, p, o) FROM triples WHERE o_kind <> 'literal')
"""
