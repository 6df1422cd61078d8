"""Reference SQL (DuckDB dialect) for the graph queries of ``plans.graph``.

``TRIPLES_CTE`` parses ``graph_lines`` with the same statement grammar as the Spark
reader; literal bodies are decoded by reading them as JSON strings, whose escapes cover
the N-Triples ones except the eight-digit ``\\U`` form.
"""

from __future__ import annotations

from pitchgraph.functions.rdf import NS, RDF_TYPE, XSD_STRING

_IRI = r'<[^<>"\s]*>'
_BNODE = r"_:\S+"
_LITERAL = r'"(?:[^"\\]|\\(?:[\\"nrt]|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}))*"(?:\^\^<[^<>"\s]*>|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?'
_STATEMENT = rf"^({_IRI}|{_BNODE}) +({_IRI}) +({_IRI}|{_BNODE}|{_LITERAL}) *\.$"
_LIT_PARTS = r'^"(.*)"(?:\^\^<([^<>"\s]*)>|@(.+))?$'

TRIPLES_CTE = f"""
gl AS (SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM graph_lines),
st AS (SELECT regexp_extract(t, '{_STATEMENT}', 1) AS s_tok, regexp_extract(t, '{_STATEMENT}', 2) AS p_tok,
              regexp_extract(t, '{_STATEMENT}', 3) AS o_tok
       FROM gl WHERE t <> '' AND NOT starts_with(t, '#') AND regexp_matches(t, '{_STATEMENT}')),
tk AS (SELECT *, CASE WHEN starts_with(o_tok, '<') THEN 'iri' WHEN starts_with(o_tok, '_:') THEN 'bnode'
                      ELSE 'literal' END AS o_kind,
              regexp_extract(o_tok, '{_LIT_PARTS}', 1) AS body,
              regexp_extract(o_tok, '{_LIT_PARTS}', 2) AS dt,
              regexp_extract(o_tok, '{_LIT_PARTS}', 3) AS lg
       FROM st),
triples AS (
  SELECT DISTINCT
    CASE WHEN starts_with(s_tok, '<') THEN s_tok[2:-2] ELSE s_tok END AS s,
    p_tok[2:-2] AS p,
    CASE WHEN o_kind = 'iri' THEN o_tok[2:-2] WHEN o_kind = 'bnode' THEN o_tok
         ELSE json_extract_string('"' || body || '"', '$') END AS o,
    o_kind,
    CASE WHEN o_kind <> 'literal' THEN NULL WHEN lg <> '' THEN NULL WHEN dt <> '' THEN dt
         ELSE '{XSD_STRING}' END AS datatype,
    CASE WHEN o_kind = 'literal' AND lg <> '' THEN lg END AS lang
  FROM tk)"""

TYPE = f"p = '{RDF_TYPE}' AND o_kind = 'iri'"

NODES_CTE = f"""
typed AS (SELECT s AS iri, min(CASE o WHEN '{NS}Player' THEN 0 WHEN '{NS}Club' THEN 1 ELSE 2 END) AS ord
          FROM triples WHERE {TYPE} AND o IN ('{NS}Player', '{NS}Club', '{NS}League') GROUP BY s),
nodes AS (SELECT row_number() OVER (ORDER BY ord, iri) - 1 AS node_id, iri,
                 ['{NS}Player', '{NS}Club', '{NS}League'][ord + 1] AS cls FROM typed),
edges AS (SELECT a.node_id AS src, b.node_id AS dst, t.p
          FROM triples t JOIN nodes a ON t.s = a.iri JOIN nodes b ON t.o = b.iri WHERE t.o_kind = 'iri')"""

LOAD_GRAPH_NTRIPLES_SQL = f"WITH {TRIPLES_CTE.strip()} SELECT * FROM triples"

GRAPH_CLASS_COUNTS_SQL = f"""
WITH {TRIPLES_CTE.strip()}
SELECT o AS cls, count(DISTINCT s) AS n_instances FROM triples WHERE {TYPE} GROUP BY o
UNION ALL SELECT 'ALL_TRIPLES', count(*) FROM triples
"""

GRAPH_TERMS_SQL = f"""
WITH {TRIPLES_CTE.strip()}
SELECT DISTINCT s AS term, CASE WHEN starts_with(s, '_:') THEN 'bnode' ELSE 'iri' END AS kind,
       NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang FROM triples
UNION SELECT o, o_kind, datatype, lang FROM triples
"""

NODE_INDEX_SQL = f"WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()} SELECT node_id, iri, cls FROM nodes"

NODE_EDGES_SQL = f"WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()} SELECT src, dst, p FROM edges"

PLAYER_FACTS_SQL = f"""
WITH {TRIPLES_CTE.strip()}
SELECT r.request_id, t.* FROM search_requests r JOIN triples t ON t.s = r.player_iri
"""

PLAYERS_WITHOUT_CLUB_EDGE_SQL = f"""
WITH {TRIPLES_CTE.strip()}
SELECT DISTINCT s AS node, 'plays_for' AS missing FROM triples WHERE {TYPE} AND o = '{NS}Player'
  AND s NOT IN (SELECT s FROM triples WHERE p = '{NS}plays_for')
UNION ALL
SELECT DISTINCT s, 'part_of_league' FROM triples WHERE {TYPE} AND o = '{NS}Club'
  AND s NOT IN (SELECT s FROM triples WHERE p = '{NS}part_of_league')
"""

_EXPECTED = [("plays_for", "Club"), ("competes_in", "League"), ("part_of_league", "League"), ("rival_with", "Club"), ("rivals_with", "Club")]

INVALID_EDGE_TARGETS_SQL = f"""
WITH {TRIPLES_CTE.strip()},
want(p, cls) AS (VALUES {", ".join(f"('{NS}{p}', '{NS}{c}')" for p, c in _EXPECTED)})
SELECT DISTINCT t.s, t.p, t.o FROM triples t JOIN want w ON t.p = w.p
WHERE NOT (t.o_kind = 'iri' AND EXISTS (SELECT 1 FROM triples x WHERE x.s = t.o AND x.p = '{RDF_TYPE}'
                                         AND x.o_kind = 'iri' AND x.o = w.cls))
"""

ISOLATED_NODES_SQL = f"""
WITH {TRIPLES_CTE.strip()},
typed AS (SELECT s AS node, min(o) AS cls FROM triples WHERE {TYPE}
          AND o IN ('{NS}Player', '{NS}Club', '{NS}League') GROUP BY s),
ends AS (SELECT s AS node FROM triples WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}'
         UNION SELECT o FROM triples WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}')
SELECT node, cls FROM typed WHERE node NOT IN (SELECT node FROM ends)
"""

VALIDATE_GRAPH_SQL = f"""
WITH {TRIPLES_CTE.strip()},
ty AS (SELECT DISTINCT s, o FROM triples WHERE {TYPE}),
ends AS (SELECT s AS node FROM triples WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}'
         UNION SELECT o FROM triples WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}')
SELECT 'triples' AS "check", count(*) AS n FROM triples
UNION ALL SELECT 'players', count(DISTINCT s) FROM ty WHERE o = '{NS}Player'
UNION ALL SELECT 'clubs', count(DISTINCT s) FROM ty WHERE o = '{NS}Club'
UNION ALL SELECT 'leagues', count(DISTINCT s) FROM ty WHERE o = '{NS}League'
UNION ALL SELECT 'players_without_plays_for', count(DISTINCT s) FROM ty WHERE o = '{NS}Player'
  AND s NOT IN (SELECT s FROM triples WHERE p = '{NS}plays_for')
UNION ALL SELECT 'clubs_without_part_of_league', count(DISTINCT s) FROM ty WHERE o = '{NS}Club'
  AND s NOT IN (SELECT s FROM triples WHERE p = '{NS}part_of_league')
UNION ALL SELECT 'plays_for_not_club', count(*) FROM (SELECT DISTINCT s, p, o FROM triples t WHERE p = '{NS}plays_for'
  AND NOT (o_kind = 'iri' AND o IN (SELECT s FROM ty WHERE o = '{NS}Club')))
UNION ALL SELECT 'competes_in_not_league', count(*) FROM (SELECT DISTINCT s, p, o FROM triples t WHERE p = '{NS}competes_in'
  AND NOT (o_kind = 'iri' AND o IN (SELECT s FROM ty WHERE o = '{NS}League')))
UNION ALL SELECT 'isolated_nodes', count(DISTINCT s) FROM ty
  WHERE o IN ('{NS}Player', '{NS}Club', '{NS}League') AND s NOT IN (SELECT node FROM ends)
"""

ENTITY_TRIPLE_DEGREE_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()}
SELECT n.iri, n.cls,
  (SELECT count(*) FROM triples t WHERE t.s = n.iri AND t.o_kind = 'literal') AS n_literals,
  (SELECT count(*) FROM triples t WHERE t.s = n.iri AND t.o_kind = 'iri' AND t.p <> '{RDF_TYPE}') AS n_out,
  (SELECT count(*) FROM triples t WHERE t.o = n.iri AND t.o_kind = 'iri') AS n_in
FROM nodes n
"""

RANDOM_SPLIT_CTE = """
rs AS (SELECT node_id, iri, row_number() OVER (ORDER BY md5('1120:' || iri), iri) - 1 AS pos,
              count(*) OVER () AS n FROM nodes),
rsplit AS (SELECT node_id, iri, CASE WHEN pos < (n * 60) // 100 THEN 'train' WHEN pos < (n * 80) // 100
                                     THEN 'validation' ELSE 'test' END AS split FROM rs)"""

RANDOM_NODE_SPLIT_SQL = (
    f"WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()}, {RANDOM_SPLIT_CTE.strip()} SELECT node_id, split FROM rsplit"
)

SPLIT_SUBGRAPH_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()}, {RANDOM_SPLIT_CTE.strip()},
kept AS (SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS new_id FROM rsplit WHERE split = 'train')
SELECT a.new_id AS src, b.new_id AS dst, e.p FROM edges e JOIN kept a ON e.src = a.node_id JOIN kept b ON e.dst = b.node_id
"""

_PLAYER_RE = "^" + NS.replace(".", r"\.") + r"Player_([0-9]+)_[0-9]+$"

GROUP_SPLIT_CTE = f"""
piri AS (SELECT DISTINCT iri, regexp_extract(iri, '{_PLAYER_RE}', 1) AS player_group
         FROM (SELECT s AS iri FROM triples UNION ALL SELECT o FROM triples WHERE o_kind = 'iri')
         WHERE regexp_matches(iri, '{_PLAYER_RE}')),
grp AS (SELECT player_group, row_number() OVER (ORDER BY md5('1120:' || player_group), player_group) - 1 AS pos,
               count(*) OVER () AS n FROM (SELECT DISTINCT player_group FROM piri)),
gsplit AS (SELECT p.iri, p.player_group,
                  CASE WHEN g.pos < (g.n * 60) // 100 THEN 'train' WHEN g.pos < (g.n * 80) // 100
                       THEN 'validation' ELSE 'test' END AS split
           FROM piri p JOIN grp g USING (player_group))"""

PLAYER_GROUP_SPLIT_SQL = f"WITH {TRIPLES_CTE.strip()}, {GROUP_SPLIT_CTE.strip()} SELECT * FROM gsplit"

SPLIT_REPORT_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {GROUP_SPLIT_CTE.strip()},
multi AS (SELECT player_group FROM gsplit GROUP BY player_group HAVING count(DISTINCT split) > 1)
SELECT split, count(DISTINCT player_group) AS n_groups,
       100.0 * count(DISTINCT player_group) / (SELECT count(DISTINCT player_group) FROM gsplit) AS pct_groups,
       count(*) AS n_nodes,
       count(DISTINCT player_group) FILTER (WHERE player_group IN (SELECT player_group FROM multi)) AS n_shared
FROM gsplit GROUP BY split
"""

TRIPLE_SPLIT_CTE = """
tsplit AS (SELECT t.*, coalesce(a.split, CASE WHEN t.o_kind = 'iri' THEN b.split END) AS split
           FROM triples t LEFT JOIN gsplit a ON t.s = a.iri LEFT JOIN gsplit b ON t.o = b.iri AND t.o_kind = 'iri'
           WHERE coalesce(a.split, CASE WHEN t.o_kind = 'iri' THEN b.split END) IS NOT NULL)"""

TRIPLE_SPLIT_BY_PLAYER_SQL = (
    f"WITH {TRIPLES_CTE.strip()}, {GROUP_SPLIT_CTE.strip()}, {TRIPLE_SPLIT_CTE.strip()} SELECT * FROM tsplit"
)

ENCODE_TRIPLES_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {GROUP_SPLIT_CTE.strip()}, {TRIPLE_SPLIT_CTE.strip()},
ent AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS id
        FROM (SELECT s AS label FROM tsplit UNION SELECT o FROM tsplit)),
rel AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS id FROM (SELECT DISTINCT p AS label FROM tsplit))
SELECT h.id AS h, r.id AS r, t.id AS t,
       ['train', 'validation', 'test'][min(CASE x.split WHEN 'train' THEN 1 WHEN 'validation' THEN 2 ELSE 3 END)] AS split
FROM tsplit x JOIN ent h ON x.s = h.label JOIN rel r ON x.p = r.label JOIN ent t ON x.o = t.label
GROUP BY 1, 2, 3
"""

PLAYER_ATTRS_CTE = f"""
pl AS (SELECT DISTINCT s AS iri FROM triples WHERE {TYPE} AND o = '{NS}Player'),
lit AS (SELECT s, p, o, CASE WHEN regexp_full_match(trim(o), '[+-]?[0-9]+') THEN TRY_CAST(trim(o) AS BIGINT) END AS n
        FROM triples WHERE o_kind = 'literal'),
attrs AS (
  SELECT pl.iri,
    min(o) FILTER (WHERE p = '{NS}name') AS name,
    min(n) FILTER (WHERE p = '{NS}overall') AS overall,
    min(n) FILTER (WHERE p = '{NS}potential') AS potential,
    min(n) FILTER (WHERE p = '{NS}age') AS age,
    min(n) FILTER (WHERE p = '{NS}physic') AS physic,
    min(n) FILTER (WHERE p = '{NS}mentality_composure') AS mentality_composure,
    min(o) FILTER (WHERE p = '{NS}position_category') AS position_category,
    coalesce(min(o) FILTER (WHERE p = '{NS}work_rate'), 'Medium/Medium') AS work_rate
  FROM pl LEFT JOIN lit ON lit.s = pl.iri GROUP BY pl.iri),
wr AS (SELECT iri, CASE WHEN strpos(work_rate, '/') > 0 THEN split_part(work_rate, '/', 1) ELSE work_rate END AS work_attack,
              CASE WHEN strpos(work_rate, '/') > 0 THEN work_rate[strpos(work_rate, '/') + 1:] END AS work_defence
       FROM attrs)"""

PLAYER_ATTRIBUTE_TABLE_SQL = f"WITH {TRIPLES_CTE.strip()}, {PLAYER_ATTRS_CTE.strip()} SELECT * FROM attrs"

WORK_RATE_PARTS_SQL = f"WITH {TRIPLES_CTE.strip()}, {PLAYER_ATTRS_CTE.strip()} SELECT * FROM wr"

CATEGORY_CODES_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {PLAYER_ATTRS_CTE.strip()},
pv AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
       FROM (SELECT DISTINCT position_category AS v FROM attrs WHERE position_category IS NOT NULL)),
wv AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
       FROM (SELECT work_attack AS v FROM wr WHERE work_attack IS NOT NULL
             UNION SELECT work_defence FROM wr WHERE work_defence IS NOT NULL))
SELECT a.iri, CAST(coalesce(pv.code, 0) AS INTEGER) AS position_code,
       CAST(coalesce(x.code, 0) AS INTEGER) AS work_attack_code, CAST(coalesce(y.code, 0) AS INTEGER) AS work_defence_code
FROM attrs a JOIN wr w USING (iri) LEFT JOIN pv ON pv.v = a.position_category
LEFT JOIN wv x ON x.v = w.work_attack LEFT JOIN wv y ON y.v = w.work_defence
"""

IRI_PARTS_SQL = f"""
WITH {TRIPLES_CTE.strip()},
terms AS (SELECT s AS iri FROM triples UNION SELECT o FROM triples WHERE o_kind = 'iri'),
m AS (SELECT iri, regexp_matches(iri, '^{NS.replace(".", chr(92) + ".")}(Player|Club|League)_(.*)$') AS hit,
             regexp_extract(iri, '^{NS.replace(".", chr(92) + ".")}(Player|Club|League)_(.*)$', 1) AS c,
             regexp_extract(iri, '^{NS.replace(".", chr(92) + ".")}(Player|Club|League)_(.*)$', 2) AS k FROM terms)
SELECT iri, regexp_extract(iri, '[^/]*$') AS local_name, CASE WHEN hit THEN c END AS cls, CASE WHEN hit THEN k END AS entity_key,
       CASE WHEN hit AND regexp_full_match(split_part(k, '_', 1), '[0-9]+') THEN split_part(k, '_', 1) END AS base_id
FROM m
"""

GCN_PROPAGATION_STEP_SQL = f"""
WITH {TRIPLES_CTE.strip()}, {NODES_CTE.strip()},
x AS (SELECT n.node_id, coalesce(max(CASE WHEN regexp_full_match(trim(t.o), '[+-]?[0-9]+')
                                          THEN TRY_CAST(trim(t.o) AS BIGINT) END)::DOUBLE, 0) AS x
      FROM nodes n LEFT JOIN triples t ON t.s = n.iri AND t.p = '{NS}overall' AND t.o_kind = 'literal'
      GROUP BY n.node_id),
full_edges AS (SELECT src, dst FROM edges
               UNION ALL SELECT node_id, node_id FROM nodes
               WHERE node_id NOT IN (SELECT src FROM edges WHERE src = dst)),
deg AS (SELECT dst AS node_id, count(*) AS d FROM full_edges GROUP BY dst)
SELECT n.node_id, coalesce(sum(x.x / sqrt(ds.d * dd.d)), 0) AS h
FROM nodes n LEFT JOIN full_edges e ON e.dst = n.node_id LEFT JOIN x ON x.node_id = e.src
LEFT JOIN deg ds ON ds.node_id = e.src LEFT JOIN deg dd ON dd.node_id = e.dst
GROUP BY n.node_id
"""

ONTOLOGY_TRIPLES_SQL = """
WITH cls(c) AS (VALUES ('http://kg.example/fc/Club'), ('http://kg.example/fc/League'), ('http://kg.example/fc/Player')),
t AS (
  SELECT c AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://www.w3.org/2002/07/owl#Class' AS o,
         'iri' AS o_kind, NULL AS datatype FROM cls
  UNION ALL SELECT a.c, 'http://www.w3.org/2002/07/owl#disjointWith', b.c, 'iri', NULL FROM cls a, cls b WHERE a.c <> b.c
  UNION ALL SELECT property, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
         CASE kind WHEN 'object' THEN 'http://www.w3.org/2002/07/owl#ObjectProperty'
                   WHEN 'datatype' THEN 'http://www.w3.org/2002/07/owl#DatatypeProperty' END, 'iri', NULL
    FROM ontology_properties WHERE kind IN ('object', 'datatype')
  UNION ALL SELECT property, 'http://www.w3.org/2000/01/rdf-schema#domain', unnest(domains), 'iri', NULL FROM ontology_properties
  UNION ALL SELECT property, 'http://www.w3.org/2000/01/rdf-schema#range', range, 'iri', NULL FROM ontology_properties
    WHERE range IS NOT NULL
  UNION ALL SELECT property, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type',
         'http://www.w3.org/2002/07/owl#SymmetricProperty', 'iri', NULL FROM ontology_properties WHERE "symmetric"
  UNION ALL SELECT property, 'http://www.w3.org/2002/07/owl#maxCardinality', CAST(cardinality AS VARCHAR), 'literal',
         'http://www.w3.org/2001/XMLSchema#nonNegativeInteger' FROM ontology_properties WHERE cardinality IS NOT NULL
  UNION ALL SELECT property, 'http://www.w3.org/2000/01/rdf-schema#label', label, 'literal',
         'http://www.w3.org/2001/XMLSchema#string' FROM ontology_properties WHERE label IS NOT NULL)
SELECT DISTINCT s, p, o, o_kind, datatype, NULL::VARCHAR AS lang FROM t WHERE o IS NOT NULL
"""

GRAPH_WITH_ONTOLOGY_SQL = f"""
WITH {TRIPLES_CTE.strip()}, onto AS ({ONTOLOGY_TRIPLES_SQL.strip()})
SELECT * FROM triples UNION SELECT * FROM onto
"""
