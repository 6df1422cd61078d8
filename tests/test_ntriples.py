"""N-Triples reading and writing: exact round trips and a brute-force parse of odd lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from pitchgraph.functions.rdf import XSD_STRING
from pitchgraph.sources.ntriples import format_triples, parse_ntriples, spread_lines
from pitchgraph.sources.tables import read_table

# Made-up literal texts for the test: quotes, backslashes, control characters, accents,
# text that looks like an address, and characters outside the basic plane.
ODD_TEXTS = ['plain', 'say "hi"', "back\\slash", "two\nlines\ttab\rcr", "Zoë Ñúñez", "http://kg.example/fc/Club_1_2", "😀 ok", ""]


def _triples_frame(spark, texts):
    rows = [("http://kg.example/fc/Player_1_2", "http://kg.example/fc/name", t, "literal", XSD_STRING, None) for t in texts]
    rows.append(("http://kg.example/fc/Player_1_2", "http://kg.example/fc/name", "Nom", "literal", None, "fr"))
    rows.append(("_:b0", "http://kg.example/fc/plays_for", "http://kg.example/fc/Club_1_2", "iri", None, None))
    rows.append(("http://kg.example/fc/Player_1_2", "http://kg.example/fc/knows", "_:b0", "bnode", None, None))
    return spark.createDataFrame(rows, "s string, p string, o string, o_kind string, datatype string, lang string")


def test_round_trip_of_odd_literals(spark):
    triples = _triples_frame(spark, ODD_TEXTS)
    back, rejected = parse_ntriples(format_triples(triples))
    assert rejected.count() == 0
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, triples.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1, max_size=8))
def test_round_trip_property(spark, texts):
    triples = _triples_frame(spark, sorted(set(texts)))
    back, rejected = parse_ntriples(format_triples(triples))
    assert rejected.count() == 0
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, triples.collect()), key=repr)


def test_escaped_and_raw_text_are_equal(spark):
    lines = spark.createDataFrame(
        [('<http://a/s> <http://a/p> "caf\\u00E9" .',), ('<http://a/s> <http://a/p> "café" .',),
         ('<http://a/s> <http://a/p> "\\U0001F600" .',), ('# a comment',), ('',), ('fc:x fc:y fc:z .',),
         ('<http://a/s> <http://a/p> "no dot"',)],
        "line string",
    )
    triples, rejected = parse_ntriples(lines)
    assert sorted(r["o"] for r in triples.collect()) == ["café", "😀"]
    assert rejected.count() == 2


def _python_parse(lines):
    iri, bnode = r'<[^<>"\s]*>', r"_:\S+"
    lit = r'"((?:[^"\\]|\\(?:[\\"nrt]|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}))*)"(?:\^\^<([^<>"\s]*)>|@([A-Za-z]+(?:-[A-Za-z0-9]+)*))?'
    rx = re.compile(rf"^({iri}|{bnode}) +({iri}) +(?:({iri}|{bnode})|{lit}) *\.$")
    out, bad = set(), 0
    for line in lines:
        t = line.strip(" \t")
        if not t or t.startswith("#"):
            continue
        m = rx.match(t)
        if not m:
            bad += 1
            continue
        s, p, o, body, dt, lang = m.groups()
        s = s[1:-1] if s.startswith("<") else s
        if o is not None:
            kind = "iri" if o.startswith("<") else "bnode"
            out.add((s, p[1:-1], o[1:-1] if kind == "iri" else o, kind, None, None))
        else:
            text = body.encode("latin-1", "backslashreplace").decode("unicode_escape") if "\\" in body else body
            text = text.encode("utf-16", "surrogatepass").decode("utf-16")
            out.add((s, p[1:-1], text, "literal", None if lang else (dt or XSD_STRING), lang))
    return out, bad


def test_parse_matches_python_on_odd_table(spark):
    lines = read_table(spark, f"{data_root()}/odd", "graph_lines")
    triples, rejected = parse_ntriples(lines)
    expected, bad = _python_parse([r["line"] for r in lines.collect()])
    assert set(map(tuple, triples.collect())) == expected
    assert rejected.count() == bad


def test_filters_do_not_parse_again(spark):
    """A filter on the terms runs on the parsed columns, so each line is matched once."""
    lines = spark.createDataFrame([(f'<http://x/{i}> <http://x/p> "{i}" .',) for i in range(3)], "line string")
    found = parse_ntriples(lines)[0].where("o_kind = 'literal' AND p = 'http://x/p' AND o > '0'")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(") == plan.count("split(trim") == 1
    assert sorted(r.o for r in found.collect()) == ["1", "2"]


def test_lines_of_one_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    """Only one of a file's splits holds the rows of a row group."""
    rows = [(f'<http://x/{i}> <http://x/p> "{i}" .',) for i in range(5000)]
    spark.createDataFrame(rows, "line string").coalesce(1).write.parquet(f"{tmp_path}/lines")
    changed = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        lines = spark.read.parquet(f"{tmp_path}/lines")
        sizes = [r["count"] for r in spread_lines(lines).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 5000 and max(sizes) < 2500


def test_blanks_around_and_between_terms(spark):
    # Made-up lines for the test.
    lines = ['\t <a:s>  <a:p>   "two  spaces" . \t', "<a:s> <a:p> <> .", "  # note", " \t", "<a:s> <a:\x0bp> <a:o> .", "_:b <a:p> _:c."]
    triples, rejected = parse_ntriples(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted((r.s, r.p, r.o) for r in triples.collect()) == [("_:b", "a:p", "_:c"), ("a:s", "a:p", ""), ("a:s", "a:p", "two  spaces")]
    assert [r.line for r in rejected.collect()] == ["<a:s> <a:\x0bp> <a:o> ."]
