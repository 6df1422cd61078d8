"""CSV exports, graph comparison and exact order statistics. All values are made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from conftest import data_root, duck_for
from pitchgraph.operators.graph_diff import property_changes, triple_changes
from pitchgraph.operators.profiling import box_stats, numeric_summary
from pitchgraph.plans.exports import write_csv_exports
from pitchgraph.sources.csv_exports import csv_records, read_csv, write_csv

TEXTS = ["plain", "", None, " outer ", '"', 'a "b" c', '""', "a;b,c", "line\nbreak", "windows\r\nbreak", "old\rmac", "back\\slash\\", "é 日本  ",
         "\\N", "null", "#x", "'", "\ttab\t", "\n", '\\"', "na", "1,5"]
NUMBERS = [0.1, 26.5, 2500000.0, None, -0.0, 1e-7, 123456789.125, 1e15, 3.0, 0.1 + 0.2]
SCHEMA = "id long, `a \"name\"` string, x double, day date, flag boolean"


@pytest.mark.parametrize("dialect", ["comma", "semicolon"])
def test_csv_text_comes_back_unchanged(spark, tmp_path, dialect):
    rows = [(n, t, NUMBERS[n % len(NUMBERS)], datetime.date(2020, 1, n + 1) if n % 5 else None, n % 2 == 0) for n, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df.repartition(3), str(tmp_path / "csv"), dialect)
    back = read_csv(spark, str(tmp_path / "csv"), df.schema, dialect)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == rows


def test_text_that_says_na_is_null(spark, tmp_path):
    df = spark.createDataFrame([("NA", "x"), ("NA ", None)], "a string, b string")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema, "semicolon").collect()), key=repr) == [("NA ", None), (None, "x")]


def test_records_have_decimal_commas_and_quoted_text(spark):
    df = spark.createDataFrame([(1, 'the "x"', 26.5), (2, "", 2500000.0), (3, None, None)], "id long, name string, x double")
    assert [r[0] for r in df.select(csv_records(df)).collect()] == ['1;"the ""x""";26,5', '2;"";2500000', "3;NA;NA"]


def test_every_season_is_exported_once(spark, tmp_path):
    folder = f"{data_root()}/odd"
    lines = write_csv_exports(spark, folder, str(tmp_path / "out"))
    counts = dict(lines.groupBy("table_name").count().collect())
    sql = "SELECT count(*) FROM (SELECT DISTINCT {}, fifa_version FROM {})"
    for name, table, key in (("players", "players_raw", "player_id"), ("clubs", "clubs_raw", "team_id")):
        assert counts[name] == duck_for(folder).execute(sql.format(key, table)).fetchone()[0]
    header = spark.read.text(str(tmp_path / "out" / "clubs")).where("value LIKE '\"team_id\"%'").first()[0]
    assert header.startswith('"team_id";"fifa_version";"team_name";')


def test_changes_swap_with_the_graphs(spark):
    def graph(*rows):
        return spark.createDataFrame([(s, p, o, "literal", kind, None) for s, p, o, kind in rows],
                                     "s string, p string, o string, o_kind string, datatype string, lang string")

    old = graph(("a", "p", "1", "int"), ("a", "p", "2", "int"), ("a", "q", "1", None), ("b", "p", "1", None), ("c", "p", "1", "int"))
    new = graph(("a", "p", "2", "int"), ("a", "p", "3", "int"), ("a", "p", "3", "int"), ("a", "q", "1", None), ("d", "p", "1", None), ("c", "p", "1", "text"))
    found = {tuple(r) for r in property_changes(triple_changes(old, new)).collect()}
    assert found == {("a", "p", "changed", 1, 1, 1), ("b", "p", "removed", 0, 1, 0), ("c", "p", "changed", 1, 1, 0), ("d", "p", "added", 1, 0, 0)}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r) for r in property_changes(triple_changes(new, old)).collect()}
    assert back == {(s, p, swapped[c], r, a, k) for s, p, c, a, r, k in found}
    assert property_changes(triple_changes(old, old)).count() == 0


def test_quartiles_and_hinges_over_many_ranges(spark):
    rng = np.random.default_rng(4)
    for values in ([1.0, 2.0, 4.0, 10.0], [5.0], [3.0] * 9 + [1.0], rng.integers(0, 300, 1001).astype(float).tolist()):
        df = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "x double, y double").repartition(4)
        x, y = numeric_summary(df, ["x", "y"]).collect()
        assert list(x[1:]) == pytest.approx([min(values), *np.quantile(values, [0.25, 0.5, 0.75]), np.mean(values), max(values), 1])
        assert list(y[1:]) == [None] * 6 + [len(values) + 1]
        box, n, ordered = box_stats(df, "x").first(), len(values), sorted(values)

        def at(position, ordered=ordered):
            return (ordered[int(np.floor(position)) - 1] + ordered[int(np.ceil(position)) - 1]) / 2

        hinge = ((n + 3) // 2) / 2
        assert (box["lower_hinge"], box["median"], box["upper_hinge"]) == (at(hinge), at((n + 1) / 2), at(n + 1 - hinge))


def test_compressed_exports_are_smaller_and_read_back_alike(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id", "if(id % 3 = 0, null, concat('line', chr(10), id % 7)) AS name", "id / 4 AS amount").coalesce(1)
    sizes = []
    for compression in ("none", "gzip"):
        path = tmp_path / compression
        write_csv(rows, str(path), "semicolon", compression)
        assert read_csv(spark, str(path), rows.schema, "semicolon").exceptAll(rows).isEmpty()
        sizes.append(sum(f.stat().st_size for f in path.glob("part-*")))
    assert sizes[1] < sizes[0] / 2
