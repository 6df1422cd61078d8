"""Small hand-made cases for single operators, with expected values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchgraph.functions.columns import (
    AGE_BANDS,
    OVERALL_BANDS,
    PRESTIGE_BANDS,
    bucketize,
    cosine,
    default_date,
    first_token_category,
    recode_squad_role,
    round_half_even,
)
from pitchgraph.operators import profiling
from pitchgraph.operators.graph import symmetric_links
from pitchgraph.operators.imputation import impute_cascade, standardize, weighted_index
from pitchgraph.operators.ranking import global_rank, seeded_split


def col_values(df, name):
    idx = name if isinstance(name, int) else df.columns.index(name)
    return [r[idx] for r in df.collect()]


def test_squad_role_codes(spark):
    df = spark.createDataFrame([("RES",), ("SUB",), ("ST",), ("",), (None,)], "c string")
    assert col_values(df.select(recode_squad_role(F.col("c"))), 0) == [0, 1, 2, 2, None]


@pytest.mark.parametrize(
    "values,bands,expected",
    [
        ([18, 19, 21, 25, 26, 30], AGE_BANDS, ["18-", "18-20", "21-24", "21-24", "25-29", "30+"]),
        ([50, 51, 90, 91], OVERALL_BANDS, ["50-", "51-55", "86-90", "90+"]),
        ([2, 3, 10, 11], PRESTIGE_BANDS, ["2-", "3-4", "9-10", None]),
        ([None], AGE_BANDS, [None]),
    ],
)
def test_bands(spark, values, bands, expected):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert col_values(df.select(bucketize(F.col("x"), bands)), 0) == expected


def test_position_category(spark):
    df = spark.createDataFrame([("ST, LW",), ("LWB, LB",), ("XX",), (None,), ("gk",)], "p string")
    assert col_values(df.select(first_token_category(F.col("p"))), 0) == ["ATT", "WING", None, None, None]


def test_default_date_and_rounding(spark):
    df = spark.createDataFrame([(None, 24, 2.5), (None, 15, 3.5)], "d date, v long, x double")
    rows = df.select(default_date(F.col("d"), F.col("v")).cast("string"), round_half_even(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [("2023-08-01", 2.0), ("2014-08-01", 4.0)]


def test_cascade_sees_earlier_fills(spark):
    # (fine, coarse, x): the second level's mean for X must include the first level's fill.
    df = spark.createDataFrame(
        [(1, "a", "X", 10.0), (2, "a", "X", None), (3, "b", "X", 40.0), (4, "c", "X", None), (5, "d", "Y", None)],
        "id int, fine string, coarse string, x double",
    )
    out = impute_cascade(df, ["x"], [["fine", "coarse"], ["coarse"]]).orderBy("id")
    assert col_values(out, "x") == [10.0, 10.0, 40.0, 20.0, None]


def test_weighted_index_reaches_twelve(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (5.5, 5.5, 5.5), (10.0, 10.0, 10.0)], "a double, b double, c double")
    out = df.select(weighted_index({"a": 0.3, "b": 0.3, "c": 0.6}))
    assert col_values(out, 0) == [1, 7, 12]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    assert col_values(standardize(df, ["x"]), "x_z") == [-1.0, 1.0, None]


def test_summary_density_and_box(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    s = profiling.numeric_summary(df, ["x"]).first()
    assert (s["q1"], s["median"], s["q3"], s["mean"]) == (1.75, 3.0, 5.5, 4.25)
    dens = profiling.density_table(df, "x").orderBy("point_index").toPandas()
    bw = (dens["x"][1] - dens["x"][0]) * 511 / ((10 + 3 * 1.908785) - (1 - 3 * 1.908785))
    assert bw == pytest.approx(1.0, rel=1e-5)
    xs = np.array([1.0, 2.0, 4.0, 10.0])
    g = dens["x"].to_numpy()
    expected = np.exp(-0.5 * ((g[:, None] - xs[None, :]) / 1.908785) ** 2).sum(axis=1) / (4 * 1.908785 * math.sqrt(2 * math.pi))
    assert np.allclose(dens["density"].to_numpy(), expected, rtol=1e-5)
    box = profiling.box_stats(df, "x").first()
    assert (box["lower_hinge"], box["upper_hinge"], box["median"]) == (1.5, 7.0, 3.0)


def test_global_rank_matches_sort(spark):
    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    ranked, n = global_rank(df, ["k"], "pos", num_ranges=7)
    got = {r["k"]: r["pos"] for r in ranked.collect()}
    assert n == 1000
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_seeded_split_sizes(spark):
    df = spark.createDataFrame([(str(i),) for i in range(7)], "g string")
    counts = dict(seeded_split(df, "g").groupBy("split").count().collect())
    assert counts == {"train": 4, "validation": 1, "test": 2}


def test_symmetric_links_only_existing_rivals(spark):
    clubs = spark.createDataFrame(
        [(1, 20, 2), (2, 20, 1), (3, 20, 1), (4, 20, 99)], "team_id long, fifa_version long, rival_team long"
    )
    edges = symmetric_links(clubs, "Club", ["team_id", "fifa_version"], ["rival_team", "fifa_version"], "rivals_with")
    pairs = sorted((r["s"].rsplit("_", 2)[-2], r["o"].rsplit("_", 2)[-2]) for r in edges.collect())
    assert pairs == [("1", "2"), ("1", "3"), ("2", "1"), ("3", "1")]


def test_cosine_zero_vector(spark):
    df = spark.createDataFrame([([1.0, 0.0], [2.0, 0.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0, 0.0], [0.0, 3.0])], "a array<double>, b array<double>")
    assert col_values(df.select(cosine(F.col("a"), F.col("b"))), 0) == [1.0, 0.0, 0.0]
