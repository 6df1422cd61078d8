"""Connected components against a union of sets, on chains, stars, rings and random links."""

from __future__ import annotations

import random

from pitchgraph.operators.components import connected_components


def test_components_match_merged_sets(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(900, 1100)]
    ring = [(2000 + i, 2000 + (i + 1) % 30) for i in range(30)]
    loose = [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(90)]
    links = chain + star + ring + loose + ring + [(5, 5), (4000, 4000)]
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    expected = {x: min(s) for x, s in group.items() if x != min(s)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and dict(got) == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
