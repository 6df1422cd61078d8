"""Search, ranking and training checked against brute force NumPy on tiny inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from pitchgraph.plans import graph


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_attribute_search_matches_brute_force(spark, size):
    folder = f"{data_root()}/{size}"
    players = [r.asDict() for r in graph.player_attributes(graph.load_triples(spark, folder)).collect()]
    by_iri = {p["iri"]: p for p in players}

    def base(iri):
        return iri.rsplit("_", 2)[1]

    def score(a, b):
        def equal(c):
            return a[c] is not None and a[c] == b[c]

        def near(c):
            return 0.0 if a[c] is None or b[c] is None else 1 - abs(a[c] - b[c]) / 100

        return round(0.25 * equal("position_category") + 0.1 * near("physic") + 0.1 * near("mentality_composure") + 0.1 * equal("work_rate"), 9)

    expected = set()
    for r in spark.read.parquet(f"{folder}/search_requests.parquet").distinct().collect():
        if r["player_iri"] in by_iri:
            own = by_iri[r["player_iri"]]
            others = sorted((-score(own, p), p["iri"]) for p in players if base(p["iri"]) != base(own["iri"]))[:5]
            expected |= {(r["request_id"], n + 1, iri, -s) for n, (s, iri) in enumerate(others)}
    got = graph.attribute_rerank(spark, folder).collect()
    assert expected and {(r[0], r[1], r[2], round(r[3], 6)) for r in got} == {
        (a, b, c, round(d, 6)) for a, b, c, d in expected
    }
