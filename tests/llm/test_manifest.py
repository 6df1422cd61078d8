"""The dataset manifest against a hash tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchgraph.llm.manifest import build_manifest, folded, proof_digest, row_digest

COLUMNS = "doc_id long, lang string, text string, root long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings on all levels."""
    siblings, below = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        for at, leaves in enumerate(below):
            run = range(at - at % 8, min(at - at % 8 + 8, len(nodes)))
            for n in leaves:
                siblings[n] += [nodes[k] for k in run if k != at]
        nodes = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        below = [sum(below[k : k + 8], []) for k in range(0, len(below), 8)]
    return nodes[0], siblings


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    return build_manifest(docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), "lang", "doc_id")


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 4100, "de": 64, "é": 65, "fr": 1, None: 2}])
def test_roots_and_proofs_match_a_plain_tree(spark, sizes):
    rows = [(n * 7 % 5003, lang, None if n % 50 == 3 else f"Text {n} é", n) for lang, size in sizes.items() for n in range(size)]
    rows.append(rows[0])
    got = manifest(spark, rows).select("doc_id", "lang", "text", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof")))
    languages = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    ordered = [sorted((r for r in rows if r[1] == x), key=lambda r: (r[0], leaf(r[0], r[2]))) for x in languages]
    trees = [tree([leaf(r[0], r[2]) for r in group]) for group in ordered]
    root, upper = tree([t[0] for t in trees])
    expected = [(*r[:3], subroot, root, sha("".join(below + above)), root) for group, (subroot, siblings), above in zip(ordered, trees, upper, strict=True)
                for r, below in zip(group, siblings, strict=True)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    proofs = manifest(spark, [(n, "en", "x" * n * 100, n) for n in range(70)])
    changed = row_digest(F.col("doc_id"), F.concat("text", F.when(F.col("doc_id") % 2 == 0, " ").otherwise("")))
    valid = proofs.select("doc_id", (folded(changed, F.col("proof")) == F.col("root")).alias("valid")).collect()
    assert all(r.valid == (r.doc_id % 2 == 1) for r in valid)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest(spark, []).count() == 0


def test_null_keys_and_lengths_keep_rows_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("", None), (None, "")], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 4
    assert manifest(spark, [(None, "en", "a", 1), (None, "en", None, 2), (1, "en", "b", 3)]).select("root").distinct().count() == 1
