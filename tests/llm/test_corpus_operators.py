"""Corpus operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchgraph.llm.exact_duplicates import mark_exact_duplicates
from pitchgraph.llm.language_model import score_texts
from pitchgraph.llm.licenses import find_licenses
from pitchgraph.llm.lines import drop_recurring_lines
from pitchgraph.llm.mixing import mix_sources, mixed_documents, permuted, source_targets
from pitchgraph.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from pitchgraph.llm.packing import pack_documents
from pitchgraph.llm.personal_data import find_personal_data, mark_personal_data, reliabilities
from pitchgraph.llm.quality import quality_weights, score_quality
from pitchgraph.llm.repeats import remove_repeats
from pitchgraph.llm.tables import ROW, numbered

# All texts are made up for the tests, personal data and secrets included.
WORDS = ["".join(random.Random(n).choices(string.ascii_letters + "é", k=3 + n % 6)) for n in range(800)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def rows() -> list[tuple]:
    passage = prose(99, 60)
    texts = [prose(n, 80) for n in range(30)]
    texts += [texts[0], texts[0], texts[1] + " more words", texts[2].upper()]
    texts += [f"{prose(100 + n, 20)}\n{passage}\nRead part {n} of 40 here\n{prose(200 + n, 20)}" for n in range(25)]
    texts += [prose(7, 30_000), "a b " * 200, "word", "", "  \n\t ", None, None, "x" * 3000, prose(5, 34), prose(5, 35) + " " + prose(5, 35)]
    out = [(n, t, f"s{n % 4}" if n % 9 else None, n) for n, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id", "s1", 0)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """The rows with further columns, some named like those that operators add."""
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows(), "doc_id long, text string, source string, n_words long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "empty")
    spark.createDataFrame([], "doc_id long, text string, source string, n_words long").write.parquet(path)
    return spark.read.parquet(path)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_every_operator_takes_an_empty_table(empty):
    assert mark_exact_duplicates(empty).count() == 0
    assert mark_near_duplicates(empty).count() == 0
    assert drop_recurring_lines(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert mark_personal_data(empty).count() == 0
    assert find_licenses(empty).count() == 0
    assert mixed_documents(empty).count() == 0
    assert score_texts(empty, empty.doc_id > 0).count() == 0
    assert score_quality(empty, quality_weights(empty, empty.selectExpr("doc_id", "n_words quality"))).count() == 0


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[text or ""].append(doc_id)
    for table_bytes in (64 << 20, 4000):  # the small table spills, again and again
        found = mark_exact_duplicates(docs, table_bytes).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
            (d, max((x for x in g if x is not None), default=None), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g)
        assert sum(r.kept for r in found) == len(groups)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    table = rows()
    sets = []
    for _, text, *_ in table:
        w = [x.lower() for x in words_of(text)]
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(table)))
    for a in range(len(table)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    members = defaultdict(list)
    for (doc_id, *_), g in zip(table, group, strict=True):
        members[g].append(doc_id)
    want = Counter((d, len(s), min((x for x in members[g] if x is not None), default=None)) for (d, *_), s, g in zip(table, sets, group, strict=True))
    found = mark_near_duplicates(docs, size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == len(members) == drop_near_duplicates(docs, size).count()


def test_large_family_is_linked_across_its_parts(spark, tmp_path, monkeypatch):
    from pitchgraph.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", 2000)
    base = prose(1, 100).split()
    texts = [" ".join(base[:n % 90] + [f"edit{n}"] + base[n % 90 + 1 :]) for n in range(120)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    found = mark_near_duplicates(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert {r.component_id for r in found} == {0}


def test_repeats(docs, window=35):
    table, seen = rows(), Counter()
    for _, text, *_ in table:
        w = words_of(text)
        seen.update(tuple(w[i : i + window]) for i in range(len(w) - window + 1))
    want = Counter()
    for doc_id, text, *_ in table:
        w = words_of(text)
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        want[doc_id, b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)] += 1
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in remove_repeats(docs, window).collect()) == want


@pytest.mark.parametrize("slice_bytes", [1 << 28, 1])
def test_language_model(docs, slice_bytes):
    table, counts = rows(), Counter()
    for doc_id, text, *_ in table:
        if doc_id is not None and doc_id % 2 == 0:
            counts.update([x.lower() for x in words_of(text)] + [None])
    total, kinds = sum(counts.values()), len(counts)
    want = defaultdict(list)
    for doc_id, text, *_ in table:
        w = [x.lower() for x in words_of(text)] + [None]
        want[doc_id].append((len(w), sum(x in counts for x in w), sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w)))
    found = score_texts(docs, docs.doc_id % 2 == 0, slice_bytes).collect()
    assert len(found) == len(table)
    for r in found:
        n_tokens, n_known, base = want[r.doc_id][0]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base)
        assert r.score <= 1e-9
    learned = [r for r in found if r.doc_id is not None and r.doc_id % 2 == 0 and r.n_tokens > 50]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)


def test_pair_that_recurs_across_blocks_is_one_kind(spark, tmp_path):
    n = 4096
    spark.createDataFrame([(k, "salt pepper") for k in range(n)], "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "t"))
    score = score_texts(spark.read.parquet(str(tmp_path / "t")), F.lit(True)).collect()[0].score
    single = (n + 1) / (3 * n + 3 + 1)  # two words and the end of the text, each followed by one kind of word
    assert score == pytest.approx(3 * math.log10((n + single) / (n + 1)), rel=1e-6)


def test_rows_keep_their_numbers_and_scores_however_files_are_split(spark, tmp_path):
    table = [(n, prose(n % 50, 60)) for n in range(6000)]
    writer = spark.createDataFrame(table, "doc_id long, text string").repartition(3).write
    writer.option("parquet.block.size", 64 << 10).parquet(str(tmp_path / "t"))
    found, size = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (size, "50k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            docs = spark.read.parquet(str(tmp_path / "t"))
            rows = {r.doc_id: r[ROW] for r in numbered(docs).select("doc_id", ROW).collect()}
            scores = {r.doc_id: round(r.score, 6) for r in score_texts(docs, docs.doc_id >= 0).collect()}
            found.append((docs.rdd.getNumPartitions(), rows, scores))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0][0] != found[1][0]
    assert found[0][1:] == found[1][1:]
    assert len(set(found[0][1].values())) == len(found[0][2]) == len(table)


def test_packing_gives_back_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(list)
    for r in pack_documents(docs, path, 256).collect():
        assert r.length <= 256 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.sequence_id, np.frombuffer(r.ids, "<u4").tolist()))
    assert len({s for p in pieces.values() for _, s, _ in p}) == sum(map(len, pieces.values()))
    once = {d: t for d, t, *_ in rows() if d not in (None, 3)}
    for doc_id, text in once.items():
        got = [i for _, _, ids in sorted(pieces[doc_id]) for i in ids]
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_finds_added_tokens_in_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "one text<|endoftext|> and  another"
    packed = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    ids = [i for r in packed for i in np.frombuffer(r.ids, "<u4").tolist()]
    assert 50256 in ids
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_mixing_meets_targets(docs):
    documents, taken = mix_sources(docs, block_words=16)
    sizes = {r[ROW]: r for r in documents.collect()}
    words, runs = Counter(), taken.collect()
    for r in runs:
        words[r[ROW]] += r.words
    by_source, targets = Counter(), {}
    for row, d in sizes.items():
        assert words[row] <= 3 * d["size"]
        by_source[d.source] += words[row]
        targets[d.source] = d.target
    assert sum(targets.values()) == pytest.approx(sum(d["size"] for d in sizes.values()))
    assert all(abs(by_source[s] - t) <= 32 for s, t in targets.items())
    assert sorted(runs) == sorted(mix_sources(docs, block_words=16)[1].collect())
    assert sum(len(words_of(r.text)) for r in mixed_documents(docs, block_words=16).collect()) == sum(words.values())


def test_targets_and_permutations():
    assert source_targets({"a": 10, "b": 10, None: 80}) == {"a": 30.0, "b": 30.0, None: 40.0}
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))


def test_recurring_lines(docs):
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect() if r.doc_id != 3}
    for doc_id, text, *_ in rows():
        if doc_id == 3:
            continue
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if not (x == prose(99, 60) or x.startswith("Read part"))]
        assert found[doc_id].text == (None if text is None else "\n".join(kept))
        assert (found[doc_id].n_lines, found[doc_id].n_removed) == (len(lines), len(lines) - len(kept))


def without_templates(spark, folder, texts: list[str]) -> list[str]:
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(folder / "t"))
    return [r.text for r in drop_recurring_lines(spark.read.parquet(str(folder / "t"))).orderBy("doc_id").collect()]


def test_recurring_lines_repeated_in_documents_and_copies(spark, tmp_path):
    own = [[prose(1000 * n + k, 12) for k in range(6)] for n in range(30)]
    threads = ["\n".join(f"{x}\nReply or share" for x in lines) for lines in own]
    # One article in many slightly edited copies; it quotes a line of the threads and has lines of its own.
    article = [prose(70000 + k, 12) for k in range(20)]
    copies = ["\n".join([*article[: n % 20], prose(80000 + n, 12), *article[n % 20 + 1 :], "Reply or share"]) for n in range(200)]
    found = without_templates(spark, tmp_path, threads + copies)
    assert found == [t.replace("\nReply or share", "") for t in threads + copies]


@pytest.mark.parametrize(("shared", "own"), [(12, 3), (8, 4), (6, 6), (1, 1)])
def test_boilerplate_goes_from_pages_that_are_mostly_boilerplate(spark, tmp_path, shared, own):
    frame = [prose(900 + n, 9) for n in range(shared)]
    texts = ["\n".join([*frame, *(prose(10_000 + 20 * page + n, 9) for n in range(own))]) for page in range(300)]
    assert without_templates(spark, tmp_path, texts) == ["\n".join(t.split("\n")[shared:]) for t in texts]


def test_pages_of_recurring_lines_alone_keep_nothing(spark, tmp_path):
    pool = [prose(900 + n, 9) for n in range(40)]
    pages = ["\n".join(random.Random(n).sample(pool, 4)) for n in range(1000)]
    assert set(without_templates(spark, tmp_path, pages)) == {""}


def test_edited_copies_keep_their_lines(spark, tmp_path):
    """One article in 400 copies, each with one line of its own in place of another."""
    article = [prose(900 + n, 9) for n in range(20)]
    copies = ["\n".join([*article[: n % 20], prose(5000 + n, 9), *article[n % 20 + 1 :]]) for n in range(400)]
    assert without_templates(spark, tmp_path, copies) == copies


def test_leaf_with_several_templates_and_short_lines(spark, tmp_path):
    """Lines that begin alike: two templates with a name in them, and short ones that differ in their last word."""
    first = [f"Posted by the {WORDS[n]} team in our weekly forum about gardens and trees" for n in range(30)]
    second = [f"Posted by the editors after a long {WORDS[n]} debate on prices and wages" for n in range(30)]
    short = [f"I do not {WORDS[n]}" for n in range(30)]
    own = [[prose(1000 * n + k, 12) for k in range(4)] for n in range(30)]
    texts = ["\n".join([*lines, *third]) for lines, third in zip(own, zip(first, second, short, strict=True), strict=True)]
    assert without_templates(spark, tmp_path, texts) == ["\n".join([*lines, x]) for lines, x in zip(own, short, strict=True)]


def test_quality_separates_held_out_documents(spark, tmp_path):
    texts = [(n, prose(n, 120) if n % 3 else " ".join(x + "%%%" for x in prose(n, 120).split())) for n in range(400)]
    texts += [(1000, None), (1001, "too short"), (1002, "again and again " * 40)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(table, quality_weights(table, labels)).collect()}
    assert sum(found[n].kept == (n % 3 > 0) for n in range(200, 400)) >= 196
    assert [found[n].base_failed for n in (1000, 1001, 1002)] == [True] * 3
    assert (found[1002].n_words, found[1002].n_repeat_words, found[1002].word_chars) == (120, 120, 520)


def test_licenses(spark):
    texts = ["Released under the MIT License.", "Copyright. You may not use this file except in compliance with the License. You may obtain a copy of the License at x",
             "the license of the software", "gnu GENERAL-public license; apache license", None]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "apache", "", "apache,gpl", ""]
    assert [(r.n_base, r.first_word, r.last_word) for r in found] == [(1, 3, 3), (0, None, None), (0, None, None), (2, 1, 4), (0, None, None)]


def test_every_notice_of_a_file_is_compared(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = [f"{gpl}. {isc}. All rights reserved.", *["All rights reserved, with this license of the software"] * 20]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0].labels == "gpl,isc,proprietary"


def test_personal_data(spark, tmp_path):
    text = "é Mail a.b@c.example.org, from 10.0.0.1 or 300.1.1.1; card 4111 1111 1111 1111, +1 (555) 010-9999"
    keyed = [(n, f'the token = "{hashlib.md5(str(n).encode()).hexdigest()}" and word{n}plainlongtail{n}') for n in range(1, 40)]
    spark.createDataFrame([(0, text), (50, None), (51, "@" * 5000), (52, "1" * 9000), *keyed], "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    docs = spark.read.parquet(str(tmp_path / "t"))
    found = {r.doc_id: r for r in mark_personal_data(docs).collect()}
    places = [f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in
              [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]]
    assert found[0].spans == ",".join(places)
    assert found[0].base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
    assert [found[n].spans for n in (50, 51, 52)] == ["", "", ""]
    values = {r.match for r in find_personal_data(numbered(docs)).where("kind = 'secret'").collect()}
    assert values == {re.search('"(.*)"', t)[1] for _, t in keyed}


def test_reliable_labelers_outvote_a_random_one():
    belief = reliabilities({(True, True, True): 45, (True, True, False): 45, (False, False, True): 200, (False, False, False): 200})
    assert belief[True, True, False] > 0.9 and belief[False, False, True] < 0.1
