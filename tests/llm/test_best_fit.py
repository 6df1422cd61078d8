"""Best-fit packing: whole documents come back, and few sequences are used."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchgraph.llm.best_fit import cut_documents, fill_sequences, places, sequence_plan

DOCS = "doc_id long, text string, length long"


def plan_for(lengths, size):
    return sequence_plan(np.bincount(lengths, minlength=size + 1))


def best_fit_decreasing(lengths, size) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [n for n, gap in enumerate(gaps) if gap >= length]
        at = min(fitting, key=gaps.__getitem__) if fitting else len(gaps)
        if at == len(gaps):
            gaps.append(size)
        gaps[at] -= length
    return len(gaps)


@pytest.mark.parametrize(("low", "high"), [(1, 101), (1, 20), (30, 60), (50, 101), (25, 26)])
def test_plans_use_every_piece_once_and_few_sequences(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 600).tolist()
    plan = plan_for(lengths, 100)
    used = defaultdict(int)
    for parts, times in plan:
        assert sum(parts) <= 100 and times > 0
        for part in parts:
            used[part] += times
    assert used == {n: lengths.count(n) for n in set(lengths)}
    assert sum(times for _, times in plan) <= best_fit_decreasing(lengths, 100)
    assert sum(last - first for _, first, last, *_ in places(plan)) == len(lengths)


def test_exact_complements_leave_no_gap():
    assert sum(times for _, times in plan_for([70] * 5 + [30] * 3 + [10] * 2 + [20] * 2, 100)) == 5
    assert sum(times for _, times in plan_for([60] * 4 + [20] * 4 + [15] * 4 + [5] * 4, 100)) == 4


def test_documents_come_back_whole(spark):
    texts = ["", None, "word", "word", "word " * 9000, *("a few words " * (n % 40) for n in range(200)), "x<|endoftext|>y"]
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)] + [(2, "word", 7)], DOCS).repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = fill_sequences(cut_documents(docs, path, 64, 9), 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        found = sorted(pieces[n])
        assert sum((p[2] for p in found), []) == ids * (2 if n == 2 else 1)
        assert n == 2 or [p[1] for p in found] == list(range(-(-len(ids) // 64)))
    for held in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(held))]).tolist()
        assert [offset for offset, _ in sorted(held)] == ends[:-1]
        assert ends[-1] <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.02 + 1


def test_an_empty_table_fills_nothing(spark):
    assert fill_sequences(spark.createDataFrame([], "doc_id long, length long")).count() == 0
