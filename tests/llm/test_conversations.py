"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchgraph.llm.conversations import cheapest_edits, find_faults, repair_turns, transcript_digests

TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest_by_search(roles: str, faults: str) -> tuple[int, str]:
    """Takes partial repairs by cost, then edits, until one is complete."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, turn, pattern = heapq.heappop(queue)
        if turn == len(roles) and pattern in ("", "a"):
            return cost, edits
        need = "a" if pattern == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", turn, need))
        if turn < len(roles):
            heapq.heappush(queue, (cost + 3, edits + "D", turn + 1, pattern))
            if faults[turn] in "-t":
                late = cost + (faults[turn] == "t")
                heapq.heappush(queue, (late + 2, edits + "R", turn + 1, need))
                if roles[turn] == need or (roles[turn] == "s" and not pattern):
                    heapq.heappush(queue, (late, edits + "K", turn + 1, roles[turn]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("--tbd")), max_size=7))
def test_edits_are_the_cheapest_and_first_in_order(turns):
    roles, faults = "".join(t[0] for t in turns), "".join(t[1] for t in turns)
    assert cheapest_edits(roles, faults) == cheapest_by_search(roles, faults)


def test_very_long_conversations_are_repaired_in_proportion():
    cost, edits = cheapest_edits("s" + "uuaas" * 20_000, "-" * 100_001)
    assert len(edits) - edits.count("I") == 100_001
    assert cost == 2 * (edits.count("I") + edits.count("R")) + 3 * edits.count("D")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "What now?"), (2, 0, "user", "What now?"), (2, 3, "assistant", "That is"), (2, 4, "user", " \n"),
        (3, None, None, None), (3, None, "user", "word " * 40_000 + ".\u2028"),
        (4, 5, "assistant", "Well."), (4, 6, "user", "Fine. \t"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS).repartition(3)
    reports = find_faults(turns)
    assert {r[0]: tuple(r[1:]) for r in reports.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 7, "KDKD"),
        3: (0, 1, 0, 1, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 4, "IKKI"),
    }
    repaired = repair_turns(turns, reports)
    assert [tuple(r)[1:] for r in sorted(repaired.where("conv_id = 4").collect())] == [
        (0, "user", ""), (1, "assistant", "Well."), (2, "user", "Fine. \t"), (3, "assistant", "")]
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:What now?\nassistant:That is").hexdigest()


def test_an_empty_table_has_no_reports(spark):
    turns = spark.createDataFrame([], TURNS)
    reports = find_faults(turns)
    assert reports.count() == 0
    assert repair_turns(turns, reports).count() == 0
