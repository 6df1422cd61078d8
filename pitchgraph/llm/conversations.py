"""Repairs the turns of conversations, so that user and assistant alternate after at most one system turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What an edit costs. A truncated turn that stays adds 1.
INSERT, REROLE, DELETE = 2, 2, 3
ROLES = {"u": "user", "a": "assistant"}

#: What stands before the next turn: nothing, a system turn, a user's, or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, role string, text string"


def suffix_bounds(roles: str, faults: str) -> list[list[int]]:
    """For each state and turn, a lower bound of what the turns from there on cost.

    Once a turn stays, no later system turn can, and what follows is bounded by the cheapest
    alternation. Before that, only what each turn costs by itself is counted.
    """
    alone, user_next, assistant_next = [0], [0], [INSERT]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        late, u, a = int(fault == "t"), user_next[-1], assistant_next[-1]
        to_user, to_assistant = DELETE + u, DELETE + a
        if fault in "t-":
            to_user = min(to_user, late + a + (0 if role == "u" else REROLE))
            to_assistant = min(to_assistant, late + u + (0 if role == "a" else REROLE))
        alone.append(alone[-1] + (late if fault in "t-" else DELETE))
        user_next.append(min(to_user, INSERT + to_assistant))
        assistant_next.append(min(to_assistant, INSERT + to_user))
    return [alone[::-1], user_next[::-1], assistant_next[::-1], user_next[::-1]]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair and its edits, one initial each: Delete, Insert, Keep, Rerole.

    ``roles`` has each turn's initial, ``faults`` its fault: b(lank), d(uplicate), t(runcated) or -.
    Branches are tried depth first in ASCII order of their initials. So among repairs of equal cost
    the first one found is the least, and whoever reaches a node later must be cheaper.
    """
    n, bounds = len(roles), suffix_bounds(roles, faults)
    reached = [[DELETE * n + INSERT * 3] * (n + 1) for _ in bounds]
    # Repairs without a system turn attain their bound; it is the cost to beat or equal.
    best, audit = bounds[ASSISTANT][0], None
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        turn, state, cost, depth, edit = stack.pop()
        least = cost + bounds[state][turn]
        if least > best or (least == best and audit is not None) or cost >= reached[state][turn]:
            continue
        reached[state][turn] = cost
        path[depth:] = [edit]
        if turn == n and state in (START, ASSISTANT):
            best, audit = cost, "".join(path)
            continue
        then, wanted = (ASSISTANT, "a") if state == USER else (USER, "u")
        branches = [(turn, then, cost + INSERT, "I")]
        if turn < n:
            branches.insert(0, (turn + 1, state, cost + DELETE, "D"))
            if faults[turn] in "t-":
                stays = cost + (faults[turn] == "t")
                if roles[turn] == wanted:
                    branches.append((turn + 1, then, stays, "K"))
                elif roles[turn] == "s" and state == START:
                    branches.append((turn + 1, SYSTEM, stays, "K"))
                branches.append((turn + 1, then, stays + REROLE, "R"))
        stack += [(t, s, c, depth + 1, e) for t, s, c, e in reversed(branches)]
    return best, audit


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def batches_of(rows: Iterator[tuple], kinds: dict[str, pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def in_order(turns: DataFrame, *first: Column | str) -> DataFrame:
    """Brings each conversation to one task, by turn; equal turn numbers by role, then by the text's digest."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text_md5")


def with_text_digest(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), F.md5(text).alias("text_md5"))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns``: conv_id, turn, role, text. A turn's first fault counts: blank (white space alone),
    duplicate (same role and text as an earlier turn) or truncated (does not end in a stop).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each
    other. Null turn numbers come first; a null role or text is an empty one; an empty table gives
    an empty result. Texts stay where they are: the task that repairs a conversation holds its roles
    and digests, some hundred bytes a turn, whatever the length of the texts.
    """
    seen = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    end = F.when(seen == "", "b").when(F.substring(seen, -1, 1).isin(".", "!", "?"), "-").otherwise("t")
    slim = in_order(with_text_digest(turns).select("conv_id", "turn", "role", "text_md5", end.alias("end")))

    def report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        said, roles, faults, numbers, distinct = set(), [], [], [], 0
        for _, turn, role, text, end in rows:
            faults.append("d" if end != "b" and (role, text) in said else end)
            said.add((role, text))
            roles.append(role[:1] or " ")
            if turn is not None and numbers[1:] != [turn]:
                numbers, distinct = [*numbers[:1], turn] if numbers else [turn, turn], distinct + 1
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
        return (conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, *cheapest_edits("".join(roles), "".join(faults)))

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = dict.fromkeys(["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()) | {"audit": pa.string()}
        yield from batches_of((report(*c) for c in groupby(rows_of(batches), lambda row: row[0])), kinds)

    return stored(slim.mapInArrow(reports, REPORT))


def repair_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns after the edits in ``reports``, the result of ``find_faults`` for the same turns.

    One row per turn that stays or is added, numbered by ``place`` from 0. Texts pass by one at a
    time; before the turns of a conversation comes the row with its edits. The rows of a
    conversation stand together and in order.
    """
    edits = reports.select("conv_id", F.col("audit").alias("edits"))
    ordered = in_order(with_text_digest(turns).unionByName(edits, allowMissingColumns=True), F.col("edits").isNull())
    ordered = ordered.select("conv_id", "edits", "role", "text")

    def repaired(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        place, before = 0, ""
        for edit in next(rows)[1]:
            _, _, role, text = (None, None, "", "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if before == "u" else "u"]
            yield conv_id, place, role, text
            place, before = place + 1, role[:1]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}
        yield from batches_of((t for c in groupby(rows_of(batches), lambda row: row[0]) for t in repaired(*c)), kinds)

    return ordered.mapInArrow(repair, TURNS)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one line ``role:text`` per turn."""

    def digest(rows: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for _, place, role, text in rows:
            whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return whole.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_of(batches), lambda row: row[0])
        yield from batches_of(((c, digest(rows)) for c, rows in conversations), {"conv_id": pa.int64(), "sha256": pa.string()})

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
