"""Packs documents into as few sequences of bounded length as possible, cutting only those that are longer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchgraph.llm.packing import Tokenizer
from pitchgraph.llm.tables import stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Supply:
    """How many pieces of each length are left, with an index of the sums that one or two of them make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.index()

    def index(self) -> None:
        there = self.left > 0
        self.single = there
        self.pair = np.convolve(there, there)[: len(there)] > 0.5

    def take(self, parts: list[int], times: int = 1) -> None:
        for part in parts:
            self.left[part] -= times
        if times > 0 and not all(self.left[parts]) or times < 0:
            self.index()

    def enough(self, parts: list[int]) -> bool:
        return all(self.left[part] >= parts.count(part) for part in parts)

    def exact(self, gap: int, most: int = 3) -> list[int]:
        """As few pieces as fill the gap exactly, long ones first; none if that takes more than ``most``."""
        if self.single[gap]:
            return [gap]
        if self.pair[gap] and most > 1:
            for a in np.flatnonzero(self.single[1:gap] & self.single[gap - 1 : 0 : -1])[::-1] + 1:
                if self.enough([int(a), gap - int(a)]):
                    return [int(a), gap - int(a)]
        for a in np.flatnonzero(self.single[1:gap] & self.pair[gap - 1 : 0 : -1])[::-1] + 1 if most > 2 else ():
            rest = gap - int(a)
            for b in np.flatnonzero(self.single[1:rest] & self.single[rest - 1 : 0 : -1])[::-1] + 1:
                if self.enough([int(a), int(b), rest - int(b)]):
                    return [int(a), int(b), rest - int(b)]
        return []

    def longest_within(self, gap: int) -> int:
        fitting = np.flatnonzero(self.single[: gap + 1])
        return int(fitting[-1]) if len(fitting) else 0


def exact_then_best_fit(counts: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    """A plan that first fills gaps exactly with up to ``most`` pieces, one before two before three.

    What is left goes by best fit: the longest piece that fits, until something fills the rest exactly.
    """
    size, supply, plan = len(counts) - 1, Supply(counts), []

    def use(parts: list[int]) -> None:
        supply.take(parts, -1)
        times = min(int(supply.left[part]) // n for part, n in Counter(parts).items())
        supply.take(parts, times)
        plan.append((parts, times))

    for parts, longest in product(range(1, most + 1), range(size, 0, -1)):
        while supply.left[longest]:
            supply.take([longest])
            rest = supply.exact(size - longest, parts) if longest < size else []
            if not rest and longest < size:
                supply.take([longest], -1)
                break
            supply.take(rest)
            use([longest, *rest])
    while longest := supply.longest_within(size):
        supply.take([longest])
        parts, gap = [longest], size - longest
        while gap:
            rest = supply.exact(gap) or [supply.longest_within(gap)]
            if not rest[0]:
                break
            supply.take(rest)
            parts, gap = parts + rest, gap - sum(rest)
        use(parts)
    return plan


def sequence_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths, and how many sequences hold each.

    ``counts[n]`` is the number of pieces of length n; the last index is the length of a sequence.
    Where short pieces are scarce, two or three to a gap are too many, so the best of three plans
    is taken. A combination is used until one of its lengths runs short: how many there are depends
    on the length of a sequence, not on the number of pieces.
    """
    return min((exact_then_best_fit(counts, most) for most in (1, 2, 3)), key=lambda plan: sum(times for _, times in plan))


def places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, numbered by length.

    Pieces from ``first`` to before ``last`` of a length lie in sequences from ``sequence`` on,
    ``each`` of them side by side from ``offset`` on.
    """
    given, sequence, rows = Counter(), 0, []
    for parts, times in plan:
        offset = 0
        for length, each in Counter(parts).items():
            rows.append((length, given[length], given[length] + each * times, sequence, each, offset))
            given[length] += each * times
            offset += each * length
        sequence += times
    return rows


def cut_documents(docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 2) -> DataFrame:
    """The token ids of every document, with an end token; those beyond ``longest`` in several pieces.

    All pieces of a long document are full but the first, which takes the rest. ``ids`` holds
    little-endian 32-bit numbers. A null or empty text is the end token alone. Only doc_id and text are read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_path)
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.array([*tokenizer.ids(text or ""), end_id], dtype="<u4")
                    ends = range(len(ids) % longest or longest, len(ids) + 1, longest)
                    starts = [0, *ends[:-1]]
                    rows += [(doc_id, n, s, e - s, ids[s:e].tobytes()) for n, (s, e) in enumerate(zip(starts, ends, strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fill_sequences(pieces: DataFrame, longest: int = 1024) -> DataFrame:
    """Adds to each piece the sequence that takes it and its offset there.

    ``pieces`` has a column ``length`` from 1 to ``longest``; other columns are kept, but for those
    called sequence_id, offset, row_of_piece and task_of_piece. The number of pieces of each length
    is all that the plan needs, so it is made at once for the whole table. Pieces of one length are
    numbered within the task that wrote them, after those of earlier tasks, so a very common length
    is no hot key. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "row_of_piece", "task_of_piece")]
    table = stored(pieces.select(*columns, F.monotonically_increasing_id().alias("row_of_piece")))
    table = table.withColumn("task_of_piece", F.shiftright("row_of_piece", 33))
    key = ["task_of_piece", "length"]
    per_task = stored(table.groupBy(*key).count())
    counts = np.zeros(longest + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    plan = spark.createDataFrame(
        places(sequence_plan(counts)), "length long, first long, last long, sequence long, each long, place long")
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task_of_piece")) - F.col("count")
    number = F.row_number().over(Window.partitionBy(*key).orderBy("row_of_piece")) - 1
    numbered = table.withColumn("number", number).join(per_task.select(*key, earlier.alias("earlier")), key)
    numbered = numbered.withColumn("number", F.col("number") + F.col("earlier"))
    slot = F.col("number") - F.col("first")
    placed = numbered.alias("p").join(F.broadcast(plan).alias("plan"), (F.col("p.length") == F.col("plan.length"))
                                      & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    return placed.select(
        *(F.col(f"p.`{c}`") for c in columns),
        (F.col("sequence") + F.floor(slot / F.col("each"))).alias("sequence_id"),
        (F.col("place") + slot % F.col("each") * F.col("p.length")).alias("offset"))
