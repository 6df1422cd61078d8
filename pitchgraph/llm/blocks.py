"""Looks up corpus-wide counts of hashed keys for blocks of documents.

A block is a run of consecutive rows of a file; more than one task may read it. It sends its distinct keys, packed into one
array per range of hashes, to the tasks that add up the counts of a range. What these find out
goes back to the blocks the same way. Frequent keys are counted inside the blocks first, so no
key is hot, and rows are few, because each holds an array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import ROW

BLOCK_BITS = 11
#: Text whose keys one range of hashes gets, on average.
RANGE_BYTES = 16 << 20

PACKETS = "range int, block long, keys binary, counts binary"


def block_of() -> Column:
    return F.shiftright(ROW, BLOCK_BITS).alias("block")


def ranges_for(docs: DataFrame) -> int:
    """How many ranges the hashes are cut into; it grows with the text."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES


def count_keys(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(place, c, len(distinct)).astype(np.int64) for c in counts)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash; it rises with the hash."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def packets(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Rows of PACKETS; ``keys`` are sorted and ``counts`` has a row for each."""
    ends = np.searchsorted(range_of(keys, ranges), np.arange(ranges + 1))
    for n in np.flatnonzero(np.diff(ends)):
        part = slice(ends[n], ends[n + 1])
        yield int(n), block, keys[part].tobytes(), counts[part].astype(np.uint32).tobytes()


def numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The packed arrays of a column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def as_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def packet_batch(rows: list[tuple]) -> pa.RecordBatch:
    return as_batch(rows, ["range", "block", "keys", "counts"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])


def recurring(sent: DataFrame) -> DataFrame:
    """For each block, those of its keys that are counted twice or more in all blocks."""

    def count(table: pa.Table) -> pa.Table:
        keys, counts = numbers(table.column("keys"), np.uint64), numbers(table.column("counts"), np.uint32)
        _, place = np.unique(keys, return_inverse=True)
        twice = np.bincount(place, counts)[place] > 1 if len(keys) else np.empty(0, bool)
        ends = np.concatenate(([0], np.cumsum([len(k) // 8 for k in table.column("keys").to_pylist()])))
        rows = [(b, keys[s:e][twice[s:e]].tobytes()) for b, s, e in zip(table.column("block").to_pylist(), ends, ends[1:], strict=False)]
        return pa.Table.from_batches([as_batch([r for r in rows if r[1]], ["block", "keys"], [pa.int64(), pa.binary()])])

    return sent.groupBy("range").applyInArrow(count, "block long, keys binary")
