"""Words of whole texts and their 64-bit hashes, as NumPy arrays inside Arrow tasks.

A word is a run of characters other than space and the five ASCII control characters tab to
carriage return. Its hash is a polynomial of its bytes modulo 2**64, so that all words of a
batch are hashed by a few array operations. Hashes are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: Text that is worked on at once, so that arrays over its words stay small.
PIECE_BYTES = 4 << 20
#: Bytes hashed by one array operation; longer words are hashed on their own.
SEGMENT = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: Lookup tables of this process, made when a task first needs them.
TABLES: dict[str, tuple[np.ndarray, ...]] = {}


def powers() -> tuple[np.ndarray, ...]:
    """Powers of BASE and of its inverse modulo 2**64."""
    if "powers" not in TABLES:
        up, down = np.ones(SEGMENT + 1, np.uint64), np.ones(SEGMENT + 1, np.uint64)
        up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
        TABLES["powers"] = np.cumprod(up), np.cumprod(down)
    return TABLES["powers"]


def byte_tables() -> tuple[np.ndarray, ...]:
    """For each byte value, whether it is white space, and an odd number that stands for it."""
    if "bytes" not in TABLES:
        space = np.zeros(256, bool)
        space[[0x20, *range(0x09, 0x0E)]] = True
        TABLES["bytes"] = space, mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    return TABLES["bytes"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of several texts in order."""

    blob: bytes  #: the texts, each followed by a line feed
    begin: np.ndarray  #: first byte of each word in the blob
    end: np.ndarray  #: byte after its last
    first: np.ndarray  #: the first word of each text, and the number of all words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words_of(texts: list[bytes]) -> Words:
    blob = b"\n".join([*texts, b""])
    data = np.frombuffer(blob, np.uint8)
    inside = np.concatenate(([False], ~byte_tables()[0][data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    first = np.concatenate(([0], np.searchsorted(begin, text_ends)))
    return Words(blob, begin, end, first, hash_words(data, begin, end))


def hash_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = powers()
    out, at = np.empty(len(begin), np.uint64), 0
    while at < len(begin):
        start = begin[at]
        to = int(np.searchsorted(end, start + SEGMENT, side="right"))
        if to <= at:
            out[at] = xxh3_64_intdigest(data[start : end[at]].tobytes())
            at += 1
            continue
        values = byte_tables()[1][data[start : end[to - 1]]]
        total = np.append(np.uint64(0), np.cumsum(values * up[: len(values)]))
        b, e = begin[at:to] - start, end[at:to] - start
        out[at:to] = (total[e] - total[b]) * down[b]
        at = to
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, whatever text they belong to."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    if size <= 4:
        out = hashes[:n].copy()
        for k in range(1, size):
            out = out * np.uint64(BASE) + hashes[k : n + k]
        return mix(out)
    up, down = powers()
    out = np.empty(n, np.uint64)
    step = SEGMENT - size
    for at in range(0, n, step):
        part = hashes[at : at + step + size - 1]
        total = np.append(np.uint64(0), np.cumsum(part * up[: len(part)]))
        k = len(part) - size + 1
        out[at : at + k] = (total[size:] - total[:k]) * down[:k]
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Whether ``size`` words from each word on lie in its text; one entry per window of all words."""
    n = max(0, len(words.hashes) - size + 1)
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    return left >= size


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts in UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def pieces(batch: pa.RecordBatch | pa.Table, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cuts a batch into runs of rows whose texts fit the limit, or single longer rows."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
    sizes = np.cumsum(np.asarray(lengths), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each of ``first`` to the next; 0 where a run is empty."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]
