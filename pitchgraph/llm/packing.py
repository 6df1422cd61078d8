"""Packs documents into training sequences of binary lengths."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, ids binary"

#: How byte-level BPE cuts a text before it merges bytes. The last part but one only matters
#: where white space has several characters; without it, the expression runs much faster.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACES = PATTERN.replace(r"|\s+(?!\S)", "")


def byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter: itself, or the next free one from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokenizer:
    """Byte-level BPE with the vocabulary of a ``tokenizers`` file.

    Texts that contain the string of an added token are left to ``tokenizers`` itself, which finds it inside texts.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as f:
            known = json.load(f)
        letters, added = byte_of_letter(), {t["content"] for t in known.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): n for token, n in known["model"]["vocab"].items() if token not in added}
        self.any, self.single = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for name, pattern in (("any", PATTERN), ("single", SINGLE_SPACES)))
        self.added = sorted(added)

    @cached_property
    def with_added(self):
        from tokenizers import Tokenizer as Whole

        return Whole.from_file(self.path)

    def ids(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.with_added.encode(text, add_special_tokens=False).ids
        return (self.any if re.search(r"\s\s", text) else self.single)(text)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then one piece for each binary digit of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Splits each document's tokens into pieces whose lengths are powers of two, one sequence each.

    A sequence never crosses documents and needs no padding; sequences of equal ``length`` form
    a bucket from which batches are drawn (write the result with ``partitionBy("length")``).
    ``longest`` must be a power of two. One row per piece: its document, the number of that
    document's tokens before it, its length, the document's tokens, a sequence id unique in the
    result and the token ids as little-endian 32-bit numbers. A null or empty text is the end
    token alone; repeated rows are packed each on its own. Only doc_id and text are read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        lengths: dict[int, list[int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids, start = np.array([*tokenizer.ids(text or ""), end_id], dtype="<u4").tobytes(), 0
                    n = len(ids) // 4
                    if n not in lengths:
                        lengths[n] = binary_lengths(n, longest)
                    for length in lengths[n]:
                        rows.append((doc_id, start, length, n, sequence, ids[4 * start : 4 * (start + length)]))
                        start, sequence = start + length, sequence + 1
                if rows:
                    kinds = [pa.int64()] * 5 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packing_digest(packed: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
