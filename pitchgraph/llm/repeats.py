"""Removes passages that occur more than once in the corpus, wherever they stand.

First, phrases that recur are found: of each window of words, the phrase with the smallest hash
stands for the window, so equal windows have equal phrases. The recurring phrases of a block of
documents are compiled into Aho-Corasick automata, and all its texts are streamed through them.
Only windows around the places found can recur; their hashes are counted over the corpus, and
the words of every window that is confirmed go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.blocks import PACKETS, as_batch, block_of, numbers, packet_batch, packets, ranges_for, recurring
from pitchgraph.llm.tables import ROW, numbered, stored
from pitchgraph.llm.words import Words, pieces, text_bytes, window_starts, windows, words_of

PHRASE = 8
#: Phrases of one automaton.
SHARD_PHRASES = 50_000


def running(values: np.ndarray, size: int, smaller: np.ufunc) -> np.ndarray:
    """Smallest (or largest) of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = smaller(values[:-span], values[span:]), 2 * span
    return smaller(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def phrases_of(words: Words) -> np.ndarray:
    """Hashes of all phrases; those that leave their text are as large as can be."""
    return np.where(window_starts(words, PHRASE), windows(words.hashes, PHRASE), np.uint64(2**64 - 1))


def standing_phrases(words: Words, window: int) -> np.ndarray:
    """The phrases that stand for a window, each as often as it occurs."""
    inside = window_starts(words, window)
    if not inside.any():
        return np.empty(0, np.uint64)
    phrases, span = phrases_of(words), window - PHRASE + 1
    smallest = np.where(inside, running(phrases, span, np.minimum), np.uint64(0))
    edge = np.zeros(span - 1, np.uint64)
    return phrases[running(np.concatenate((edge, smallest, edge)), span, np.maximum) == phrases]


def letters(hashes: np.ndarray) -> np.ndarray:
    """A character for each word, so that automata read words; rare words that share one do no harm."""
    codes = (hashes % np.uint64(0x110000 - 0x801)).astype(np.uint32) + 1
    return np.where(codes >= 0xD800, codes + 0x800, codes).astype("<u4")


def near_recurring(words: Words, window: int, known: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a recurring phrase, located by automata."""
    phrases = phrases_of(words)
    found = np.flatnonzero(known[np.minimum(np.searchsorted(known, phrases), len(known) - 1)] == phrases)
    first = found[np.unique(phrases[found], return_index=True)[1]]
    codes = letters(words.hashes)
    text = codes.tobytes().decode("utf-32-le")
    change = np.zeros(len(codes) + 1, np.int32)
    for at in range(0, len(first), SHARD_PHRASES):
        automaton = ahocorasick.Automaton()
        for start in first[at : at + SHARD_PHRASES].tolist():
            automaton.add_word(text[start : start + PHRASE], PHRASE)
        automaton.make_automaton()
        starts = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) - PHRASE + 1
        np.add.at(change, np.maximum(0, starts - (window - PHRASE)), 1)
        np.add.at(change, starts + 1, -1)
    inside = window_starts(words, window)
    return np.flatnonzero((np.cumsum(change)[: len(inside)] > 0) & inside)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Takes out every word covered by a window of words that starts anywhere else as well.

    Returned are all columns of ``docs`` with the words that stay, joined by single spaces, as
    ``text``, and n_words and n_removed, which replace columns of these names. Every place of a
    repeated passage goes, the first one too; windows are judged on the input. A null text has
    no words and becomes empty. Repeated rows count as occurrences of their own. Windows are told
    apart by hashes of 64 bits. ``docs`` must come from storage.
    """
    docs = numbered(docs.drop("n_words", "n_removed"))
    ranges = ranges_for(docs)
    texts = docs.select(block_of(), "text")

    def send_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b)):
            blocks, column = part.column("block").to_numpy(), text_bytes(part.column("text"))
            rows = []
            for block in np.unique(blocks).tolist():
                own = [t for t, b in zip(column, blocks, strict=True) if b == block]
                found, counts = np.unique(standing_phrases(words_of(own), window), return_counts=True)
                rows += packets(block, found, counts, ranges)
            yield packet_batch(rows)

    def send_windows(block: pa.Table, sent: pa.Table) -> pa.Table:
        known, found = np.unique(numbers(sent.column("keys"), np.uint64)), []
        for part in pieces(block) if len(known) else ():
            words = words_of(text_bytes(part.column("text")))
            found.append(windows(words.hashes, window)[near_recurring(words, window, known)] if len(words.hashes) >= window else known[:0])
        keys, counts = np.unique(np.concatenate([*found, known[:0]]), return_counts=True)
        rows = list(packets(block.column("block")[0].as_py(), keys, counts, ranges)) if len(keys) else []
        return pa.Table.from_batches([packet_batch(rows)])

    def remove(block: pa.Table, sent: pa.Table) -> pa.Table:
        known, rows = np.unique(numbers(sent.column("keys"), np.uint64)), []
        for part in pieces(block):
            words = words_of(text_bytes(part.column("text")))
            hit = np.flatnonzero(window_starts(words, window))
            if len(known) and len(hit):
                hashes = windows(words.hashes, window)[hit]
                hit = hit[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]
            else:
                hit = hit[:0]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            change[hit] += 1
            np.subtract.at(change, hit + window, 1)
            gone = np.cumsum(change)[:-1] > 0
            for n, row in enumerate(part.column(ROW).to_pylist()):
                a, b = words.first[n], words.first[n + 1]
                stay = np.flatnonzero(~gone[a:b]) + a
                kept = b" ".join([words.blob[s:e] for s, e in zip(words.begin[stay].tolist(), words.end[stay].tolist(), strict=True)])
                rows.append((row, kept.decode(), int(b - a), int(b - a - len(stay))))
        return pa.Table.from_batches([as_batch(rows, [ROW, "text", "n_words", "n_removed"], [pa.int64(), pa.string(), pa.int64(), pa.int64()])])

    by_block = texts.groupBy("block")
    phrases = stored(recurring(texts.mapInArrow(send_phrases, PACKETS)))
    repeated = stored(recurring(by_block.cogroup(phrases.groupBy("block")).applyInArrow(send_windows, PACKETS)))
    cleaned = docs.select(ROW, block_of(), "text").groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        remove, f"{ROW} long, text string, n_words long, n_removed long")
    return docs.drop("text").join(cleaned, ROW).drop(ROW)


def repeats_digest(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
