"""Scores texts with a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds each bigram once for every doubling of its count, so probing for one level
after another gives the count's size. It is built in segments by hash range and broadcast in
slices of bounded size; texts are scored against one slice at a time. Counts of single words
are exact: every block of documents gets those of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.blocks import PACKETS, as_batch, block_of, count_keys, numbers, packet_batch, packets, range_of, ranges_for
from pitchgraph.llm.tables import ROW, numbered, stored
from pitchgraph.llm.words import mix, pieces, sums, text_bytes, windows, words_of

#: Stands for the end of a text, which is a token and comes before the first word of the next.
END = np.uint64(0x5851F42D4C957F2D)
BITS_PER_ENTRY = 8
PROBES = 4
#: Most bytes of the filter that are broadcast at once.
SLICE_BYTES = 256 << 20


def positions(keys: np.ndarray, level: int | np.ndarray, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bits that a key of some level sets in a segment."""
    h = mix(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for n in range(PROBES):
        yield (h + np.uint64(n) * step) % np.uint64(bits) if np.isscalar(bits) else (h + np.uint64(n) * step) % bits


def segment(counts: np.ndarray, keys: np.ndarray) -> bytes:
    """The filter of one range of hashes."""
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1
    size = -(-int(levels.sum()) * BITS_PER_ENTRY // 8) or 1
    marks = np.zeros(8 * size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in positions(keys[levels >= level], level, 8 * size):
            marks[at] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def estimated_counts(keys: np.ndarray, ranges: np.ndarray, bits: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Counts by probing level after level; each level stands for the middle of its counts."""
    levels, todo = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(todo):
        own = ranges[todo]
        found = np.ones(len(todo), bool)
        for at in positions(keys[todo], levels[todo] + 1, sizes[own] * np.uint64(8)):
            found &= (bits[first[own] + (at >> np.uint64(3))] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        todo = todo[found]
        levels[todo] += 1
    return np.where(levels > 0, (2.0 ** (levels - 1) + 2.0**levels - 1) / 2, 0.0)


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lower-cased words, each text followed by END, and where texts begin."""
    words = words_of([t.lower() for t in texts])
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def bigrams_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the one before it, and the hash of both."""
    before = np.concatenate(([END], tokens))
    return before[:-1], windows(before, 2)


def count_pairs(texts: DataFrame, ranges: int) -> DataFrame:
    """The filter's segments, and how many kinds of words follow each word.

    ``texts`` has learned and text. A result row with a segment has that of a range of hashes of
    word pairs. The others are packets of words, each with the number of distinct pairs of one
    range that it begins; they are sent to the words' own ranges.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b)):
            known = np.asarray(part.column("learned"))
            tokens, _ = tokens_of([t for t, k in zip(text_bytes(part.column("text")), known, strict=True) if k])
            before, pairs = bigrams_of(tokens)
            kinds, first, uses = np.unique(pairs, return_index=True, return_counts=True)
            halves = before[first].view(np.uint32).reshape(-1, 2)
            yield packet_batch(list(packets(0, kinds, np.column_stack((uses, halves)), ranges)))

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = numbers(table.column("keys"), np.uint64), numbers(table.column("counts"), np.uint32).reshape(-1, 3)
        kinds, first, place = np.unique(keys, return_index=True, return_inverse=True)
        uses = np.bincount(place, counts[:, 0]).astype(np.int64)
        words, follows = np.unique(np.ascontiguousarray(counts[first, 1:]).view(np.uint64).ravel(), return_counts=True)
        rows = [(table.column("range")[0].as_py(), None, None, segment(uses, kinds))]
        rows += [(n, k, c, None) for n, _, k, c in packets(0, words, follows, ranges)]
        return pa.Table.from_batches([as_batch(rows, ["range", "keys", "counts", "segment"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()])])

    return texts.select("learned", "text").mapInArrow(send, PACKETS).groupBy("range").applyInArrow(merge, "range int, keys binary, counts binary, segment binary")


def count_words(texts: DataFrame, follows: DataFrame, ranges: int) -> DataFrame:
    """Counts of words, sent back to the blocks that hold them.

    ``texts`` has block, learned and text, and ``follows`` the packets of ``count_pairs``. A result
    row has the counts of a block's words of one range in the order of their hashes, and for each
    how many kinds of words follow it. One row of each range has its sums of tokens and kinds.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def flush(block: int) -> pa.RecordBatch:
            keys, counts = count_keys(*(np.concatenate(x) for x in zip(*held.pop(block), strict=True)))
            return packet_batch(list(packets(block, keys, counts[:, None], ranges)))

        for part in (p for b in batches for p in pieces(b)):
            blocks, learned, column = part.column("block").to_numpy(), np.asarray(part.column("learned")), text_bytes(part.column("text"))
            present = np.unique(blocks).tolist()
            for done in [b for b in held if b not in present]:
                yield flush(done)
            for block in present:
                own = [(t, known) for t, b, known in zip(column, blocks, learned, strict=True) if b == block]
                unseen, _ = tokens_of([t for t, known in own if not known])
                tokens, _ = tokens_of([t for t, known in own if known])
                # Every text is followed by END, so a block without learned texts has it among the unseen.
                ones = np.concatenate((np.ones(len(tokens), np.int8), np.zeros(len(unseen), np.int8)))
                held.setdefault(block, []).append(count_keys(np.concatenate((tokens, unseen)), ones))
        for block in list(held):
            yield flush(block)

    def add_up(table: pa.Table) -> pa.Table:
        blocks = np.array([-1 if b is None else b for b in table.column("block").to_pylist()], np.int64)
        keys, counts = numbers(table.column("keys"), np.uint64), numbers(table.column("counts"), np.uint32)
        ends = np.concatenate(([0], np.cumsum([len(k) // 8 for k in table.column("keys").to_pylist()])))
        from_pairs = np.repeat(blocks < 0, np.diff(ends))
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.column_stack([np.bincount(place, counts * side, len(distinct)) for side in (~from_pairs, from_pairs)]).astype(np.int64)
        parts: dict[int, list[np.ndarray]] = {}
        for block, start, end in zip(blocks.tolist(), ends, ends[1:], strict=False):
            if block >= 0:
                parts.setdefault(block, []).append(place[start:end])
        number = table.column("range")[0].as_py()
        rows = [(number, b, totals[np.unique(np.concatenate(p)) if len(p) > 1 else p[0]].tobytes(), 0, 0) for b, p in parts.items()]
        if rows:
            rows[0] = (*rows[0][:3], int(totals[:, 0].sum()), int((totals[:, 0] > 0).sum()))
        return pa.Table.from_batches([as_batch(rows, ["range", "block", "data", "tokens", "kinds"], [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])])

    packed = texts.mapInArrow(send, PACKETS).unionByName(follows.select("range", F.lit(None).cast("long").alias("block"), "keys", "counts"))
    return packed.groupBy("range").applyInArrow(add_up, "range int, block long, data binary, tokens long, kinds long")


def score_texts(docs: DataFrame, learned: Column, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learned`` is true.

    Returned are all columns of ``docs`` but its text, and n_tokens (words and one end),
    n_known, train_tokens, base_score (single words, one added to each count) and score (bigrams,
    mixed with the base by how many kinds of words follow a word). Columns with these names are
    replaced. Null and empty texts are their end alone. A null in ``learned`` counts as false.
    ``docs`` must come from storage.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = numbered(docs.withColumn("is_learned", F.coalesce(learned, F.lit(False))).drop(*added))
    ranges = ranges_for(docs)
    texts = docs.select(ROW, block_of(), F.col("is_learned").alias("learned"), "text")
    paired = stored(count_pairs(texts, ranges))
    counted = stored(count_words(texts, paired.where("segment is null").select("range", "keys", "counts"), ranges))
    size = counted.agg(F.sum("tokens"), F.sum("kinds")).first()
    train_tokens, kinds = size[0] or 0, size[1] or 0
    segments = paired.where("segment is not null").select("range", F.octet_length("segment").alias("bytes")).orderBy("range").collect()
    slices: list[list[int]] = [[]]
    held = 0
    for s in segments:
        if slices[-1] and held + s["bytes"] > slice_bytes:
            slices.append([])
            held = 0
        slices[-1].append(s["range"])
        held += s["bytes"]

    def scored(own: list[int]) -> DataFrame:
        """Each text's base score, and its score from the bigrams of some ranges."""
        sizes, parts = np.zeros(ranges, np.uint64), []
        for row in paired.where(F.col("segment").isNotNull() & F.col("range").isin(own)).select("range", "segment").orderBy("range").collect():
            sizes[row["range"]] = len(row["segment"])
            parts.append(np.frombuffer(row["segment"], np.uint8))
        shared = docs.sparkSession.sparkContext.broadcast((np.concatenate([*parts, np.zeros(1, np.uint8)]), sizes))

        def score(block: pa.Table, back: pa.Table) -> pa.Table:
            bits, sizes = shared.value
            first = np.cumsum(sizes) - sizes
            streams = [tokens_of(text_bytes(p.column("text"))) for p in pieces(block)]
            keys = np.unique(np.concatenate([t for t, _ in streams]))
            counts = numbers(back.sort_by("range").column("data"), np.int64).reshape(-1, 2)
            out = []
            for tokens, begin in streams:
                before, pairs = bigrams_of(tokens)
                count = counts[np.searchsorted(keys, tokens), 0]
                context, follows = counts[np.searchsorted(keys, before)].T
                single = (count + 1) / (train_tokens + kinds + 1)
                number = range_of(pairs, ranges).astype(np.int64)
                at = np.flatnonzero(sizes[number] > 0)
                pair = np.minimum(estimated_counts(pairs[at], number[at], bits, first, sizes), np.minimum(count[at], context[at]))
                weight = follows[at] + (context[at] == 0)
                score = np.zeros(len(tokens))
                score[at] = np.log10((pair + weight * single[at]) / (context[at] + weight))
                if not segments:
                    score = np.log10(single)
                out.append((np.diff(begin), sums(count > 0, begin), sums(np.log10(single), begin), sums(score, begin)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            return pa.table([block.column(ROW), *map(pa.array, columns)], names=[ROW, "n_tokens", "n_known", "base_score", "score"])

        words = counted.select("block", "range", "data")
        return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
            score, f"{ROW} long, n_tokens long, n_known long, base_score double, score double")

    total = scored(slices[0])
    for own in slices[1:]:
        total = total.unionByName(scored(own))
    if len(slices) > 1:
        total = total.groupBy(ROW).agg(*(F.first(c).alias(c) for c in ("n_tokens", "n_known", "base_score")), F.sum("score").alias("score"))
    return docs.drop("text", "is_learned").join(total.withColumn("train_tokens", F.lit(train_tokens).cast("long")), ROW).drop(ROW)
