"""Mixes sources to target weights by drawing fixed-length blocks of words.

The words of each source lie in one long row, cut into blocks. Every output shard draws its
number of blocks from each source; the draws are multinomial and add up to the source's target.
The n-th block drawn from a source is found by a pseudorandom permutation of the source's block
numbers, so each block is taken once before any is taken again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchgraph.llm.tables import ROW, numbered, stored
from pitchgraph.llm.words import mix, pieces, text_bytes, words_of

WEIGHTS = (5.0, 2.0, 1.0)
#: Times that a source may be repeated at most.
REPEATS = 3
BLOCK_WORDS = 64
#: Blocks of an output shard, on average.
SHARD_BLOCKS = 1 << 16
#: Parts in which the words of a source are counted up, so that no task has a whole source.
PARTS = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Shares out the total size by weight, repeating the weights over the sources in order.

    No source gets more than ``repeats`` times its size; what is left over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    total, targets, free = sum(sizes.values()), {}, list(order)
    while free:
        rest, shares = total - sum(targets.values()), sum(weight[s] for s in free)
        above = [s for s in free if rest * weight[s] / shares > repeats * sizes[s]]
        if not above:
            return targets | {s: rest * weight[s] / shares for s in free}
        targets |= {s: float(repeats * sizes[s]) for s in above}
        free = [s for s in free if s not in targets]
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Numbers below ``size`` in pseudorandom order: a Feistel network, applied until it stays in range."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask, x = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        left, right = x[todo] >> half, x[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        x[todo] = left << half | right
        todo = todo[x[todo] >= size]
    return x.astype(np.int64)


def drawn_blocks(seed: int, shard_blocks: int):
    schema = "source_id int, block long, shard long, slot long"

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of source_id, blocks, taken and shards become one row for each block that is taken."""
        for row in (r for b in batches for r in b.to_pylist()):
            counts = np.random.default_rng([seed, row["source_id"]]).multinomial(row["taken"], np.full(row["shards"], 1 / row["shards"]))
            ends = np.cumsum(counts)
            for start in range(row["first"], row["last"], shard_blocks):
                slot = np.arange(start, min(row["last"], start + shard_blocks))
                block = np.empty(len(slot), np.int64)
                for turn in np.unique(slot // row["blocks"]):
                    own = slot // row["blocks"] == turn
                    block[own] = permuted(slot[own] % row["blocks"], row["blocks"], seed * 1_000_003 + row["source_id"] * 101 + int(turn))
                shard = np.searchsorted(ends, slot, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), row["source_id"], np.int32)), pa.array(block), pa.array(shard.astype(np.int64)), pa.array(slot)],
                    names=["source_id", "block", "shard", "slot"])

    return draw, schema


def sized(docs: DataFrame) -> DataFrame:
    """Row, document, source, number of words and place in the source's order."""
    columns = f"{ROW} long, doc_id long, source string, place long, size long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(t.split()) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sizes, pa.int64())], names=[ROW, "doc_id", "source", "place", "size"])

    return docs.select(ROW, F.col("doc_id").cast("long"), "source", F.xxhash64("doc_id", "text").alias("place"), "text").mapInArrow(count, columns)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draws a mix as large as the input, in which the sources have the sizes of ``source_targets``.

    Returns two tables. The first has a row per document: its row number, doc_id, source, size in
    words, source_size and target. The second has a row per run of words that the mix takes:
    the document's row number and doc_id, its first word and number of words, and the output
    shard and slot. Null is a source of its own, and the last. Null and empty texts have no words
    and are never taken. Repeated rows are documents of their own. ``docs`` must come from storage.
    """
    spark = docs.sparkSession
    documents = stored(sized(docs if ROW in docs.columns else numbered(docs)))
    sizes = {r["source"]: r["size"] for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights)
    plan = []
    for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        blocks = -(-sizes[source] // block_words)
        plan.append((n, source, sizes[source], float(targets[source]), blocks, round(targets[source] * blocks / max(1, sizes[source]))))
    shards = max(1, round(sum(p[5] for p in plan) / SHARD_BLOCKS))
    sources = spark.createDataFrame(plan, "source_id int, source string, source_size long, target double, blocks long, taken long")
    known = documents.withColumnRenamed("source", "own_source").join(
        F.broadcast(sources), F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")

    draw, schema = drawn_blocks(seed, SHARD_BLOCKS)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.lit(SHARD_BLOCKS).cast("long")))
    drawn = (
        sources.where("taken > 0").select("source_id", "blocks", "taken", F.lit(shards).alias("shards"), starts.alias("first"))
        .withColumn("last", F.least(F.col("first") + SHARD_BLOCKS, "taken"))
        .repartition("source_id", "first").mapInArrow(draw, schema)
    )

    part = F.pmod("place", F.lit(PARTS))
    filled = known.where("size > 0").select(ROW, "doc_id", "source_id", "place", "size", part.alias("part"))
    by_part = Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = filled.groupBy("source_id", "part").agg(F.sum("size").alias("part_size")).select(
        "source_id", "part", F.coalesce(F.sum("part_size").over(by_part), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("source_id", "part").orderBy("place", ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = filled.withColumn("upto", F.sum("size").over(in_part)).join(parts, ["source_id", "part"]).withColumn(
        "start", F.col("before") + F.col("upto") - F.col("size"))

    def block_of(word: Column) -> Column:
        return F.floor(word / block_words).cast("long")

    runs = laid.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))))
    first = F.greatest(F.col("block") * block_words, "start") - F.col("start")
    last = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size")) - F.col("start")
    # The drawn blocks come from a few rows of sources but grow with the input: without the hint, Spark would broadcast them.
    taken = runs.join(drawn.hint("merge"), ["source_id", "block"]).join(F.broadcast(sources.select("source_id", "blocks")), "source_id").select(
        ROW, "doc_id", first.alias("first_word"), (last - first).alias("words"), "shard", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("turn"))
    return known.select(ROW, "doc_id", "source", "size", "source_size", "target"), taken


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``.

    A document has a row for each time that words of it are taken. Words that follow each other
    keep the white space between them; runs of words with a gap between them are put on lines of
    their own. See ``mix_sources`` for odd rows.
    """
    docs = numbered(docs)
    _, taken = mix_sources(docs, weights, block_words, seed)
    runs = taken.groupBy(ROW, "turn").agg(F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("runs"))
    schema = StructType(docs.drop(ROW).schema.fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b)):
            words, texts = words_of(text_bytes(part.column("text"))), []
            for row, runs in enumerate(part.column("runs").to_pylist()):
                spans: list[list[int]] = []
                for run in runs:
                    if spans and spans[-1][1] == run["first_word"]:
                        spans[-1][1] += run["words"]
                    else:
                        spans.append([run["first_word"], run["first_word"] + run["words"]])
                at = words.first[row]
                if spans == [[0, words.counts[row]]]:
                    texts.append(part.column("text")[row].as_py())
                else:
                    texts.append(b"\n".join(words.blob[words.begin[at + a] : words.end[at + b - 1]] for a, b in spans).decode())
            columns = [pa.array(texts, pa.string()) if name == "text" else part.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.join(runs, ROW).drop(ROW, "turn").mapInArrow(cut, schema)
