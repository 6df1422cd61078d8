"""Finds near copies with an LSH forest and links them on their full shingle sets.

Every distinct shingle set has a MinHash signature. The signatures are sorted in several
orders, each of which starts at another hash. Texts that agree in a long common prefix become
neighbours there, however dense their region is; in sparse regions a short prefix is enough.
Neighbours with like signatures form families. Inside a family all pairs are decided by the
sizes of the sets' intersection and union, so a family's links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import ROW, numbered, stored
from pitchgraph.llm.words import mix, pieces, text_bytes, windows, words_of

#: Sorted orders, and hashes that neighbours must agree in at least. Texts with a similarity of
#: 0.8 then meet in one of the orders with a probability of 0.99997.
ORDERS = 20
PREFIX = 4
HASHES = ORDERS * PREFIX
#: Neighbours on either side that a text is compared with in each order.
REACH = 16
#: Hashes in which candidates agree; at a similarity of 0.8 fewer come once in ten million pairs.
AGREEING = 46
#: Shingles of a family that one task compares; larger families are split.
FAMILY_SHINGLES = 1 << 21
#: Texts of a split family that every part of it is compared with.
PIVOTS = 64
TILE = 256
#: Bits of the filter that picks the texts of family members, 8 MB in all. With very many members
#: it lets all texts through, which costs time but changes no result.
FILTER_BITS = 1 << 26


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words has none."""
    words = words_of([t.lower() for t in texts])
    all_windows, sets = windows(words.hashes, size), []
    for a, b in zip(words.first, words.first[1:], strict=False):
        if b - a >= size:
            sets.append(np.unique(all_windows[a : b - size + 1]))
        else:
            sets.append(windows(words.hashes[a:b], b - a)[:1] if b > a else np.empty(0, np.uint64))
    return sets


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Row, doc_id, number of shingles, a key that equal sets share, and a signature of HASHES bytes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for part in (p for b in batches for p in pieces(b, 1 << 20)):
            sets = shingle_sets(text_bytes(part.column("text")), size)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            keys, marks = np.zeros(len(sets), np.uint64), np.zeros((len(sets), HASHES), np.uint8)
            if len(filled):
                flat, first = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
                keys[filled] = mix(np.add.reduceat(mix(flat), first) + sizes[filled].astype(np.uint64))
                for k, factor in enumerate(factors):
                    marks[filled, k] = mix(np.minimum.reduceat(flat * factor, first)) & np.uint64(255)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(sizes), pa.array(keys.view(np.int64)), pa.array([m.tobytes() for m in marks], pa.binary())],
                names=[ROW, "doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(ROW, F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, f"{ROW} long, doc_id long, n_shingles long, set_key long, signature binary")


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links like signatures that lie near each other in the sorted rows.

    Each member of a group found here gets one edge, to the member with the smallest key. Most
    orders agree on that member, so a large group has few different edges.
    """
    last = None
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
        rows = [batch.column("tree").to_numpy(), batch.column("set_key").to_numpy(), marks]
        tree, key, marks = rows if last is None else [np.concatenate(x) for x in zip(last, rows, strict=True)]
        last = [x[-REACH:] for x in (tree, key, marks)]
        run = np.arange(len(key))
        for step in range(1, min(REACH, len(key) - 1) + 1):
            at = np.flatnonzero((tree[step:] == tree[:-step]) & (marks[step:, :PREFIX] == marks[:-step, :PREFIX]).all(1) & (run[step:] != run[:-step]))
            at = at[(marks[at] == marks[at + step]).sum(1) >= AGREEING]
            if step == 1:
                apart = np.ones(len(key), bool)
                apart[at + 1] = False
                run = np.cumsum(apart) - 1
            elif len(at):
                run = joined_runs(run[at], run[at + step], run.max() + 1)[run]
        smallest = np.full(run.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, run, key)
        found = np.unique(np.column_stack((key, smallest[run]))[key != smallest[run]], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def joined_runs(a: np.ndarray, b: np.ndarray, runs: int) -> np.ndarray:
    """The smallest run that each run is linked with, over any number of the pairs (a, b)."""
    label = np.arange(runs)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        for side in (label[a], label[b]):
            np.minimum.at(label, side, low)
        while (label[label] != label).any():
            label = label[label]


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node (node, label), by spreading labels and following them."""
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), "node").alias("label")))
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("seen"))
        spread = labels.join(seen, F.col("node") == F.col("a")).select("node", F.least("label", "seen").alias("label"), F.col("label").alias("old"))
        ahead = labels.select(F.col("node").alias("next"), F.col("label").alias("next_label"))
        moved = stored(spread.join(ahead, F.col("label") == F.col("next")).select("node", F.least("label", "next_label").alias("label"), "old"))
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels


def find(root: np.ndarray, x: int) -> int:
    while root[x] != x:
        root[x] = root[root[x]]
        x = root[x]
    return int(x)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first member of each set's component, where sets with enough shared shingles are linked.

    Intersections are counted tile by tile with matrix products; tiles that are all of one
    component need none.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    member = np.repeat(np.arange(len(sets)), sizes)
    keep = uses[codes] > 1
    member, codes = member[keep], shared[codes[keep]]
    tile_first = np.searchsorted(member, np.arange(0, len(sets) + TILE, TILE))
    root = np.arange(len(sets))
    tiles = range(len(tile_first) - 1)
    for gap in tiles:
        for a in range(len(tiles) - gap):
            b = a + gap
            rows = [np.arange(t * TILE, min(len(sets), (t + 1) * TILE)) for t in (a, b)]
            tops = [np.array([find(root, x) for x in r], np.int64) for r in rows]
            if len(np.unique(np.concatenate(tops))) <= 1:
                continue
            parts = [slice(tile_first[t], tile_first[t + 1]) for t in (a, b)]
            common = np.intersect1d(codes[parts[0]], codes[parts[1]])
            both = np.zeros((len(rows[0]), len(rows[1])), np.float32)
            for at in range(0, len(common), 4096):
                some, sides = common[at : at + 4096], []
                for part, r in zip(parts, rows, strict=True):
                    place = np.minimum(np.searchsorted(some, codes[part]), len(some) - 1)
                    hit = some[place] == codes[part]
                    side = np.zeros((len(r), len(some)), np.float32)
                    side[member[part][hit] - r[0], place[hit]] = 1
                    sides.append(side)
                both += sides[0] @ sides[1].T
            union = sizes[rows[0]][:, None] + sizes[rows[1]][None, :] - both
            for x, y in np.argwhere((100 * both >= percent * union) & (tops[0][:, None] != tops[1][None, :])):
                p, q = find(root, rows[0][x]), find(root, rows[1][y])
                root[max(p, q)] = min(p, q)
    return np.array([find(root, x) for x in range(len(sets))], np.int64)


def link_families(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of set keys; ``sets`` has set_key and text, dealt out by family and part."""

    def link(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        found = [s for p in pieces(table) for s in shingle_sets(text_bytes(p.column("text")), size)]
        return pa.table({"a": keys, "b": keys[linked(found, percent)]})

    return sets.groupBy("family", "part").applyInArrow(link, "a long, b long")


def texts_of(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The members with their texts.

    Members grow with the corpus, so both sides are dealt by row instead of broadcast. A filter of fixed
    size spares most other texts the way.
    """
    bit = F.pmod(F.xxhash64(ROW), F.lit(FILTER_BITS))
    bitmaps = members.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    likely = docs.select(ROW, "text").join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("bucket"))
    wanted = likely.where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select(ROW, "text")
    return members.hint("merge").join(wanted, ROW)


def parts_of(family_shingles: Column) -> Column:
    return F.ceil(family_shingles / FAMILY_SHINGLES).cast("long")


def mark_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For every row, the component of near copies that it belongs to.

    Texts are linked if the intersection of their sets of ``shingle``-word shingles has at least
    ``percent`` hundredths of the union. Returned are all columns of ``docs`` but its text, and
    n_shingles, component_id (the smallest doc_id that can be reached) and kept (true for one row
    of each component). Null ids count as largest. Null and empty texts are linked with nothing.
    ``docs`` must come from storage.
    """
    docs = numbered(docs.drop("n_shingles", "component_id", "kept"))
    return docs.drop("text").join(row_components(docs, shingle, percent), ROW).drop(ROW)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``mark_near_duplicates`` keeps, unchanged."""
    docs = numbered(docs)
    return docs.join(row_components(docs, shingle, percent).where("kept"), ROW, "left_semi").drop(ROW)


def row_components(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Row, n_shingles, component_id and kept for the numbered rows of ``docs``."""
    signed = stored(signatures(docs, shingle))
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(ROW).alias(ROW), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))

    def turned(order: int) -> Column:
        """The signature, read from another hash on."""
        return F.concat(F.expr(f"substring(signature, {order * PREFIX + 1}, {HASHES})"), F.expr(f"substring(signature, 1, {order * PREFIX})"))

    trees = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), turned(t).alias("signature")) for t in range(ORDERS))))
    sorted_rows = sets.select("set_key", trees.alias("t")).select("t.tree", "set_key", "t.signature").repartitionByRange("tree", "signature")
    near = sorted_rows.sortWithinPartitions("tree", "signature").mapInArrow(neighbours, "a long, b long")
    families = components(near)

    members = sets.select("set_key", ROW, "n_shingles").join(families.select(F.col("node").alias("set_key"), F.col("label").alias("family")), "set_key")
    totals = members.groupBy("family").agg(parts_of(F.sum("n_shingles")).alias("parts"))
    placed = stored(members.join(totals, "family").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts")))
    links = link_families(texts_of(placed.select(ROW, "set_key", "family", "part"), docs), shingle, percent)
    split = placed.where("parts > 1")
    if not split.isEmpty():
        links = stored(links).unionByName(links_across_parts(split, docs, links, shingle, percent))
    groups = components(links)

    own = signed.join(groups.select(F.col("node").alias("set_key"), "label"), "set_key", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col(ROW))
    component = F.struct(alone.alias("row"), F.when(alone.isNull(), F.coalesce("label", "set_key")).alias("key"))
    own = stored(own.select(ROW, "doc_id", "n_shingles", component.alias("component")))
    first = own.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return own.join(first.withColumnRenamed("component", "c"), F.col("component").eqNullSafe(F.col("c"))).select(
        ROW, "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))


def links_across_parts(split: DataFrame, docs: DataFrame, links: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the parts of families that are too large for one task.

    First every part is compared with a few pivots of its family. Then the texts outside the
    family's main component go to every part, so that no link is lost.
    """

    def with_guests(guests: DataFrame) -> DataFrame:
        """Every part of a family again, with its guests added."""
        everywhere = guests.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        rows = split.select(ROW, "set_key", "family", "part").unionByName(everywhere.select(ROW, "set_key", "family", "part")).distinct()
        return link_families(texts_of(rows, docs), shingle, percent)

    share = PIVOTS * 500 / (F.col("parts") * FAMILY_SHINGLES)
    chosen = split.where(F.pmod(F.xxhash64("set_key", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30))
    first = stored(with_guests(chosen))
    labels = components(links.unionByName(first))
    labelled = split.join(labels.select(F.col("node").alias("set_key"), "label"), "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    main = labelled.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", "count").alias("main"))
    outside = labelled.join(main, "family").where("label != main")
    return first.unionByName(stored(with_guests(outside)))
