"""Finds equal texts by recursive hash partitioning.

Records are dealt to buckets by a hash of their text. Each bucket fills a hash table (a dict:
open addressing, and equal only where the complete texts are) of bounded size. Texts that find
the table full are spilled: they go to the next level, which deals them out by another hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import ROW, numbered, stored
from pitchgraph.llm.words import pieces

#: Text that the table of a bucket may hold.
TABLE_BYTES = 64 << 20

RECORD = "text string, copies long, keep_id long, keep_row long"


def newest(a: tuple, b: tuple) -> tuple:
    """Adds up the copies of two records and keeps the larger document id, then row."""
    last = max((a[1:], b[1:]), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    return a[0] + b[0], *last


def record_batch(texts: list, records: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*records, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(texts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], names=["text", "copies", "keep_id", "keep_row"])


def merge_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges equal texts that lie near each other, before any of them is sent on."""
    for part in (p for b in batches for p in pieces(b, 16 << 20)):
        table: dict[str, tuple] = {}
        for text, *record in zip(*(c.to_pylist() for c in part.columns), strict=True):
            table[text] = newest(table[text], tuple(record)) if text in table else tuple(record)
        yield record_batch(list(table), list(table.values()))


def resolve(limit: int):
    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yields (digest, record, null) for texts of the table and (null, record, text) for spilled ones."""
        table: dict[str, tuple] = {}
        held = 0

        def rows(digests: list, records: list[tuple], texts: list) -> pa.RecordBatch:
            batch = record_batch(texts, records)
            return pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), *batch.columns], names=["text_sha256", *batch.schema.names])

        for part in (p for b in batches for p in pieces(b)):
            spilled = []
            for text, *record in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if text in table:
                    table[text] = newest(table[text], tuple(record))
                elif not table or held + len(text) <= limit:
                    table[text] = tuple(record)
                    held += len(text) + 200
                else:
                    spilled.append((text, tuple(record)))
            if spilled:
                yield rows([None] * len(spilled), [r for _, r in spilled], [t for t, _ in spilled])
        found = [(hashlib.sha256(t.encode()).hexdigest(), r) for t, r in table.items() if r[0] > 1]
        for at in range(0, len(found), 10_000):
            some = found[at : at + 10_000]
            yield rows([d for d, _ in some], [r for _, r in some], [None] * len(some))

    return bucket


def repeated_texts(records: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per text with several copies: its digest, their number and the document that stays."""
    total = records.agg(F.sum(F.octet_length("text") + 200)).first()[0] or 0
    waiting, found, level = records.mapInArrow(merge_near, RECORD), None, 0
    while True:
        buckets = max(1, -(-2 * total // table_bytes))
        dealt = waiting.repartition(buckets, F.xxhash64("text", F.lit(level)))
        done = stored(dealt.mapInArrow(resolve(table_bytes), f"text_sha256 string, {RECORD}"))
        groups = done.where("text_sha256 is not null").drop("text")
        found = groups if found is None else found.unionByName(groups)
        waiting = done.where("text_sha256 is null").drop("text_sha256")
        total = waiting.agg(F.sum(F.octet_length("text") + 200)).first()[0]
        if total is None:
            return found
        level += 1


def mark_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every row: the document that stays of those with an equal text, and their number.

    Of equal texts the row with the largest doc_id stays; null ids are smallest, and of equal
    ids the last row stays. A null text counts as empty. Returned are doc_id, keep_id,
    group_size, kept and text_sha256; other columns are not read. ``docs`` must come from
    storage.
    """
    docs = numbered(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    groups = repeated_texts(docs.select("text", F.lit(1).cast("long").alias("copies"), F.col("doc_id").alias("keep_id"), F.col(ROW).alias("keep_row")), table_bytes)
    return (
        docs.select(ROW, "doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select("doc_id",
                F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                F.coalesce(F.col(ROW) == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256")
    )
