"""Keyed merge of a batch into a stored Parquet table (insert or replace by key).

The stored table is partitioned by a column (the game version), and only the partitions
the batch touches are rewritten, with dynamic partition overwrite.  The merged partitions
are first written whole to a staging folder inside the table, which readers skip.  If the
job stops while it replaces partitions, the next merge replaces them again from there, so no
row is lost.  Re-running the same batch gives the same table: rows are replaced by key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pitchgraph.session import remove_written


def _typed_like(batch: DataFrame, path: str) -> DataFrame:
    """The stored table with the batch's column types; a partition column's type is not stored."""
    reader = batch.sparkSession.read
    names = reader.parquet(path).columns
    return reader.schema(StructType([batch.schema[n] for n in names])).parquet(path)


def _replace_partitions(stored_path: str, staged: str, like: DataFrame, partition_col: str) -> None:
    writer = _typed_like(like, staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(stored_path)


def _finish_stopped_merge(stored_path: str, like: DataFrame, partition_col: str) -> None:
    """Replaces the partitions that an earlier merge staged whole but may not have replaced."""
    spark = like.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(stored_path).getFileSystem(spark._jsc.hadoopConfiguration())
    for found in files.globStatus(path(f"{stored_path}/_staged/*/_SUCCESS")) or []:
        folder = found.getPath().getParent().toString()
        if not files.exists(path(f"{folder}/_REPLACED")):
            _replace_partitions(stored_path, folder, like, partition_col)
            files.create(path(f"{folder}/_REPLACED")).close()


def merge_into(stored_path: str, batch: DataFrame, keys: Sequence[str], partition_col: str) -> DataFrame:
    """Rewrite the batch's partitions of ``stored_path`` so batch rows replace stored rows by key."""
    batch = batch.dropDuplicates(list(keys))
    _finish_stopped_merge(stored_path, batch, partition_col)
    stored = _typed_like(batch, stored_path)
    touched = batch.select(partition_col).distinct()
    current = stored.join(touched, partition_col, "left_semi")
    kept = current.join(batch.select(*keys), list(keys), "left_anti")
    staged = f"{stored_path}/_staged/{uuid.uuid4().hex}"
    kept.unionByName(batch.select(*stored.columns)).write.partitionBy(partition_col).parquet(staged)
    _replace_partitions(stored_path, staged, batch, partition_col)
    # Without its mark of success, a staging folder that is deleted only in part is never used.
    remove_written(batch.sparkSession, f"{staged}/_SUCCESS")
    remove_written(batch.sparkSession, staged)
    return _typed_like(batch, stored_path)
