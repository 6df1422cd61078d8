"""End-to-end jobs on the small tables: keys, set semantics, streaming and merges."""

from __future__ import annotations

import pytest

from conftest import data_root
from pitchgraph.operators import upsert
from pitchgraph.operators.upsert import merge_into
from pitchgraph.session import remove_written, scratch_path
from pitchgraph.sources.tables import distinct_clubs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_merge_replaces_by_key_and_is_idempotent(spark):
    path = scratch_path(spark, "merge_test")
    stored = spark.createDataFrame([(1, 20, 50), (2, 20, 60), (1, 21, 55)], "id long, v long, x long")
    stored.write.partitionBy("v").parquet(path)
    batch = spark.createDataFrame([(2, 20, 61), (3, 20, 70)], "id long, v long, x long")
    merge_into(path, batch, ["id", "v"], "v")
    again = merge_into(path, batch, ["id", "v"], "v")
    assert sorted(tuple(r) for r in again.select("id", "v", "x").collect()) == [(1, 20, 50), (1, 21, 55), (2, 20, 61), (3, 20, 70)]


def test_clubs_keep_one_row_per_key(spark, folder):
    clubs = distinct_clubs(spark, folder)
    assert clubs.count() == clubs.select("team_id", "fifa_version").distinct().count()


def test_stopped_merge_is_finished_by_the_next(spark, monkeypatch):
    path = scratch_path(spark, "stopped_merge")
    columns = "id long, v long, x long"
    spark.createDataFrame([(1, 20, 50), (2, 20, 60), (1, 21, 55)], columns).write.partitionBy("v").parquet(path)

    def stop(stored_path, *_):
        # The stop comes when the old partition is gone and the new one is not yet there.
        remove_written(spark, f"{stored_path}/v=20")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(upsert, "_replace_partitions", stop)
        merge_into(path, spark.createDataFrame([(2, 20, 61)], columns), ["id", "v"], "v")
    for _ in range(2):
        table = merge_into(path, spark.createDataFrame([(3, 21, 70)], columns), ["id", "v"], "v")
        assert sorted(map(tuple, table.select("id", "v", "x").collect())) == [(1, 20, 50), (1, 21, 55), (2, 20, 61), (3, 21, 70)]
