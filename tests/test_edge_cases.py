"""Cases at the edges of what the graph checks, the reader and the keyed merge promise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pitchgraph.operators.upsert import merge_into
from pitchgraph.sources.ntriples import classify_lines


def test_line_ending_in_carriage_return_is_rejected(spark):
    lines = spark.createDataFrame([("<a:s> <a:p> <a:o> .",), ("<a:s> <a:p> <a:o> .\r",)], "line string")
    assert [r._status for r in classify_lines(lines).orderBy("line").collect()] == ["statement", "rejected"]


def test_merge_keeps_column_types(spark, tmp_path):
    path, schema = str(tmp_path / "seasons"), "player_id long, name string, fifa_version long"
    spark.createDataFrame([(1, "a", 20), (2, "b", 21)], schema).write.partitionBy("fifa_version").parquet(path)
    merged = merge_into(path, spark.createDataFrame([(2, "c", 21), (3, "d", 22)], schema), ["player_id", "fifa_version"], "fifa_version")
    assert dict(merged.dtypes)["fifa_version"] == "bigint"
    assert sorted(merged.select("player_id", "name", "fifa_version").collect()) == [(1, "a", 20), (2, "c", 21), (3, "d", 22)]
