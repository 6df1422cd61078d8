"""Panels and reproducible stratified samples.

Per-stratum "first n in hash order" is a ``row_number`` window with a small limit, which
Spark plans as a ``WindowGroupLimit``: each task keeps only its top n per stratum before
the shuffle, so a stratum holding a third of all rows costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchgraph.functions.columns import composite_key, hash_order


def complete_panel(df: DataFrame, entity: str, period: str, periods: Sequence[int]) -> DataFrame:
    """(entity, n_seasons) for entities whose count of distinct periods in ``periods`` is the maximum."""
    counts = (
        df.where(F.col(period).isin(*periods))
        .select(entity, period)
        .distinct()
        .groupBy(entity)
        .agg(F.count(F.lit(1)).alias("n_seasons"))
    )
    top = counts.agg(F.max("n_seasons")).first()[0]
    return counts.where(F.col("n_seasons") == F.lit(top))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], order_key: Column, n: int = 20, seed: int = 1120
) -> DataFrame:
    """Up to ``n`` rows per stratum, the first in hash order of ``order_key`` (ties by the key)."""
    ordered = df.withColumn("_key", order_key.cast("string")).withColumn("_h", hash_order(seed, F.col("_key")))
    w = Window.partitionBy(*strata).orderBy("_h", "_key")
    return ordered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "_h", "_key")


def seasonal_key(entity: str, period: str) -> Column:
    return composite_key(entity, period)
