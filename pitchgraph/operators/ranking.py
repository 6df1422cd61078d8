"""Exact global positions without funnelling rows through one task.

An unpartitioned ``row_number()`` window moves every row to a single task.  Instead the
rows are range-partitioned on the order key and sorted within each range; each row's
position is its offset inside the range plus the sizes of all earlier ranges.  The
per-range sizes (one small row per range) are the only thing collected.  The staged
ranges are checkpointed so the sizes and the offsets come from the same materialisation
(range boundaries are sampled, and a recomputation could draw others).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.functions.columns import hash_order
from pitchgraph.session import checkpoint_root


def global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank", num_ranges: int | None = None
) -> tuple[DataFrame, int]:
    """Adds a 0-based ``rank_col`` following ``order`` (which must be a unique total order).

    Returns the ranked frame and the row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (
        df.repartitionByRange(ranges, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = dict(staged.groupBy("_range").count().collect())
    offsets, total = [], 0
    for r in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(r, 0)
    if not offsets:
        return staged.drop("_range", "_mono").withColumn(rank_col, F.lit(None).cast("long")), 0
    within = F.col("_mono") - F.shiftleft(F.col("_range").cast("long"), 33)
    start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_range") + 1)
    return staged.withColumn(rank_col, start + within).drop("_range", "_mono"), total


SPLIT_NAMES = ("train", "validation", "test")


def split_by_position(position: Column, n: int, ratios: tuple[float, float] = (0.6, 0.8)) -> Column:
    """train for ``position < floor(r1*n)``, validation below ``floor(r2*n)``, else test.

    Cuts use exact integer arithmetic on the ratios' percentages, so 0.6*n never rounds wrong.
    """
    cut1 = (n * round(ratios[0] * 100)) // 100
    cut2 = (n * round(ratios[1] * 100)) // 100
    return (
        F.when(position < cut1, F.lit(SPLIT_NAMES[0]))
        .when(position < cut2, F.lit(SPLIT_NAMES[1]))
        .otherwise(F.lit(SPLIT_NAMES[2]))
    )


def seeded_split(
    df: DataFrame, key: str, seed: int = 1120, ratios: tuple[float, float] = (0.6, 0.8), split_col: str = "split"
) -> DataFrame:
    """Shuffle distinct ``key`` values in hash order and cut them 60/20/20.

    ``df`` must hold each key once.  Order: md5 hex of ``'<seed>:<key>'``, ties by key.
    """
    ranked, n = global_rank(df, [hash_order(seed, F.col(key)), F.col(key)], "_pos")
    return ranked.withColumn(split_col, split_by_position(F.col("_pos"), n, ratios)).drop("_pos")
