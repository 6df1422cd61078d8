"""Join helpers: null-safe key joins and broadcasts guarded by a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.session import checkpoint_root

# Largest row count a lookup table may have to be broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when its measured row count is at most ``max_rows``.

    The table is checkpointed first, so that the count and the join read the same rows and a
    chain of look-ups into a table's own groups does not double the plan at each step.  Above
    the bound the hint is left off and Spark plans a shuffle join instead.
    """
    checkpoint_root(small.sparkSession)
    stored = small.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", broadcast_right: bool = True
) -> DataFrame:
    """Join on ``keys`` where null equals null (grouping semantics), keeping left's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if broadcast_right:
        renamed = checked_broadcast(renamed)
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
