"""Missing-value fills, back-fills and scaling.

Group means are computed with ``groupBy`` (partial aggregation before the shuffle) and
joined back on null-safe keys with a size-checked broadcast of the small means table.
A window ``avg`` over the same groups would move every row of a group into one task, and
strata here are few and large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.functions.columns import round_half_even
from pitchgraph.operators.joins import checked_broadcast


def _group_fill_table(df: DataFrame, cols: Sequence[str], keys: Sequence[str], round_fill: bool) -> DataFrame:
    """Per group: the fill value of each column, its smallest value and whether it has gaps.

    Key columns come back as ``_r_<key>``; the table is size-checked for broadcast.
    """
    def fill_value(c: str):
        return round_half_even(F.avg(c)) if round_fill else F.avg(c)

    grouped = df.groupBy(*keys).agg(
        *[fill_value(c).alias(f"_m_{c}") for c in cols],
        *[F.min(c).alias(f"_lo_{c}") for c in cols],
        *[(F.count(F.lit(1)) > F.count(c)).alias(f"_gap_{c}") for c in cols],
    )
    return checked_broadcast(grouped.withColumnsRenamed({k: f"_r_{k}" for k in keys}))


def _fill_from_groups(
    df: DataFrame, table: DataFrame, cols: Sequence[str], keys: Sequence[str], flag: str | None
) -> DataFrame:
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(table[f"_r_{k}"])
    out = df.join(table.select(*[f"_r_{k}" for k in keys], *[f"_m_{c}" for c in cols]), cond, "left")
    if flag is not None:
        filled = F.lit(False)
        for c in cols:
            filled = filled | (F.col(c).isNull() & F.col(f"_m_{c}").isNotNull())
        out = out.withColumn(flag, F.when(F.col(flag).isNull() & filled, F.lit("stratum")).otherwise(F.col(flag)))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols})
    return out.drop(*[f"_r_{k}" for k in keys], *[f"_m_{c}" for c in cols])


def impute_group_mean(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], round_fill: bool = False, flag: str | None = None
) -> DataFrame:
    """Fill nulls of ``cols`` with the mean of non-null values in the row's group.

    Null key values form their own group.  ``round_fill`` rounds the filled means half to
    even.  ``flag`` names a column set to 'stratum' for rows this pass filled.
    """
    return _fill_from_groups(df, _group_fill_table(df, cols, keys, round_fill), cols, keys, flag)


def _with_minimum_fill(df: DataFrame, cols: Sequence[str], mins, flag: str | None) -> DataFrame:
    out = df
    if flag is not None:
        still = F.lit(False)
        for c in cols:
            still = still | (F.col(c).isNull() & F.lit(mins[c] is not None))
        out = out.withColumn(flag, F.when(F.col(flag).isNull() & still, F.lit("minimum")).otherwise(F.col(flag)))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(mins[c]).cast(df.schema[c].dataType)) for c in cols})


def impute_global_min(df: DataFrame, cols: Sequence[str], flag: str | None = None) -> DataFrame:
    """Fill remaining nulls with the column minimum (one-row aggregate, collected)."""
    mins = df.agg(*[F.min(c).alias(c) for c in cols]).first()
    return _with_minimum_fill(df, cols, mins, flag)


def impute_group_mean_then_min(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], round_fill: bool = False, flag: str | None = None
) -> DataFrame:
    """``impute_group_mean`` followed by ``impute_global_min``, from one grouped pass.

    After the group fill, a column's minimum is the least of every group's smallest value
    and of the fill values of groups that had gaps.  Both come from the small grouped
    table, so the table minimum costs no second pass over ``df``.
    """
    table = _group_fill_table(df, cols, keys, round_fill)
    mins = table.agg(
        *[F.least(F.min(f"_lo_{c}"), F.min(F.when(F.col(f"_gap_{c}"), F.col(f"_m_{c}")))).alias(c) for c in cols]
    ).first()
    return _with_minimum_fill(_fill_from_groups(df, table, cols, keys, flag), cols, mins, flag)


def impute_cascade(df: DataFrame, cols: Sequence[str], levels: Sequence[Sequence[str]]) -> DataFrame:
    """Apply group-mean fills level by level; each level's means include earlier fills.

    Each level re-reads the previous level's output, so the input is persisted by the
    caller when it is expensive to recompute.
    """
    out = df
    for keys in levels:
        out = impute_group_mean(out, cols, keys)
    return out


def backfill_periods(
    df: DataFrame,
    entity: str,
    period: str,
    cutoff: int,
    cols: Sequence[str],
    overwrite_trusted: Sequence[str] = (),
) -> DataFrame:
    """Replace values of periods <= ``cutoff`` with the entity's rounded mean over later periods.

    Columns listed in ``overwrite_trusted`` take the mean in every period.  The entity's
    periods are few, so the mean is a window partitioned by entity: one shuffle and no join.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(entity)
    out = df
    for c in cols:
        mean = round_half_even(F.avg(F.when(F.col(period) > cutoff, F.col(c))).over(w)).cast("long")
        if c in overwrite_trusted:
            out = out.withColumn(c, mean)
        else:
            out = out.withColumn(c, F.when(F.col(period) <= cutoff, mean).otherwise(F.col(c)))
    return out


def minmax_scale(df: DataFrame, cols: Sequence[str], lo: float = 1.0, hi: float = 10.0, suffix: str = "_scaled") -> DataFrame:
    """``lo + (hi-lo)·(x - min)/(max - min)`` over the whole table; null when max = min."""
    stats = df.agg(*[F.min(c).alias(f"mn_{c}") for c in cols], *[F.max(c).alias(f"mx_{c}") for c in cols]).first()
    out = df
    for c in cols:
        mn, mx = stats[f"mn_{c}"], stats[f"mx_{c}"]
        if mn is None or mx is None or mx == mn:
            out = out.withColumn(c + suffix, F.lit(None).cast("double"))
        else:
            out = out.withColumn(c + suffix, F.lit(lo) + F.lit(hi - lo) * (F.col(c) - F.lit(mn)) / F.lit(mx - mn))
    return out


def weighted_index(weights: dict[str, float]):
    """Rounded weighted sum of columns; null when any part is null."""
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    return round_half_even(total).cast("long")


def standardize(df: DataFrame, cols: Sequence[str], fit_on=None, suffix: str = "_z") -> DataFrame:
    """Z-scores with population deviation fitted on ``fit_on`` rows (all rows when None).

    A constant feature becomes 0; null stays null.
    """
    fit = df if fit_on is None else df.where(fit_on)
    stats = fit.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(c + suffix, z)
    return out
