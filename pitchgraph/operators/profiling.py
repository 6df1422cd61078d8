"""Column and table profiles computed in one pass each.

Profiles are single wide aggregations (one ``count_if`` per column) followed by an
unpivot of the one-row result, so a table of any size is scanned once and only one row
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchgraph.session import checkpoint_root


def _long_form(wide: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    return wide.unpivot([], list(names), "column_name", value)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_null, pct_null) for columns holding at least one null."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    longf = wide.unpivot(["_rows"], cols, "column_name", "n_null")
    return longf.where(F.col("n_null") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_null").cast("long").alias("n_null"),
        (F.lit(100.0) * F.col("n_null") / F.col("_rows")).alias("pct_null"),
    )


def blank_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_blank, pct_blank) for text columns holding ''.

    Only exact empty text counts; nulls are skipped but stay in the denominator.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not cols:
        spark = df.sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, n_blank bigint, pct_blank double")
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c) == "").alias(c) for c in cols])
    longf = wide.unpivot(["_rows"], cols, "column_name", "n_blank")
    return longf.where(F.col("n_blank") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_blank").cast("long").alias("n_blank"),
        (F.lit(100.0) * F.col("n_blank") / F.col("_rows")).alias("pct_blank"),
    )


def sparse_columns(df: DataFrame, pct: float = 30.0) -> DataFrame:
    """(column_name, reason, pct): columns at least ``pct``% null, else at least ``pct``% blank.

    The null and blank shares are never added together.
    """
    cols = df.columns
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append((F.count_if(F.col(c) == "") if c in text else F.lit(0).cast("long")).alias(f"b_{c}"))
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_null"), F.col(f"b_{c}").alias("n_blank"))
                for c in cols
            ]
        )
    )
    per_col = wide.select("_rows", stack.alias("c")).select("_rows", "c.*")
    null_pct = F.lit(100.0) * F.col("n_null") / F.col("_rows")
    blank_pct = F.lit(100.0) * F.col("n_blank") / F.col("_rows")
    limit = float(pct)
    return (
        per_col.select(
            "column_name",
            F.when(null_pct >= limit, F.lit("null")).when(blank_pct >= limit, F.lit("blank")).alias("reason"),
            F.when(null_pct >= limit, null_pct).otherwise(blank_pct).alias("pct"),
        )
        .where(F.col("reason").isNotNull())
    )


def drop_sparse_columns(df: DataFrame, pct: float = 30.0, keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``df`` without its sparse columns, and the kept column list (one-row profile collected)."""
    dropped = {r["column_name"] for r in sparse_columns(df, pct).collect()} - set(keep)
    kept = [c for c in df.columns if c not in dropped]
    return df.select(*kept), kept


def dependency_violations(df: DataFrame, key: str, dependents: Sequence[str]) -> DataFrame:
    """Keys mapping to more than one value of any dependent column; null counts as a value."""

    def n_values(c: str):
        return (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"n_{c}")

    counts = df.groupBy(key).agg(*[n_values(c) for c in dependents])
    cond = F.lit(False)
    for c in dependents:
        cond = cond | (F.col(f"n_{c}") > 1)
    return counts.where(cond)


def order_statistics(values: DataFrame, positions: dict[str, Sequence[int]]) -> dict[str, dict[int, float]]:
    """The values at 1-based ``positions`` of each name's sorted values.

    ``values``: name, x.  Distinct values are counted and dealt by range, so no task holds all of
    them; only the ranges that hold a wanted position are looked at again.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    counts = values.groupBy("name", "x").agg(F.count("*").alias("n"))
    dealt = counts.repartitionByRange("name", "x").withColumn("range", F.spark_partition_id()).checkpoint()
    before, wanted = dict.fromkeys(positions, 0), []
    for name, part, n in sorted(map(tuple, dealt.groupBy("name", "range").agg(F.sum("n")).collect())):
        places = {p for p in positions[name] if before[name] < p <= before[name] + n}
        wanted += [(name, part, p, p - before[name]) for p in places]
        before[name] += n
    if not wanted:
        return {name: {} for name in positions}
    sought = spark.createDataFrame(wanted, "name string, range int, position long, place long")
    in_order = Window.partitionBy("name", "range").orderBy("x")
    runs = dealt.join(F.broadcast(sought.select("name", "range").distinct()), ["name", "range"]).withColumn("last", F.sum("n").over(in_order))
    hits = runs.join(F.broadcast(sought), ["name", "range"]).where(F.col("place").between(F.col("last") - F.col("n") + 1, F.col("last")))
    found: dict[str, dict[int, float]] = {name: {} for name in positions}
    for name, position, x in hits.select("name", "position", "x").collect():
        found[name][position] = x
    return found


def between_neighbours(ordered: dict[int, float], quarters: int) -> float:
    """The value at a position given in quarters, interpolated between the two whole ones beside it."""
    at, rest = divmod(quarters, 4)
    return ordered[at] if not rest else ordered[at] + (ordered[at + 1] - ordered[at]) * rest / 4


def neighbours(quarters: Sequence[int]) -> list[int]:
    return [p for q in quarters for p in {q // 4, -(-q // 4)}]


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, min, q1, median, q3, mean, max, n_null) with exact interpolated quartiles."""
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols))).alias("v")
    values = df.select(*cols).select(named).select("v.*")
    stats = values.groupBy("name").agg(
        F.count("x").alias("n"), F.min("x").alias("min"), F.avg("x").alias("mean"), F.max("x").alias("max"), F.count_if(F.col("x").isNull()).alias("n_null"))
    known = {r["name"]: r for r in stats.collect()}
    # The p-quantile of n values stands at position 1 + p (n - 1).
    quarters = {name: [4 + k * (r["n"] - 1) for k in (1, 2, 3)] if r["n"] else [] for name, r in known.items()}
    found = order_statistics(values.where("x IS NOT NULL"), {name: neighbours(q) for name, q in quarters.items()})
    rows = []
    for c in cols:
        r, q = known.get(c), [between_neighbours(found[c], q) for q in quarters.get(c, [])] or [None] * 3
        rows.append((c, r["min"], *q, r["mean"], r["max"], r["n_null"]) if r else (c, None, *q, None, None, 0))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, min double, q1 double, median double, q3 double, mean double, max double, n_null bigint")


def approx_quartiles(df: DataFrame, col: str, quantiles: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """(quantile, value) from ``percentile_approx``: rank error at most n/accuracy, one pass."""
    q = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), list(quantiles), accuracy).alias("v")
    )
    return q.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"), "value")


def density_table(df: DataFrame, col: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid.

    Bandwidth ``0.9·min(sd, IQR/1.34)·n^-1/5`` (falling back to sd, then |x|, then 1); the
    grid spans 3 bandwidths past the data.  The data are reduced to value counts first,
    then each distinct value is expanded over the grid and summed per grid point.
    """
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).select(x.alias("x"))
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sd"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.first("x").alias("any_x"),
    ).first()
    spark = df.sparkSession
    schema = "point_index int, x double, density double"
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], schema)
    n, sd = stats["n"], stats["sd"] or 0.0
    iqr = stats["q"][1] - stats["q"][0]
    lo = min(sd, iqr / 1.34)
    if lo == 0:
        lo = sd or abs(stats["any_x"]) or 1.0
    bw = 0.9 * lo * n ** (-0.2)
    start, stop = stats["lo"] - 3 * bw, stats["hi"] + 3 * bw
    step = (stop - start) / (points - 1)
    counts = values.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    grid = counts.select("x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    gx = F.lit(start) + F.col("point_index") * F.lit(step)
    z = (gx - F.col("x")) / F.lit(bw)
    kernel = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    return (
        grid.groupBy("point_index")
        .agg(F.sum(F.col("c") * kernel).alias("_s"))
        .select(
            F.col("point_index").cast("int").alias("point_index"),
            (F.lit(start) + F.col("point_index") * F.lit(step)).alias("x"),
            (F.col("_s") / F.lit(n * bw)).alias("density"),
        )
    )


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Tukey hinges, whiskers and outlier count of a column, nulls skipped."""
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).select(x.alias("x"))
    spark = df.sparkSession
    schema = (
        "n bigint, lower_whisker double, lower_hinge double, median double, upper_hinge double, "
        "upper_whisker double, n_outliers bigint"
    )
    n = values.count()
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, 0)], schema)
    hinge = 2 * ((n + 3) // 2)
    quarters = [hinge, 2 * (n + 1), 4 * (n + 1) - hinge]
    found = order_statistics(values.select(F.lit(col).alias("name"), "x"), {col: neighbours(quarters)})
    lower, median, upper = (between_neighbours(found[col], q) for q in quarters)
    spread = upper - lower
    lo_fence, hi_fence = lower - 1.5 * spread, upper + 1.5 * spread
    inside = (F.col("x") >= lo_fence) & (F.col("x") <= hi_fence)
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
        F.lit(lower).alias("lower_hinge"),
        F.lit(median).alias("median"),
        F.lit(upper).alias("upper_hinge"),
        F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )


def table_counts(df: DataFrame, table_name: str, entity: str, version: str = "fifa_version") -> DataFrame:
    """Rows, distinct rows, columns, distinct entities and versions of a table.

    Rows that share entity and version are copies, so only these two columns are read.
    """
    return df.groupBy(entity, version).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(F.struct(entity)).alias("n_entities"),
        F.count_distinct(F.struct(version)).alias("n_versions"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct_rows",
        F.lit(len(df.columns)).cast("long").alias("n_columns"),
        "n_entities",
        "n_versions",
    )


def rows_with_nulls(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``key`` and ``missing``, the sorted names of the null ones among ``columns``, for rows that have any."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(set(columns))]
    return df.select(*key, F.array_compact(F.array(*names)).alias("missing")).where(F.size("missing") > 0)
