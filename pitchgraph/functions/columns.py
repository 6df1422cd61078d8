"""Scalar column functions for keys, bands, recodes and vector arithmetic.

All are compositions of built-in Spark expressions, so they stay inside whole-stage code
generation (higher-order array functions excepted, which Spark interprets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# First listed position code -> position category (football preset).
POSITION_CATEGORIES = {
    "GK": "GK",
    "ST": "ATT",
    "CF": "ATT",
    "RW": "WING",
    "LW": "WING",
    "RWB": "WING",
    "LWB": "WING",
    "CM": "MID",
    "CAM": "MID",
    "CDM": "MID",
    "LM": "MID",
    "RM": "MID",
    "CB": "DEF",
    "RB": "DEF",
    "LB": "DEF",
}

# Age bands as (inclusive upper bound, label); first match wins, None means "the rest".
# The labels overlap on purpose (18 is "18-", 25 is "21-24"), as in the football preset.
AGE_BANDS = [(18, "18-"), (20, "18-20"), (25, "21-24"), (29, "25-29"), (None, "30+")]

# Rating bands: <=50, then steps of five up to 90, then above 90.
OVERALL_BANDS = [(50, "50-")] + [(hi, f"{hi - 4}-{hi}") for hi in range(55, 91, 5)] + [(None, "90+")]

# Club prestige bands (1..10 scale); values above 10 get no band.
PRESTIGE_BANDS = [(2, "2-"), (4, "3-4"), (6, "5-6"), (8, "7-8"), (10, "9-10")]


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """``<a>_<b>`` text key; a null part makes the whole key null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.concat(*parts)


def mint_iri(namespace: str, cls: str, key: Column) -> Column:
    """``<namespace><Class>_<key>``; null key gives null."""
    return F.concat(F.lit(f"{namespace}{cls}_"), key)


def first_token_category(col: Column, mapping: dict[str, str] = POSITION_CATEGORIES, sep: str = ",") -> Column:
    """Category of the first listed code (text before the first separator, spaces trimmed)."""
    token = F.trim(F.substring_index(col, sep, 1))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, token)


def bucketize(col: Column, bands: Sequence[tuple[float | None, str]]) -> Column:
    """Label of the first band whose inclusive upper bound holds the value; null stays null."""
    expr = None
    for upper, label in bands:
        cond = F.lit(True) if upper is None else (col <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr)


def binary_flag(col: Column, value: str, invert: bool = False) -> Column:
    """1 when ``col == value`` (0 when ``invert``), else the opposite; null stays null."""
    hit = col == F.lit(value)
    return (~hit if invert else hit).cast("int")


def recode_squad_role(col: Column) -> Column:
    """Ordinal squad role: RES 0, SUB 1, null stays null, anything else 2."""
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(col == "RES", F.lit(0))
        .when(col == "SUB", F.lit(1))
        .otherwise(F.lit(2))
    )


def default_date(date_col: Column, version: Column) -> Column:
    """A missing date becomes 1 August of year ``2000 + version - 1``."""
    return F.coalesce(date_col, F.make_date(F.lit(1999) + version.cast("int"), F.lit(8), F.lit(1)))


def round_half_even(col: Column) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col, 0)


def base_id(key: Column) -> Column:
    """The part of a seasonal key before its first underscore."""
    return F.substring_index(key, "_", 1)


def local_name(iri: Column) -> Column:
    """Text after the last slash of an address."""
    return F.substring_index(iri, "/", -1)


def split_pair(col: Column, sep: str = "/", default: str | None = None) -> tuple[Column, Column]:
    """(before, after) the first separator; without it, (whole text, null)."""
    value = F.coalesce(col, F.lit(default)) if default is not None else col
    pos = F.instr(value, sep)
    first = F.when(pos > 0, F.substring_index(value, sep, 1)).otherwise(value)
    second = F.when(pos > 0, value.substr(pos + F.lit(len(sep)), F.length(value)))
    return first, second


def hash_order(seed: int | str, key: Column) -> Column:
    """Seeded, engine-independent pseudo-random order key: md5 hex of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def attribute_similarity(a: Column, b: Column, scale: float | None = None) -> Column:
    """Categorical: 1 when equal, else 0.  Rating (``scale`` given): ``1 - |a - b| / scale``.

    A missing value on either side scores 0.
    """
    if scale is None:
        sim = F.when(a == b, F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        sim = F.lit(1.0) - F.abs(a.cast("double") - b.cast("double")) / F.lit(float(scale))
    return F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(sim)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm2(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two arrays; a zero vector scores 0."""
    denom = norm2(a) * norm2(b)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b) / denom)


def pad_vector(col: Column, width: int) -> Column:
    """Right-pad an array with zeros to ``width``."""
    return F.concat(col, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(width) - F.size(col))))
