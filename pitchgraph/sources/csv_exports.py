"""Reads and writes tables as CSV text, in the dialects that exports come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitchgraph.operators.graph import plain_decimal

#: Field separator and decimal sign of each dialect.
DIALECTS = {"comma": (",", "."), "semicolon": (";", ",")}
NULL = "NA"
FRACTIONS = ("double", "float")


def csv_field(column: Column, kind: str, dialect: str) -> Column:
    """A value as CSV text: strings quoted, numbers and dates bare, null as NA.

    Fractions have no exponent, and no decimal sign where they are whole.
    """
    if kind == "string":
        text = F.concat(F.lit('"'), F.replace(column, F.lit('"'), F.lit('""')), F.lit('"'))
    elif kind in FRACTIONS:
        text = F.replace(F.regexp_replace(plain_decimal(column.cast("double")), r"\.0$", ""), F.lit("."), F.lit(DIALECTS[dialect][1]))
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(NULL))


def csv_records(rows: DataFrame, dialect: str = "semicolon") -> Column:
    """Each row's record, the fields in order of the columns."""
    return F.concat_ws(DIALECTS[dialect][0], *(csv_field(F.col(f"`{name}`"), kind, dialect) for name, kind in rows.dtypes))


def write_csv(rows: DataFrame, path: str, dialect: str = "semicolon", compression: str = "none") -> None:
    """Writes the rows as text files, each with a header of quoted column names."""
    separator = DIALECTS[dialect][0]
    header = separator.join('"' + name.replace('"', '""') + '"' for name in rows.columns)
    # One text per task: its header, then its records.
    numbered = rows.select(csv_records(rows, dialect).alias("record"), F.monotonically_increasing_id().alias("row"))
    first = F.col("row").bitwiseAND((1 << 33) - 1) == 0
    numbered.select(F.when(first, F.concat(F.lit(header + "\n"), "record")).otherwise(F.col("record")).alias("value")).write.text(path, compression)


def read_csv(spark: SparkSession, path: str, schema: StructType, dialect: str = "comma") -> DataFrame:
    """The rows of CSV files with a header, in the types of ``schema``.

    Values come back unchanged, line breaks and outer spaces in quotes included. A text that is
    exactly NA is null. Rows that span lines cannot be split, so a task reads whole files: export
    large tables as several.
    """
    separator, sign = DIALECTS[dialect]
    # Fractions are read as text first, since the reader knows no decimal comma.
    as_text = StructType([StructField(f.name, StringType() if f.dataType.typeName() in FRACTIONS else f.dataType) for f in schema])
    rows = spark.read.csv(
        path, as_text, sep=separator, header=True, quote='"', escape='"', nullValue=NULL, emptyValue="", multiLine=True, lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=False, mode="FAILFAST", maxCharsPerColumn=-1)
    return rows.select(*(
        F.replace(F.col(f"`{f.name}`"), F.lit(sign), F.lit(".")).cast(f.dataType).alias(f.name) if f.dataType.typeName() in FRACTIONS
        else F.col(f"`{f.name}`") for f in schema))
