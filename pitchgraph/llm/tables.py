"""Tables that an operator writes for its own later steps, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.session import scratch_path

#: Names the rows of a table that is read more than once. The ids are equal in every reading of
#: the same files, however these are split.
ROW = "row_number_in_table"
#: Bits of a row's number that count the rows of its file.
FILE_ROWS = 33


def numbered(docs: DataFrame) -> DataFrame:
    """Adds ROW, from each row's file and its place there.

    Rows that do not come straight from Parquet files are written once with their numbers. ``docs`` must
    not repeat the rows of a file by a join or an explode.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("path_of_row"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))
    files = sorted(r[0] for r in placed.select("path_of_row").distinct().collect())
    if len(files) < 2:
        return placed.drop("path_of_row")
    numbers = docs.sparkSession.range(1).select(F.posexplode(F.lit(files)).alias("file", "path_of_row"))
    row = F.shiftleft(F.col("file").cast("long"), FILE_ROWS) + F.col(ROW)
    return placed.join(F.broadcast(numbers), "path_of_row").select(*(F.col(f"`{c}`") for c in docs.columns), row.alias(ROW))


def stored(rows: DataFrame) -> DataFrame:
    """Writes the rows and reads them back, so that later steps neither repeat the work nor lose it with an executor."""
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
