"""N-Triples: one statement per line, parsed and written with native Spark expressions.

Reading is a splittable line scan (``spark.read.text`` or a table with a ``line``
column), so the graph is parsed in parallel.  A statement is

    subject  predicate  object  .

with ``<IRI>`` or ``_:label`` subjects, an ``<IRI>`` predicate, and an ``<IRI>``,
``_:label`` or quoted literal object (optionally ``^^<datatype>`` or ``@lang``).  Lines that
are neither blank, comments nor statements are quarantined with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.functions.rdf import XSD_STRING, escape_literal, unescape_literal

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "datatype", "lang"]

# The spaces are spelled out: Java tests such a class much faster than one that names ``\s``.
_IRI = r'<[^<>" \t\n\x0B\f\r]*+>'
_BNODE = r"_:\S+"
_LITERAL = (
    r'"(?:[^"\\]++|\\(?:[\\"nrt]|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}))*+"'
    rf'(?:\^\^{_IRI}|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?'
)
STATEMENT_RE = rf"^({_IRI}|{_BNODE}) +({_IRI}) +({_IRI}|{_BNODE}|{_LITERAL}) *\.\z"


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later filters read instead of working them out again.

    Spark moves a filter below the columns it names and puts their whole expressions in its
    place, each as often as it occurs.  Terms are cut from what earlier cuts left over, so such
    a filter would cut each line hundreds of times.  It does not pass a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_text`` (trimmed line) and ``_status`` (blank, comment, statement, rejected)."""
    text = F.btrim(F.col(line_col), F.lit(" \t"))
    return lines.select(F.col(line_col).alias("_line"), text.alias("_text")).withColumn(
        "_status",
        F.when(F.col("_text").isNull() | (F.col("_text") == ""), F.lit("blank"))
        .when(F.startswith(F.col("_text"), F.lit("#")), F.lit("comment"))
        .when(F.col("_text").rlike(STATEMENT_RE), F.lit("statement"))
        .otherwise(F.lit("rejected")),
    )


def _statements_to_triples(statements: DataFrame) -> DataFrame:
    # The lines already match STATEMENT_RE, whose subject and predicate hold no space.
    parts = statements.select(F.split("_text", " +", 3).alias("_parts"))
    # Drop the final dot and the spaces before it.
    last = F.col("_parts")[2]
    tokens = parts.select(
        F.col("_parts")[0].alias("_s"), F.col("_parts")[1].alias("_p"), F.rtrim(F.left(last, F.length(last) - 1)).alias("_o")
    )
    # A literal's closing quote is its last quote: datatype IRIs and language tags hold none.
    tokens = tokens.select(
        "*", F.left("_o", F.lit(1)).alias("_first"), F.substring_index("_o", '"', -1).alias("_suffix")
    )
    is_lit = F.col("_first") == '"'
    tagged = F.startswith("_suffix", F.lit("@"))
    body = F.substr("_o", F.lit(2), F.length("_o") - F.length("_suffix") - 2)
    dtype = F.substr("_suffix", F.lit(4), F.length("_suffix") - 4)

    def inside(name: str) -> Column:
        return F.substr(name, F.lit(2), F.length(name) - 2)

    def strip(name: str) -> Column:
        # IRIs lose their brackets; blank nodes keep their ``_:label`` text.
        return F.when(F.startswith(name, F.lit("<")), inside(name)).otherwise(F.col(name))

    triples = tokens.select(
        strip("_s").alias("s"),
        inside("_p").alias("p"),
        F.when(is_lit, body).otherwise(strip("_o")).alias("o"),
        F.when(is_lit, F.lit("literal")).when(F.col("_first") == "<", F.lit("iri")).otherwise(F.lit("bnode")).alias("o_kind"),
        F.when(is_lit & ~tagged, F.when(F.length("_suffix") > 4, dtype).otherwise(F.lit(XSD_STRING))).alias("datatype"),
        F.when(is_lit & tagged, F.substr("_suffix", F.lit(2))).alias("lang"),
    )
    return triples.withColumn("o", F.when(F.col("o_kind") == "literal", unescape_literal(F.col("o"))).otherwise(F.col("o")))


def spread_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt evenly over tasks of bounded size.

    Parsing is CPU-bound work done before the first shuffle.  Graph text compresses so well
    that a row group of a Parquet file, which only one task can read, may hold many millions
    of lines; the task would parse all of them while others had none.
    """
    return computed_once(lines.hint("rebalance"))


def parse_ntriples(lines: DataFrame, line_col: str = "line", spread: bool = True) -> tuple[DataFrame, DataFrame]:
    """(distinct triples, rejected lines) from a DataFrame of text lines.

    Lines that are already spread evenly, like those of text files, need no ``spread``.

    Both outputs are lazy; the classification is shared, so persist ``lines`` first when
    both will be materialised.
    """
    classified = classify_lines(spread_lines(lines) if spread else lines, line_col)
    triples = computed_once(_statements_to_triples(classified.where(F.col("_status") == "statement"))).distinct()
    rejected = classified.where(F.col("_status") == "rejected").select(
        F.col("_line").alias("line"), F.lit("not a statement").alias("reason")
    )
    return triples, rejected


def read_triples(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct triples of a line table; rejected lines are skipped."""
    return parse_ntriples(lines, line_col)[0]


def format_triples(triples: DataFrame) -> DataFrame:
    """One ``line`` per triple: ``<s> <p> O .`` with literals escaped; ``_:`` terms are blank nodes."""

    def term(text: Column, kind: Column) -> Column:
        return (
            F.when(kind == "iri", F.concat(F.lit("<"), text, F.lit(">")))
            .when(kind == "bnode", text)
            .otherwise(
                F.concat(
                    F.lit('"'),
                    escape_literal(text),
                    F.lit('"'),
                    F.when(F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang"))).otherwise(
                        F.concat(F.lit("^^<"), F.coalesce(F.col("datatype"), F.lit(XSD_STRING)), F.lit(">"))
                    ),
                )
            )
        )

    subject = F.when(F.startswith(F.col("s"), F.lit("_:")), F.col("s")).otherwise(
        F.concat(F.lit("<"), F.col("s"), F.lit(">"))
    )
    return triples.select(
        F.concat_ws(" ", subject, F.concat(F.lit("<"), F.col("p"), F.lit(">")), term(F.col("o"), F.col("o_kind")), F.lit(".")).alias(
            "line"
        )
    )


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Save the triple set as N-Triples text files (also valid Turtle)."""
    format_triples(triples).write.text(path)
