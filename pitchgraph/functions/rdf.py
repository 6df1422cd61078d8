"""RDF vocabulary and the N-Triples literal escape codec, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of the football graph's classes, properties and nodes.
NS = "http://kg.example/fc/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_FLOAT = XSD + "float"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_NON_NEGATIVE_INTEGER = XSD + "nonNegativeInteger"

CLASSES = ("Player", "Club", "League")


def class_iri(name: str) -> str:
    return NS + name


def escape_literal(col: Column) -> Column:
    """Escape a lexical form for a double-quoted N-Triples literal.

    Backslash first, so the escapes added afterwards are not escaped twice.
    """
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _decode_unicode_escapes(piece: Column) -> Column:
    # ``piece`` holds no escaped backslash, so every backslash left starts \\uXXXX or \\UXXXXXXXX.
    # Each part after a split point starts with u or U; all text is rebuilt as UTF-16BE bytes and
    # decoded once, so surrogate pairs written as two \\u escapes join into one character.
    parts = F.split(piece, r"\\(?=[uU])", -1)

    def part_bytes(p: Column, i: Column) -> Column:
        head4 = F.unhex(F.substring(p, 2, 4))
        head8 = F.encode(F.decode(F.unhex(F.substring(p, 2, 8)), "UTF-32"), "UTF-16BE")
        return (
            F.when(i == 0, F.encode(p, "UTF-16BE"))
            .when(F.startswith(p, F.lit("u")), F.concat(head4, F.encode(F.substring(p, 6, 1 << 30), "UTF-16BE")))
            .otherwise(F.concat(head8, F.encode(F.substring(p, 10, 1 << 30), "UTF-16BE")))
        )

    as_bytes = F.transform(parts, part_bytes)
    joined = F.aggregate(as_bytes, F.unhex(F.lit("")), lambda acc, b: F.concat(acc, b))
    return F.decode(joined, "UTF-16BE")


def _decode_piece(piece: Column) -> Column:
    out = piece
    for esc, raw in (('\\\\"', '"'), ("\\\\n", "\n"), ("\\\\r", "\r"), ("\\\\t", "\t")):
        out = F.regexp_replace(out, esc, raw)
    return F.when(F.contains(out, F.lit("\\")), _decode_unicode_escapes(out)).otherwise(out)


def unescape_literal(col: Column) -> Column:
    """Decode \\" \\\\ \\n \\r \\t \\uXXXX \\UXXXXXXXX in a literal body (input already validated).

    Splitting on escaped backslashes first leaves pieces whose backslashes each start one
    escape; the pieces are decoded and joined back with a plain backslash.  Bodies without
    a backslash pass through untouched.
    """
    pieces = F.split(col, r"\\\\", -1)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "\\")
    return F.when(F.contains(col, F.lit("\\")), decoded).otherwise(col)
