"""Knowledge-graph construction and graph-side lookups on the ``triples`` DataFrame.

``triples`` columns: ``s, p, o, o_kind, datatype, lang`` where ``o`` is the IRI text or the
literal's lexical form and ``o_kind`` is ``iri``, ``literal`` or ``bnode``.  Construction is
narrow (``inline`` of an array of structs per row, no shuffle) until the final set
``distinct``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.functions.columns import composite_key, mint_iri
from pitchgraph.functions.rdf import (
    CLASSES,
    NS,
    OWL,
    RDF_TYPE,
    RDFS,
    XSD_BOOLEAN,
    XSD_DATE,
    XSD_FLOAT,
    XSD_INTEGER,
    XSD_NON_NEGATIVE_INTEGER,
    XSD_STRING,
)
from pitchgraph.sources.ntriples import TRIPLE_COLUMNS



def _null() -> Column:
    return F.lit(None).cast("string")


def triple(s: Column, p: Column | str, o: Column, kind: str, datatype: str | Column | None = None) -> Column:
    """One triple struct; ``kind`` is iri, literal or bnode."""
    p_col = F.lit(p) if isinstance(p, str) else p
    dt = F.lit(datatype) if isinstance(datatype, str) else (datatype if datatype is not None else _null())
    return F.struct(
        s.alias("s"),
        p_col.alias("p"),
        o.cast("string").alias("o"),
        F.lit(kind).alias("o_kind"),
        dt.alias("datatype"),
        _null().alias("lang"),
    )


def explode_triples(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Row-wise expansion of triple structs; rows whose subject or object is null are dropped."""
    return (
        df.select(F.inline(F.array(*structs)))
        .where(F.col("s").isNotNull() & F.col("o").isNotNull())
        .select(*TRIPLE_COLUMNS)
    )


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip text of a double in plain decimal notation (``12500000.0``, ``0.0001``).

    Spark prints large and small doubles in scientific form; the shortest digits are kept
    and the exponent is expanded through a decimal cast.  Values beyond 20 integer digits
    keep the scientific text.
    """
    text = x.cast("string")
    dec = text.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), r"\.$", ".0")
    return F.when(x.isNull(), _null()).when(F.contains(text, F.lit("E")) & dec.isNotNull(), stripped).otherwise(text)


def literal_text(col: Column, datatype: str) -> Column:
    """Lexical form of a typed value."""
    if datatype == XSD_FLOAT:
        return plain_decimal(col.cast("double"))
    if datatype == XSD_BOOLEAN:
        return F.when(col.isNull(), _null()).when(col.cast("boolean"), F.lit("true")).otherwise(F.lit("false"))
    if datatype == XSD_DATE:
        return F.date_format(col.cast("date"), "yyyy-MM-dd")
    if datatype == XSD_INTEGER:
        return col.cast("long").cast("string")
    return col.cast("string")


@dataclass(frozen=True)
class Attribute:
    """A column published as a literal: ``predicate`` local name and XSD ``datatype``."""

    column: str
    predicate: str
    datatype: str


def attrs(datatype: str, *columns: str) -> list[Attribute]:
    return [Attribute(c, c, datatype) for c in columns]


def entity_triples(
    df: DataFrame,
    cls: str,
    key: Column,
    attributes: Sequence[Attribute],
    links: Sequence[tuple[str, str, Column]] = (),
    namespace: str = NS,
) -> DataFrame:
    """Typed node per row, one literal per non-null mapped column, and link edges.

    ``links`` holds (predicate local name, target class, target key column); a null
    target key emits no edge (the target is not checked here).
    """
    node = mint_iri(namespace, cls, key)
    structs = [triple(node, RDF_TYPE, F.lit(namespace + cls), "iri")]
    structs += [
        triple(node, namespace + a.predicate, literal_text(F.col(a.column), a.datatype), "literal", a.datatype)
        for a in attributes
    ]
    structs += [triple(node, namespace + pred, mint_iri(namespace, target, tkey), "iri") for pred, target, tkey in links]
    return explode_triples(df, structs)


def symmetric_links(
    df: DataFrame, cls: str, key_cols: Sequence[str], other_cols: Sequence[str], predicate: str, namespace: str = NS
) -> DataFrame:
    """Two-way edges between rows whose ``other_cols`` name an existing row.

    The existence check is a left-semi join on the key; both directions are emitted and
    the set is made distinct, so mutual pairs collapse and self-links appear once.
    """
    nodes = df.select(*[F.col(c) for c in key_cols]).distinct()
    pairs = df.select(
        *[F.col(c).alias(f"_a{i}") for i, c in enumerate(key_cols)],
        *[F.col(c).alias(f"_b{i}") for i, c in enumerate(other_cols)],
    ).where(F.col("_b0").isNotNull())
    cond = [pairs[f"_b{i}"] == nodes[c] for i, c in enumerate(key_cols)]
    existing = pairs.join(nodes, cond, "left_semi")
    a = composite_key(*[F.col(f"_a{i}") for i in range(len(key_cols))])
    b = composite_key(*[F.col(f"_b{i}") for i in range(len(other_cols))])
    pa, pb = mint_iri(namespace, cls, a), mint_iri(namespace, cls, b)
    return explode_triples(
        existing, [triple(pa, namespace + predicate, pb, "iri"), triple(pb, namespace + predicate, pa, "iri")]
    ).distinct()


def ontology_triples(properties: DataFrame, classes: Sequence[str] = CLASSES, namespace: str = NS) -> DataFrame:
    """Schema statements from the property table.

    Classes are typed ``owl:Class`` and pairwise disjoint; each property gets its kind,
    domains, range, symmetry, maximum cardinality and label.
    """
    spark: SparkSession = properties.sparkSession
    class_iris = [namespace + c for c in classes]
    fixed = [(c, RDF_TYPE, OWL + "Class", "iri", None, None) for c in class_iris]
    fixed += [(a, OWL + "disjointWith", b, "iri", None, None) for a in class_iris for b in class_iris if a != b]
    schema = "s string, p string, o string, o_kind string, datatype string, lang string"
    class_rows = spark.createDataFrame(fixed, schema)

    prop = F.col("property")
    kind_iri = (
        F.when(F.col("kind") == "object", F.lit(OWL + "ObjectProperty"))
        .when(F.col("kind") == "datatype", F.lit(OWL + "DatatypeProperty"))
    )
    per_property = explode_triples(
        properties,
        [
            triple(prop, RDF_TYPE, kind_iri, "iri"),
            triple(prop, RDFS + "range", F.col("range"), "iri"),
            triple(prop, RDF_TYPE, F.when(F.col("symmetric"), F.lit(OWL + "SymmetricProperty")), "iri"),
            triple(prop, OWL + "maxCardinality", F.col("cardinality").cast("string"), "literal", XSD_NON_NEGATIVE_INTEGER),
            triple(prop, RDFS + "label", F.col("label"), "literal", XSD_STRING),
        ],
    )
    domains = properties.select(
        prop.alias("s"),
        F.lit(RDFS + "domain").alias("p"),
        F.explode("domains").alias("o"),
        F.lit("iri").alias("o_kind"),
        _null().alias("datatype"),
        _null().alias("lang"),
    ).where(F.col("o").isNotNull())
    return class_rows.unionByName(per_property).unionByName(domains).distinct()


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of triple sets."""
    out = graphs[0].select(*TRIPLE_COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*TRIPLE_COLUMNS))
    return out.distinct()


def match_triples(triples: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None) -> DataFrame:
    """Triples matching one pattern; ``None`` is a wildcard."""
    cond = F.lit(True)
    for name, value in (("s", s), ("p", p), ("o", o)):
        if value is not None:
            cond = cond & (F.col(name) == value)
    return triples.where(cond)


def typed_nodes(triples: DataFrame, classes: Sequence[str] = CLASSES, namespace: str = NS) -> DataFrame:
    """(node, cls, class_order) for subjects typed with one of ``classes``.

    A node with several of them keeps the first in ``classes`` order.
    """
    order = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(namespace + c), F.lit(i))])
    return (
        triples.where((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri") & F.col("o").isin(*[namespace + c for c in classes]))
        .groupBy(F.col("s").alias("node"))
        .agg(F.min(order[F.col("o")]).alias("class_order"))
        .withColumn("cls", F.element_at(F.array(*[F.lit(namespace + c) for c in classes]), F.col("class_order") + 1))
    )


def nodes_of_class(triples: DataFrame, cls: str, namespace: str = NS) -> DataFrame:
    """Distinct subjects with a type triple of ``cls`` (any other types allowed)."""
    return (
        triples.where((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri") & (F.col("o") == namespace + cls))
        .select(F.col("s").alias("node"))
        .distinct()
    )


def link_triples(triples: DataFrame) -> DataFrame:
    """Triples whose object is an IRI, other than type statements."""
    return triples.where((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE))


def entity_attributes(
    triples: DataFrame,
    subjects: DataFrame,
    columns: Sequence[tuple[str, str, str, str]],
    namespace: str = NS,
) -> DataFrame:
    """One row per subject with literal values pivoted into typed columns.

    ``columns``: (output name, predicate local name, Spark type, how) where how is ``min``
    or ``max`` for repeated facts.  ``subjects`` has one ``node`` column.  Unparseable
    numbers become null.  Implemented as a single conditional aggregation keyed by
    subject: facts and the subject list are unioned and grouped once, so there is one
    shuffle and no join.
    """
    wanted = sorted({namespace + pred for _, pred, _, _ in columns})
    facts = triples.where((F.col("o_kind") == "literal") & F.col("p").isin(*wanted)).select(
        F.col("s").alias("node"), "p", "o", F.lit(False).alias("_subject")
    )
    marks = subjects.select("node", _null().alias("p"), _null().alias("o"), F.lit(True).alias("_subject"))
    aggs = [F.max("_subject").alias("_subject")]
    for name, pred, dtype, how in columns:
        raw = F.when(F.col("p") == namespace + pred, F.col("o"))
        value = raw if dtype == "string" else _parse_number(raw, dtype)
        aggs.append((F.min(value) if how == "min" else F.max(value)).alias(name))
    return facts.unionByName(marks).groupBy("node").agg(*aggs).where(F.col("_subject")).drop("_subject")


def _parse_number(text: Column, dtype: str) -> Column:
    trimmed = F.trim(text)
    if dtype in ("long", "bigint", "int"):
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    return trimmed.try_cast("double")
