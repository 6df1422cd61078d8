"""Column expressions: every function returns a native Spark ``Column`` (no Python UDFs)."""

from pitchgraph.functions.columns import (
    AGE_BANDS,
    OVERALL_BANDS,
    POSITION_CATEGORIES,
    PRESTIGE_BANDS,
    attribute_similarity,
    base_id,
    binary_flag,
    bucketize,
    composite_key,
    cosine,
    default_date,
    first_token_category,
    hash_order,
    local_name,
    mint_iri,
    recode_squad_role,
    round_half_even,
    split_pair,
)
from pitchgraph.functions.rdf import NS, RDF_TYPE, XSD_STRING, escape_literal, unescape_literal

__all__ = [
    "AGE_BANDS",
    "OVERALL_BANDS",
    "POSITION_CATEGORIES",
    "PRESTIGE_BANDS",
    "attribute_similarity",
    "base_id",
    "binary_flag",
    "bucketize",
    "composite_key",
    "cosine",
    "default_date",
    "first_token_category",
    "hash_order",
    "local_name",
    "mint_iri",
    "recode_squad_role",
    "round_half_even",
    "split_pair",
    "NS",
    "RDF_TYPE",
    "XSD_STRING",
    "escape_literal",
    "unescape_literal",
]
