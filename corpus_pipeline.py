"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes all that the one before it kept. Its result is written as Parquet and read
again, so that a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.llm.lines import drop_recurring_lines
from pitchgraph.llm.mixing import mixed_documents
from pitchgraph.llm.near_duplicates import drop_near_duplicates
from pitchgraph.llm.packing import pack_documents
from pitchgraph.llm.quality import quality_weights, score_quality
from pitchgraph.llm.queries import table, tokenizer_file
from pitchgraph.llm.tables import stored

#: Words of the blocks that sources are mixed from; large, so that few documents are cut.
MIX_BLOCK_WORDS = 512


def with_length(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the new text."""
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    weights = quality_weights(docs, table(spark, data_dir, "labels"))
    verdicts = score_quality(docs.select(F.struct(*docs.columns).alias("document"), "text"), weights)
    return verdicts.where("kept").select("document.*")


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return with_length(drop_recurring_lines(docs), docs)


def single_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mix of the sources by weight, as large as the input."""
    return with_length(mixed_documents(docs, block_words=MIX_BLOCK_WORDS), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of binary lengths."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", single_copies),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
