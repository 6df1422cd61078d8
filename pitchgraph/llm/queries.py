"""Queries that apply each corpus operator to the whole ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.llm.best_fit import cut_documents, fill_sequences
from pitchgraph.llm.exact_duplicates import mark_exact_duplicates
from pitchgraph.llm.language_model import score_texts
from pitchgraph.llm.licenses import find_licenses
from pitchgraph.llm.lines import drop_recurring_lines
from pitchgraph.llm.mixing import mix_sources
from pitchgraph.llm.near_duplicates import mark_near_duplicates
from pitchgraph.llm.packing import pack_documents, packing_digest
from pitchgraph.llm.personal_data import mark_personal_data
from pitchgraph.llm.quality import quality_weights, score_quality
from pitchgraph.llm.repeats import remove_repeats, repeats_digest
from pitchgraph.llm.tables import ROW
from pitchgraph.session import ship_library_code


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library_code()
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences, with a checksum of each one's token ids."""
    return packing_digest(pack_documents(table(spark, data_dir, "documents"), tokenizer_file()))


def filled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in as few training sequences as possible, cut only where it is too long for one."""
    pieces = cut_documents(table(spark, data_dir, "documents"), tokenizer_file())
    return fill_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality statistics and whether it is worth keeping."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_weights(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def lines_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    cleaned = drop_recurring_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents of the same text."""
    return mark_exact_duplicates(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and each source's target."""
    documents, taken = mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    words = taken.groupBy(ROW).agg(F.sum("words").alias("taken"))
    return documents.join(words, ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies, by its set of two-word shingles."""
    marked = mark_near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"), shingle=2)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return marked.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    return repeats_digest(remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data and secrets."""
    return mark_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
