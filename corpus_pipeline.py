"""Corpus preparation: from raw documents to packed training sequences.

``run`` takes the ``documents`` table through every stage. Each stage works on all that its
predecessor kept, written to shared storage in between, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.decontamination import without_contaminated
from tavola.llm.jaccard_join import one_per_group
from tavola.llm.language import known_language_only
from tavola.llm.line_templates import without_recurring_lines
from tavola.llm.packing import packed_documents
from tavola.llm.tables import materialized, table


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognised language."""
    return known_language_only(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that recur across documents; documents that keep no text go."""
    kept = without_recurring_lines(docs).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_contaminated(docs, table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens; the rows hold the token ids."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("similar_documents", similar_documents),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences made from the ``documents`` table in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), name)
    return docs
