"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and wrote: documents in a known
language, then those that pass the quality rules (without their bad lines),
then one of each family of near-duplicates, packed into sequences at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from weathervane.llm import jaccard_join, language_id, line_rules, packing
from weathervane.sources.tables import fresh_output, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in a language unlike those of the labelled documents."""
    return language_id.keep_identified(docs, language_id.train(docs, F.lit(True)))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that the quality rules reject."""
    return line_rules.keep_clean(docs)


def keep_one_of_each_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents that are left."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_family),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing each result below the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_output(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
