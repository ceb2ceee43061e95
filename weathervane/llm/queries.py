"""The corpus operators applied to a folder of tables, one function per job.

Each takes ``(spark, data_dir)``, reads ``{data_dir}/documents.parquet`` (and
``labels`` for toxicity) whole, and returns one row per document or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from weathervane.llm import (byte_bpe, fingerprints, jaccard_join, language_id, license_scan, line_rules, packing,
                             ranked_search, repeated_passages, sharding, token_counts, toxicity)
from weathervane.sources.tables import read_table


def held_out() -> Column:
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return line_rules.apply_rules(read_table(spark, data_dir, "documents")).drop("clean_text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 4,096-token context."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encode and decode every document, with checksums of both."""
    return byte_bpe.encoding_digests(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    sample = toxicity.training_sample(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return (toxicity.score_documents(docs, toxicity.fit_terms(sample))
            .select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of packed 2,048-token sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes; adding a shard moves documents anywhere."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return (language_id.identify(docs, language_id.train(docs, ~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once.

    ``text`` is the text that is left; a character that was cut in two shows as U+FFFD.
    """
    cleaned = repeated_passages.remove_repeated(read_table(spark, data_dir, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.length)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
