"""Contiguous shards of nearly equal bytes, from prefix sums of document sizes.

Documents are put in the order of their ids, spread over range partitions.
The partitions' byte totals, summed up in order, say where in the whole each
partition begins, so every document learns its place without one task seeing
them all; equal shares of the total are the cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from weathervane.sources.tables import ensure_checkpoint_dir


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document its ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` in the shard (from 0).

    ``size`` is the UTF-8 length of the text plus one, null texts counting as
    empty.  A shard differs from the equal share by less than one document.
    Shards are contiguous in the order of ``doc_id`` (nulls first); rows with
    one id may lie on both sides of a cut, so a repeated id can't unbalance
    them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"))
    ensure_checkpoint_dir(docs.sparkSession)
    order = ("doc_id", "text_crc32", "tie")
    # Range bounds come from a sample that differs between runs; the checkpoint fixes one outcome.
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("place"))
              .withColumn("part", F.shiftright("place", 33)).checkpoint())

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("size").alias("part_rows"))
    parts = totals.select(
        "part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"))

    within = Window.partitionBy("part").orderBy("place")
    ranked = (placed.withColumn("bytes_in", F.sum("size").over(within) - F.col("size"))
              .withColumn("row", F.row_number().over(within) - 1)
              .join(F.broadcast(parts), "part")
              .withColumn("row", F.col("row") + F.col("rows_before"))
              .withColumn("shard", F.floor((F.col("bytes_before") + F.col("bytes_in")) * F.lit(shards)
                                           / F.col("all_bytes")).cast("int")))
    first_rows = ranked.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (ranked.join(F.broadcast(first_rows), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
