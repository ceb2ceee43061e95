"""File sinks and their readers: report text, feature CSV, raw line exports.

All writers use Spark's default save mode, which refuses to write into an
existing path, so a finished output is never silently overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weathervane import schema

FEATURE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_temp", T.LongType()),
    T.StructField("avg_prcp", T.LongType()),
    T.StructField("avg_wind", T.LongType()),
])


BYTE_ORDER_MARK = "\ufeff"


def read_observation_text(spark: SparkSession, path: str, with_offsets: bool = False) -> DataFrame:
    """Landed observation files read straight from text, in the ``obs_lines`` layout.

    Each file is one landing: ``file_path`` and ``landed_at`` come from the
    file's metadata and ``load_id`` is a hash of both.  ``byte_offset`` is
    null unless ``with_offsets`` asks for it, which reads the files twice;
    see :func:`read_lines_with_offsets`.
    """
    if not with_offsets:
        return as_landed_lines(spark.read.text(path))
    line = F.when(F.startswith("line", F.lit(BYTE_ORDER_MARK)) & (F.col("byte_offset") == 0), F.expr("substring(line, 2)"))
    return read_lines_with_offsets(spark, path).select(
        F.xxhash64("file_path", "modified_at").alias("load_id"), "file_path", "byte_offset",
        F.coalesce(line, "line").alias("line"), F.col("modified_at").alias("landed_at"))


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the exact byte position of each: ``file_path``, ``modified_at``, ``byte_offset``, ``line``.

    Lines end at LF, CR or CRLF, and no line follows the last ending.  Large
    files are read in pieces by many tasks.  A task adds up the lengths of its
    lines as they pass, and the lengths of the pieces before are added
    afterwards, so no text is shuffled for its position.  Spark drops a
    byte-order mark at the start of a file; it shows in the file's size and is
    put back; a file of nothing but a mark has no lines.  Bytes that are no UTF-8 stay as they are, unless their line
    ends at a CR.
    """
    meta = F.col("_metadata")
    pieces = spark.read.option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("file_path"), meta["file_modification_time"].alias("modified_at"),
        meta["file_block_start"].alias("piece"), meta["file_size"].alias("file_size"), "value")
    in_piece = "file_path string, modified_at timestamp, piece long, value binary, place long"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading, at = None, 0  # the piece being read, and how far
        for batch in batches:
            piece = batch.column("piece").to_numpy()
            path = pc.dictionary_encode(batch.column("file_path"))
            code = path.indices.to_numpy()
            ends = np.cumsum(pc.binary_length(batch.column("value")).to_numpy().astype(np.int64) + 1)
            starts = np.r_[0, ends[:-1]]
            first = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (code[1:] != code[:-1])][:len(piece)])
            shift = -starts[first]
            if len(first):
                if reading == (path.dictionary[int(code[0])].as_py(), piece[0]):
                    shift[0] += at
                place = starts + np.repeat(shift, np.diff(np.r_[first, len(piece)]))
                reading, at = (path.dictionary[int(code[-1])].as_py(), piece[-1]), ends[-1] + shift[-1]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("file_path", "modified_at", "piece", "value")), pa.array(place)],
                    names=("file_path", "modified_at", "piece", "value", "place"))

    placed = pieces.select("file_path", "modified_at", "piece", F.col("value").cast("binary").alias("value")).mapInArrow(
        add_up, in_piece)
    sizes = pieces.groupBy("file_path", "piece").agg(
        F.sum(F.octet_length("value") + 1).alias("size"), F.max("file_size").alias("file_size"))
    of_file = Window.partitionBy("file_path")
    # The last line may lack its ending, which makes the sum one byte too long.
    mark = F.when(F.max("file_size").over(of_file) - F.sum("size").over(of_file) >= 2, F.lit(3)).otherwise(F.lit(0))
    before = F.sum("size").over(of_file.orderBy("piece")) - F.col("size")
    starts = sizes.select("file_path", "piece", before.alias("before"), mark.alias("mark"))
    lines = placed.join(starts, ["file_path", "piece"]).select(
        "file_path", "modified_at", (F.col("before") + F.col("place")).alias("start"), "mark", F.col("value").cast("string").alias("value"))
    # What is left between two LF may hold lines that end at CR; one CR at the end belongs to the LF.
    body = F.regexp_replace("value", r"\r\z", "")
    parts = F.when(F.contains("value", F.lit("\r")), F.split(body, "\r", -1)).otherwise(F.array("value"))
    cut = lines.select("*", F.posexplode(parts).alias("part", "line"))
    offset = F.col("start") + F.when(F.col("part") > 0, F.octet_length(F.expr("substring_index(value, '\r', part)")) + 1).otherwise(0)
    return cut.withColumn("offset", offset).select(
        "file_path", "modified_at", F.when(F.col("offset") > 0, F.col("offset") + F.col("mark")).otherwise(0).alias("byte_offset"),
        F.when((F.col("offset") == 0) & (F.col("mark") > 0), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
        .alias("line"))


def as_landed_lines(raw: DataFrame) -> DataFrame:
    """Text-source rows (``value`` plus file metadata) in the ``obs_lines`` layout.

    Works on batch and streaming text sources alike.
    """
    meta = F.col("_metadata")
    return raw.select(
        F.xxhash64(meta["file_path"], meta["file_modification_time"]).alias("load_id"),
        meta["file_path"].alias("file_path"),
        F.lit(None).cast("long").alias("byte_offset"),
        F.col("value").alias("line"),
        meta["file_modification_time"].alias("landed_at"),
    )


def write_ordered_lines(df: DataFrame, path: str, order_col: str = "ord",
                        line_col: str = "line", num_files: int | None = None) -> None:
    """Write ``line_col`` as text part files, globally ordered by ``order_col``.

    Rows are range-partitioned on the order key and sorted within each
    partition, so part-00000 holds the first keys and no single task sorts
    everything.  Without ``num_files`` the partition count follows
    ``spark.sql.shuffle.partitions`` and adaptive execution may coalesce it.
    """
    ordered = (df.repartitionByRange(num_files, order_col) if num_files
               else df.repartitionByRange(order_col))
    ordered.sortWithinPartitions(order_col).select(line_col).write.text(path)


def write_unordered_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write lines straight from the scan partitions: no shuffle, no sort."""
    df.select(line_col).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a folder of part files, in column ``value``."""
    return spark.read.text(path)


def write_feature_csv(features: DataFrame, path: str, num_files: int | None = None,
                      order_col: str = "year") -> None:
    """Yearly feature CSV with header ``Year,avgtemp,avgprcp,avgwind``; nulls as NA."""
    out = features.select(
        F.col(order_col).alias(schema.FEATURE_HEADER[0]),
        *[F.col(f"avg_{m.name}").alias(h) for m, h in zip(schema.MEASURES, schema.FEATURE_HEADER[1:])],
    )
    ordered = (out.repartitionByRange(num_files, schema.FEATURE_HEADER[0]) if num_files
               else out.repartitionByRange(schema.FEATURE_HEADER[0]))
    (ordered.sortWithinPartitions(schema.FEATURE_HEADER[0])
     .write.option("header", True).option("nullValue", schema.NULL_TEXT).csv(path))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV files: those of :func:`write_feature_csv`, or legacy ones without a header.

    Spaces and tabs around values are ignored, and ``NA`` reads as null.
    """
    first = spark.read.text(path).where(F.trim("value") != "").first()
    has_header = first is None or not first.value.strip()[:1].isdigit()
    return (spark.read.schema(FEATURE_SCHEMA)
            .option("header", has_header)
            .option("nullValue", schema.NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .option("mode", "FAILFAST")
            .csv(path))


def write_feature_folders(features: DataFrame, path: str, key: str) -> None:
    """Feature CSVs (header, NA for null) in one folder per ``key`` value, years in order.

    The rows are already one per key and year, so gathering each key's rows
    into one task is cheap and leaves one file per folder.
    """
    out = features.select(
        key, F.col("year").alias(schema.FEATURE_HEADER[0]),
        *[F.col(f"avg_{m.name}").alias(h) for m, h in zip(schema.MEASURES, schema.FEATURE_HEADER[1:])],
    )
    (out.repartition(key).sortWithinPartitions(key, schema.FEATURE_HEADER[0])
     .write.partitionBy(key).option("header", True).option("nullValue", schema.NULL_TEXT).csv(path))


def read_feature_folders(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read :func:`write_feature_folders` output; the key comes from the folder names.

    Spark names the folder of an empty key like that of a null one; keys are
    never null, so a null folder value reads back as the empty string.
    """
    with_key = T.StructType(FEATURE_SCHEMA.fields + [T.StructField(key, T.StringType())])
    df = (spark.read.schema(with_key).option("header", True).option("nullValue", schema.NULL_TEXT)
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("mode", "FAILFAST").csv(path))
    return df.select(F.coalesce(F.col(key), F.lit("")).alias(key), "year", "avg_temp", "avg_prcp", "avg_wind")
