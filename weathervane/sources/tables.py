"""Readers for the landing tables and the shared output location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OBS_LINES = "obs_lines"
STATIONS = "stations"
FILE_MANIFEST = "file_manifest"
FEATURE_LINES = "feature_lines"

# Columns each job needs; selecting them up front lets the Parquet reader
# skip the rest.
OBS_LINE_COLUMNS = ("load_id", "file_path", "byte_offset", "line", "landed_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landing table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBS_LINES).select(*OBS_LINE_COLUMNS)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILE_MANIFEST)


def read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_LINES).select("file_path", "line_no", "line")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs and lineage cuts below it, never to a
    machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists, for jobs that write several folders below it."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"{path} exists already")


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of ``path``'s subfolders starting with ``prefix`` whose write committed.

    A folder counts once Spark's commit wrote its ``_SUCCESS`` marker, so a
    write that failed halfway is never read.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            if fs.exists(marker):
                names.append(child.getName())
    return sorted(names)
