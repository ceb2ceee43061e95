"""Batch loads of landed lines into one table of observations and rejects.

Rows are stored by kind (observations, or quarantined rejects), by batch (the
UTC year in which they landed) and by the year they describe, all in one write
that parses each line once.  A load replaces only the folders that it writes
itself: later landings keep what earlier batches brought, also for the same
year, and a batch that is loaded again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane import schema
from weathervane.functions import periods
from weathervane.plans import sql_parts
from weathervane.sources import files, observations, tables


REPLAYED_BATCH = 2000  # the batch that the replay job loads a second time
KIND, BATCH, YEAR = "kind", "batch", "year"
OBSERVATION, REJECT = "observation", "reject"
OBSERVATION_COLUMNS = ("load_id", "file_path", "byte_offset", "landed_at", "station", "date_raw",
                       *(m.name for m in schema.MEASURES), YEAR)
LOADED = (
    "load_id long, file_path string, byte_offset long, landed_at timestamp, station string, date_raw string, "
    + ", ".join(f"{m.name} int" for m in schema.MEASURES)
    + f", line string, reason string, {KIND} string, {BATCH} int, {YEAR} int")


def landing_batch(landed_at: Column) -> Column:
    """The load batch of a landing: its UTC year."""
    return F.year(F.to_utc_timestamp(landed_at, F.current_timezone()))


def load_landings(lines: DataFrame, path: str) -> None:
    """Write the observations and rejects of ``lines``, replacing what the same batches wrote before.

    The rows are dealt out by folder first, so a folder gets few files of even
    size; adaptive execution splits a large one.
    """
    classified = observations.classify_lines(lines)
    is_data = F.col("status") == schema.STATUS_DATA
    only_data = lambda column: F.when(is_data, column)
    rows = (classified.where(is_data | F.col("status").isin(*observations.REJECT_REASONS))
            .select("load_id", "file_path", "byte_offset", "landed_at",
                    only_data(F.col("station")).alias("station"), only_data(F.col("date_raw")).alias("date_raw"),
                    *[only_data(observations.mask_missing(F.col(f"{m.name}_token"))).alias(m.name)
                      for m in schema.MEASURES],
                    F.when(~is_data, F.col("line")).alias("line"), F.when(~is_data, F.col("status")).alias("reason"),
                    F.when(is_data, OBSERVATION).otherwise(REJECT).alias(KIND),
                    landing_batch(F.col("landed_at")).alias(BATCH),
                    only_data(periods.year_key(F.col("date_raw")).cast("int")).alias(YEAR)))
    (rows.hint("rebalance", KIND, BATCH, YEAR).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(KIND, BATCH, YEAR).parquet(path))


def _loaded(spark: SparkSession, path: str, kind: str) -> DataFrame:
    # The schema is given, since a load without any row leaves no file to infer it from.
    return spark.read.schema(LOADED).parquet(path).where(F.col(KIND) == kind)


def loaded_observations(spark: SparkSession, path: str) -> DataFrame:
    """The observations that loads into ``path`` hold now."""
    return _loaded(spark, path, OBSERVATION).select(*OBSERVATION_COLUMNS)


def loaded_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines that loads into ``path`` hold now, with their reasons."""
    return _loaded(spark, path, REJECT).select("load_id", "file_path", "byte_offset", "line", "reason")


def loaded_rows_by_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows per batch and year; rejects count under a null year."""
    return (spark.read.schema(LOADED).parquet(path).groupBy(BATCH, KIND, YEAR)
            .agg(F.count(F.lit(1)).alias("n_rows")).select(BATCH, YEAR, "n_rows"))


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines, quarantined below the shared folder and read back."""
    path = tables.fresh_output(spark, "quarantine")
    rejects = observations.observation_rejects(tables.read_obs_lines(spark, data_dir))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select(
        "load_id", "file_path", "byte_offset", "line", "reason")


def load_observations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``obs_lines`` into a fresh table below the shared folder and read it back."""
    path = tables.fresh_output(spark, "observations_load")
    load_landings(tables.read_obs_lines(spark, data_dir), path)
    return loaded_observations(spark, path)


def landing_batches_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into one table, replay one of them, and count what each batch holds."""
    path = tables.fresh_output(spark, "landing_batches")
    lines = tables.read_obs_lines(spark, data_dir)
    load_landings(lines, path)
    load_landings(lines.where(landing_batch(F.col("landed_at")) == REPLAYED_BATCH), path)
    return loaded_rows_by_batch(spark, path)


def text_line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``file_year=...`` folders, with its byte position in its file."""
    year = F.regexp_extract("file_path", "/file_year=([0-9]+)/", 1).cast("int")
    return files.read_lines_with_offsets(spark, folder).select(year.alias("file_year"), "byte_offset", "line")


# Reference SQL (DuckDB): the rows the loaded table holds.
LOAD_OBSERVATIONS_TABLE_SQL = sql_parts.OBSERVATIONS_CTE + """
SELECT load_id, file_path, byte_offset, landed_at, station, date_raw, temp, prcp, wind,
       CAST(substr(date_raw, 1, 4) AS INTEGER) AS year
FROM obs"""

OBSERVATION_REJECTS_SQL = sql_parts.OBSERVATIONS_CTE + """
SELECT load_id, file_path, byte_offset, line, status AS reason FROM classified
WHERE status IN ('short_record', 'short_date', 'bad_measure')"""


LANDING_BATCHES_LOAD_SQL = sql_parts.OBSERVATIONS_CTE + """
SELECT CAST(year(landed_at) AS INTEGER) AS batch,
       CASE WHEN status = 'data' THEN CAST(substr(date_raw, 1, 4) AS INTEGER) END AS year, count(*) AS n_rows
FROM classified WHERE status <> 'skipped' GROUP BY ALL"""
