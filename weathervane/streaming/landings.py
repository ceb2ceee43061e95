"""Continuous jobs over observation files as they land.

Landed lines arrive as files (columns of ``obs_lines``) in a landing folder;
Structured Streaming picks up new files in arrival order.  Every job keeps
its progress in a checkpoint folder, so it can be stopped at any point and
restarted with the same checkpoint: source offsets, running aggregates (in
Spark's state store) and sink commits resume without losing or repeating a
landing.

Sinks are either Spark's file sink (exactly-once through its commit log),
or ``foreachBatch`` writers whose output for batch ``N`` goes to partition
``batch_id=N`` with dynamic partition overwrite, so a batch replayed after a
failure replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weathervane.functions import periods, text
from weathervane.operators import current as current_op
from weathervane.operators import means as means_op
from weathervane.operators import trends as trends_op
from weathervane.operators.climate import calendar_date, utc_date
from weathervane.sources import files, observations, tables

LINE_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

BATCH_COL = "batch_id"


def landed_lines(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed lines; files are taken oldest first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def landed_text_files(spark: SparkSession, landing_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming landed lines read from raw text files, one landing per file.

    Same layout as :func:`landed_lines`; ``byte_offset`` is null because the
    text source does not report line offsets.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return files.as_landed_lines(reader.text(landing_path))


def start_stream(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``; by default it ends when it has read all there is."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch_id``, replacing a replay."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def _foreach(out_path: str, transform: Callable[[DataFrame], DataFrame]):
    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(transform(batch), out_path, batch_id)
    return run


# Ingest ---------------------------------------------------------------------------------

def ingest_observations(lines: DataFrame, table_path: str, quarantine_path: str,
                        checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append parsed observations (partitioned by year) and rejects to two tables, exactly once.

    Two file-sink queries share the source; each has its own checkpoint.
    """
    obs = observations.parse_observations(lines).withColumn(
        "year", periods.year_key(F.col("date_raw")).cast("int"))
    rejects = observations.observation_rejects(lines)
    q1 = start_stream(obs.writeStream.format("parquet").outputMode("append").partitionBy("year")
                .option("path", table_path), f"{checkpoint}/observations", trigger)
    q2 = start_stream(rejects.writeStream.format("parquet").outputMode("append").option("path", quarantine_path),
                f"{checkpoint}/quarantine", trigger)
    return [q1, q2]


def late_arrival_alerts(lines: DataFrame, out_path: str, checkpoint: str, max_days: int = 60,
                        trigger: dict | None = None) -> StreamingQuery:
    """Alert rows for observations landing more than ``max_days`` after their day."""
    obs = observations.parse_observations(lines)
    delay = F.datediff(utc_date(F.col("landed_at")), calendar_date(F.col("date_raw")))
    alerts = (obs.withColumn("delay_days", delay)
              .filter(F.col("delay_days") > max_days)
              .select("load_id", "byte_offset", "station", "date_raw", "landed_at", "delay_days"))
    return start_stream(alerts.writeStream.format("parquet").outputMode("append").option("path", out_path),
                  checkpoint, trigger)


# Running aggregates in the state store --------------------------------------------------

def yearly_means(lines: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Yearly sums and counts kept in the state store; each batch writes a snapshot."""
    obs = periods.with_period(observations.parse_observations(lines), "year")
    sums = obs.groupBy("period", "year").agg(*means_op.sum_count_aggs())
    snapshot = _foreach(out_path, lambda b: means_op.with_means(b))
    return start_stream(sums.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint, trigger)


def yearly_report(lines: DataFrame, out_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """The yearly report, re-rendered after every batch from the running yearly sums.

    The state holds one row per year, so each batch relabels the changed
    years and their successors by recomputing the per-year chain.
    """
    obs = periods.with_period(observations.parse_observations(lines), "year")
    sums = obs.groupBy("period", "year").agg(*means_op.sum_count_aggs())

    def render(batch: DataFrame) -> DataFrame:
        m = means_op.with_means(batch).withColumn("ord", F.col("year"))
        r = trends_op.with_trends(m, "year").withColumn("line", text.report_line())
        return r.select("period", "avg_temp", "avg_prcp", "avg_wind",
                        "temp_trend", "prcp_trend", "wind_trend", "line")

    return start_stream(sums.writeStream.outputMode("complete").foreachBatch(_foreach(out_path, render)),
                  checkpoint, trigger)


def station_monthly_means(lines: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-station monthly sums in the state store; each batch writes the months it touched.

    Late files for old months simply update those months' state; nothing is
    dropped.  Read the current table with :func:`read_latest_per_key`.
    """
    obs = periods.with_period(observations.parse_observations(lines), "month")
    sums = obs.groupBy("station", "period").agg(*means_op.sum_count_aggs())
    updates = _foreach(out_path, lambda b: means_op.with_means(b))
    return start_stream(sums.writeStream.outputMode("update").foreachBatch(updates), checkpoint, trigger)


def current_observations(lines: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Each batch's winning reading per station-date, merged on read by precedence.

    The winner is a maximum over (landed_at, load_id, byte_offset), so the
    merge is order-free and re-applying a batch changes nothing.  Read the
    table with :func:`read_current`.
    """
    def best(batch: DataFrame) -> DataFrame:
        return current_op.merge_reduced(observations.parse_observations(batch))

    return start_stream(lines.writeStream.foreachBatch(_foreach(out_path, best)), checkpoint, trigger)


def watermarked_monthly_means(lines: DataFrame, out_path: str, checkpoint: str,
                              allowance: str = "62 days", trigger: dict | None = None) -> StreamingQuery:
    """Network monthly means by observation month, final once the watermark passes.

    The event time is the observed month.  A month is emitted once months
    more than ``allowance`` later have been seen; rows for months already
    behind the watermark are dropped as too late.  As everywhere in
    Structured Streaming, rows are judged late against the watermark of the
    previous micro-batch, so lateness takes effect one batch after the
    watermark moves.  Rows dated more than a day after they landed are left
    out: one of them would close every month before it.
    """
    obs = observations.parse_observations(lines)
    day = calendar_date(F.col("date_raw"))
    # A date after its own landing is a typing error; it must not move the watermark.
    timed = (obs.filter(day.isNotNull() & (day <= F.date_add(F.to_date("landed_at"), 1)))
             .withColumn("month_start", F.date_trunc("MONTH", day.cast("timestamp")))
             .withWatermark("month_start", allowance))
    sums = timed.groupBy("month_start").agg(*means_op.sum_count_aggs())
    out = means_op.with_means(sums).select(
        F.date_format("month_start", "yyyyMM").alias("period"), "month_start",
        *[f"{p}_{m}" for m in means_op.MEASURE_NAMES for p in ("sum", "n", "avg")])
    return start_stream(out.writeStream.format("parquet").outputMode("append").option("path", out_path),
                  checkpoint, trigger)


# Readers and compaction ----------------------------------------------------------------------
#
# Update-mode outputs are batch deltas; a reader merges the newest committed
# snapshot (``<snapshots>/upto=N``) with the deltas of later batches, and
# :func:`compact` folds the deltas into a new snapshot so reads stay bounded.

def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch snapshot written by a complete-mode job."""
    df = spark.read.parquet(path)
    latest = df.agg(F.max(BATCH_COL)).first()[0]
    return df.filter(F.col(BATCH_COL) == latest).drop(BATCH_COL)


def _snapshot_and_deltas(spark: SparkSession, deltas_path: str, snapshots_path: str | None):
    upto, snapshot = -1, None
    if snapshots_path:
        done = tables.committed_subfolders(spark, snapshots_path, "upto=")
        if done:
            latest = max(done, key=lambda name: int(name.split("=", 1)[1]))
            upto = int(latest.split("=", 1)[1])
            snapshot = spark.read.parquet(f"{snapshots_path}/{latest}")
    deltas = spark.read.parquet(deltas_path).filter(F.col(BATCH_COL) > upto)
    return snapshot, deltas


def _merged(spark: SparkSession, deltas_path: str, snapshots_path: str | None,
            merge: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    snapshot, deltas = _snapshot_and_deltas(spark, deltas_path, snapshots_path)
    if snapshot is not None and deltas.isEmpty():
        return snapshot, deltas  # merged when it was written
    rows = deltas if snapshot is None else snapshot.unionByName(deltas.select(*snapshot.columns))
    return merge(rows), deltas


def compact(spark: SparkSession, deltas_path: str, snapshots_path: str,
            merge: Callable[[DataFrame], DataFrame]) -> int:
    """Fold deltas into a new snapshot ``upto=<last batch>``; returns that batch id.

    A new snapshot never overwrites an older one; readers use the newest
    committed one.
    """
    merged, deltas = _merged(spark, deltas_path, snapshots_path, merge)
    upto = deltas.agg(F.max(BATCH_COL)).first()[0]
    if upto is None:
        done = tables.committed_subfolders(spark, snapshots_path, "upto=")
        return max((int(n.split("=", 1)[1]) for n in done), default=-1)
    # Deltas begin after the newest committed snapshot, so a folder of this name is a write that failed.
    merged.write.mode("overwrite").parquet(f"{snapshots_path}/upto={upto}")
    return int(upto)


def _latest_by_batch(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    def merge(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in key and c != BATCH_COL]
        latest = rows.groupBy(*key).agg(
            F.max_by(F.struct(*cols, BATCH_COL), F.col(BATCH_COL)).alias("r"))
        return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in (*cols, BATCH_COL)])
    return merge


def _current_merge(rows: DataFrame) -> DataFrame:
    return current_op.merge_reduced(rows.select(*current_op.VERSION_COLUMNS))


def read_latest_per_key(spark: SparkSession, path: str, key: list[str],
                        snapshots_path: str | None = None) -> DataFrame:
    """For update-mode output: each key's row from its latest batch."""
    merged, _ = _merged(spark, path, snapshots_path, _latest_by_batch(key))
    return merged.drop(BATCH_COL)


def compact_latest_per_key(spark: SparkSession, path: str, snapshots_path: str, key: list[str]) -> int:
    """Snapshot the update-mode output of :func:`station_monthly_means` and similar jobs."""
    return compact(spark, path, snapshots_path, _latest_by_batch(key))


def read_current(spark: SparkSession, deltas_path: str, snapshots_path: str | None = None) -> DataFrame:
    """Current reading per station-date: the newest snapshot merged with later batch deltas."""
    merged, _ = _merged(spark, deltas_path, snapshots_path, _current_merge)
    return merged.select(*current_op.CURRENT_COLUMNS)


def compact_current(spark: SparkSession, deltas_path: str, snapshots_path: str) -> int:
    """Snapshot the current readings so later reads merge only newer deltas."""
    return compact(spark, deltas_path, snapshots_path, _current_merge)
