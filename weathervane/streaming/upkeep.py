"""Streams that keep what they know in tables: current monthly means, silent stations, overdue files.

Each batch reads what earlier batches stored, and writes a folder of its own
(``batch=N``).  A batch that is run again after a failure reads the same
earlier folders and replaces its own, so nothing is counted or raised twice.
Landings must arrive in the order of ``landed_at``, in batches of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathervane.functions import periods
from weathervane.operators import current, means as means_op
from weathervane.sources import observations, tables
from weathervane.streaming.landings import start_stream

DAY_MICROS = 24 * 3600 * 1_000_000
READINGS = ("station string, date_raw string, temp int, prcp int, wind int, load_id long, landed_at timestamp, "
            "byte_offset long, period string, month int, old_temp int, old_prcp int, old_wind int, year int")
SUMS = "period string, year int, month int, " + ", ".join(f"sum_{m} long, n_{m} long" for m in means_op.MEASURE_NAMES)


def days_later(time: Column, days: int) -> Column:
    """``days`` times 24 hours later, whatever the session time zone."""
    return F.timestamp_micros(F.unix_micros(time) + F.lit(days * DAY_MICROS))


# Folders by batch ------------------------------------------------------------------------

def stored(spark: SparkSession, path: str, schema: str, before: int | None = None, newest_only: bool = False) -> DataFrame:
    """Rows of all batches below ``path``, or of those ``before`` one; with ``newest_only`` those of the last.

    A folder ``upto=N`` stands for all batches to N.
    """
    numbers = lambda prefix: [n for n in (int(name.split("=")[1]) for name in tables.committed_subfolders(spark, path, prefix))
                              if before is None or n < before]
    whole = max(numbers("upto="), default=-1)
    later = sorted(n for n in numbers("batch=") if n > whole)
    if newest_only:
        later = later[-1:]
    names = [field.split()[0] for field in schema.split(", ")]
    read = spark.read.schema(schema).option("basePath", path)
    groups = [[f"{path}/batch={n}" for n in later], [f"{path}/upto={whole}"] if whole >= 0 and not (newest_only and later) else []]
    found = [read.parquet(*paths).select(*names) for paths in groups if paths]
    if not found:
        return spark.createDataFrame([], schema)
    return found[0].union(found[1]) if len(found) > 1 else found[0]


def _store(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = (), name: str = "batch") -> None:
    """Write the folder of a batch; with ``by``, each value's rows lie in few files, however many tasks made them."""
    if by:
        rows = rows.hint("rebalance", *by)
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/{name}={batch_id}")


def _clock(spark: SparkSession, path: str, batch_id: int, landed: DataFrame, column: str = "landed_at") -> Column:
    """The latest landing time of this batch and all before it, kept from batch to batch."""
    earlier = stored(spark, path, "now timestamp", batch_id, newest_only=True)
    _store(landed.select(F.col(column).alias("now")).union(earlier).agg(F.max("now").alias("now")), path, batch_id)
    micros = stored(spark, path, "now timestamp", batch_id + 1, newest_only=True).select(F.unix_micros("now")).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


# Monthly means of current readings --------------------------------------------------------

def current_monthly_means(lines: DataFrame, out_path: str, checkpoint: str, fold_every: int = 50,
                          trigger: dict | None = None) -> StreamingQuery:
    """Monthly sums in which every station-date counts once, with its current reading.

    A batch looks up the stored readings of the station-dates it lands, in
    the years it touches, and adds the difference: the new reading goes into
    its month's sums and counts, the old one comes out.  Landings that change
    nothing add nothing.  After ``fold_every`` batches their folders are
    folded into one, so that look-ups stay short.  Read the table with
    :func:`read_current_monthly_means`.
    """
    readings, sums = f"{out_path}/readings", f"{out_path}/sums"
    precedence = ("landed_at", "load_id", "byte_offset")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = periods.with_period(current.latest_in_batch(observations.parse_observations(batch)), "month").persist()
        years = [r.year for r in landed.select("year").distinct().collect()]  # as many as the calendar has
        known = (stored(spark, readings, READINGS, batch_id).where(F.col("year").isin(years))
                 .join(landed.select(*current.KEY), list(current.KEY), "left_semi"))
        before = current.latest_per_key(known).select(
            *current.KEY, *[F.col(c).alias(f"old_{c}") for c in (*current.READINGS, *precedence)])
        newer = F.col("old_landed_at").isNull() | (
            F.struct(*precedence) > F.struct(*[F.col(f"old_{c}").alias(c) for c in precedence]))
        changed = landed.join(before, list(current.KEY), "left").where(newer)
        names = [f.split()[0] for f in READINGS.split(", ")]
        _store(changed.select(*names), readings, batch_id, ("year",))
        landed.unpersist()

        written = spark.read.schema(READINGS).parquet(f"{readings}/batch={batch_id}")  # what this batch alone changed
        _store(written.groupBy("period", "year", "month").agg(*[
            x for m in current.READINGS for x in (
                (F.coalesce(F.sum(m), F.lit(0)) - F.coalesce(F.sum(f"old_{m}"), F.lit(0))).alias(f"sum_{m}"),
                (F.count(m) - F.count(f"old_{m}")).alias(f"n_{m}"))]).coalesce(1), sums, batch_id)
        if batch_id % fold_every == fold_every - 1:
            newest = current.merge_reduced(stored(spark, readings, READINGS, batch_id + 1))
            empty = [F.lit(None).cast("int").alias(f"old_{m}") for m in current.READINGS]
            _store(periods.with_period(newest, "month").select("*", *empty).select(*names), readings, batch_id, ("year",), "upto")
            _store(_added_up(stored(spark, sums, SUMS, batch_id + 1)).coalesce(1), sums, batch_id, name="upto")

    return start_stream(lines.writeStream.foreachBatch(apply), checkpoint, trigger)


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("period", "year", "month").agg(*means_op.rollup_aggs())


def read_current_monthly_means(spark: SparkSession, out_path: str) -> DataFrame:
    """Sums, counts and means per month as of the last batch."""
    return means_op.with_means(_added_up(stored(spark, f"{out_path}/sums", SUMS)))


# Alerts -------------------------------------------------------------------------------------

def silent_stations(lines: DataFrame, out_path: str, checkpoint: str, days: int = 60,
                    trigger: dict | None = None) -> StreamingQuery:
    """Alert when a station has sent nothing for over ``days`` days after a landing.

    Time is the latest landing of any station, so stations that never send
    again are noticed as the others go on.  What is kept is a row per station:
    its last sending and whether that has raised an alert.  Read the alerts
    with :func:`read_silent_stations`.
    """
    state = f"{out_path}/stations"
    fields = "station string, last_landed_at timestamp, alerted boolean"

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = _clock(batch.sparkSession, f"{out_path}/clock", batch_id, batch)
        sent = (observations.parse_observations(batch).where("landed_at is not null")
                .select("station", F.col("landed_at").alias("last_landed_at"), F.lit(False).alias("alerted")).distinct())
        known = stored(batch.sparkSession, state, fields, batch_id, newest_only=True)
        sendings = known.unionByName(sent).groupBy("station", "last_landed_at").agg(F.max("alerted").alias("alerted"))
        following = F.expr("lead(last_landed_at) over (partition by station order by last_landed_at)")
        alert_at = days_later(F.col("last_landed_at"), days)
        marked = (sendings.withColumn("next", following).withColumn("alert_at", alert_at)
                  .withColumn("silent", F.coalesce(F.coalesce("next", now) > F.col("alert_at"), F.lit(False))).persist())
        _store(marked.where("silent and not alerted").select("station", "last_landed_at", "alert_at"),
               f"{out_path}/alerts", batch_id)
        _store(marked.where("next is null").select("station", "last_landed_at", (F.col("alerted") | F.col("silent")).alias("alerted")),
               state, batch_id)
        marked.unpersist()

    return start_stream(lines.writeStream.foreachBatch(apply), checkpoint, trigger)


def read_silent_stations(spark: SparkSession, out_path: str) -> DataFrame:
    return stored(spark, f"{out_path}/alerts", "station string, last_landed_at timestamp, alert_at timestamp")


OVERDUE = "load_id long, file_path string, sender string, announced_at timestamp, due_at timestamp"


def overdue_files(manifest: DataFrame, lines: DataFrame, out_path: str, checkpoint: str, days: int = 7,
                  trigger: dict | None = None) -> StreamingQuery:
    """Alert when an announced file hasn't landed ``days`` days after its announcement.

    Both streams meet by ``load_id`` in Spark's state store, which keeps each
    file's announcement and first landing, so either stream may run ahead.
    Open announcements are looked at again with each batch, until the file
    lands in time or landings go on past its due time.  Read the alerts with
    :func:`read_overdue_files`.
    """
    told = manifest.select("load_id", F.struct(F.col("landed_at").alias("announced_at"), "file_path", "sender").alias("told"),
                           F.lit(None).cast("timestamp").alias("landed_at"))
    landed = lines.select("load_id", F.lit(None).cast(told.schema["told"].dataType).alias("told"), "landed_at")
    files = told.unionByName(landed).groupBy("load_id").agg(
        F.min("told").alias("told"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    waiting = OVERDUE + ", first_landed timestamp"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written first, so that the state is read once and the steps below see the same rows.
        _store(batch.select("load_id", "told.*", "first_landed", "last_landed"), f"{out_path}/changed", batch_id)
        batch = spark.read.parquet(f"{out_path}/changed/batch={batch_id}")
        now = _clock(spark, f"{out_path}/clock", batch_id, batch, "last_landed")
        changed = batch.where("announced_at is not null").select(
            "load_id", "file_path", "sender", "announced_at", days_later(F.col("announced_at"), days).alias("due_at"),
            "first_landed")
        raised = stored(spark, f"{out_path}/alerts", OVERDUE, batch_id)
        open_ = (stored(spark, f"{out_path}/open", waiting, batch_id, newest_only=True)
                 .join(changed, "load_id", "left_anti").unionByName(changed)
                 .where("first_landed is null or first_landed > due_at").join(raised, "load_id", "left_anti")
                 .withColumn("overdue", F.coalesce(F.col("due_at") < now, F.lit(False))).persist())
        _store(open_.where("overdue").drop("overdue", "first_landed"), f"{out_path}/alerts", batch_id)
        _store(open_.where("not overdue").drop("overdue"), f"{out_path}/open", batch_id)
        open_.unpersist()

    return start_stream(files.writeStream.outputMode("update").foreachBatch(apply), checkpoint, trigger)


def read_overdue_files(spark: SparkSession, out_path: str) -> DataFrame:
    return stored(spark, f"{out_path}/alerts", OVERDUE)
