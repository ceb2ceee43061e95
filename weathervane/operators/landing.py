"""Landing quality: lines against the uploaders' log, rejects and delays.

A landed line is identified by ``(load_id, byte_offset)``; a load read
twice repeats rows with the same identity, which these checks count once.
Line-level work is reduced per load before any join with the manifest, so
joins see one row per landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathervane import schema
from weathervane.operators.climate import calendar_date, utc_date
from weathervane.sources import observations

def distinct_lines(lines: DataFrame, with_status: bool = True) -> DataFrame:
    """Each (load_id, byte_offset) once, with its UTF-8 size and, optionally, status.

    Only narrow columns are shuffled for the de-duplication: the line text
    is classified and measured first, on the scan side.
    """
    narrow = observations.classify_lines(lines) if with_status else lines
    cols = ["load_id", "byte_offset", (F.octet_length("line") + 1).alias("n_bytes")]
    if with_status:
        cols.append("status")
    # Copies of a line are identical, so every column is part of the
    # de-duplication key: a hash aggregate with no string buffers.
    return narrow.select(*cols).distinct()


def load_attributes(lines: DataFrame) -> DataFrame:
    """Path and landing time of each load.

    Both are the same on every line of a load, so they are grouping keys of
    a hash aggregate (one partial row per load and task) rather than
    aggregated strings, which would need a sort of every line.
    """
    per_load = lines.groupBy("load_id", "file_path", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    # max_by keeps the optimizer from merging the two steps back into one
    # sort-based aggregate over every line (plain max ignores duplicates).
    return per_load.groupBy("load_id").agg(
        F.max_by("file_path", "_n").alias("file_path"), F.max_by("landed_at", "_n").alias("landed_at"))


def manifest_landings(manifest: DataFrame) -> DataFrame:
    """One manifest row per load_id; a load logged twice is logged identically."""
    return manifest.distinct()


def manifest_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each landing against its log entry: unlisted, missing, short, long or ok."""
    landed = distinct_lines(lines, with_status=False).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines_landed"),
        F.sum("n_bytes").cast("long").alias("bytes_landed"),
    ).join(load_attributes(lines).select("load_id", F.col("file_path").alias("landed_path")), "load_id")
    logged = manifest_landings(manifest).select(
        "load_id", F.col("file_path").alias("logged_path"), "declared_lines", "declared_bytes",
        F.lit(True).alias("_listed"))
    j = landed.join(logged, "load_id", "full_outer")
    lines_landed = F.coalesce(F.col("lines_landed"), F.lit(0).cast("long"))
    bytes_landed = F.coalesce(F.col("bytes_landed"), F.lit(0).cast("long"))
    dl, db = F.col("declared_lines"), F.col("declared_bytes")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(lines_landed == 0, F.lit("missing"))
        .when((dl > lines_landed) | (db > bytes_landed), F.lit("short"))
        .when((dl < lines_landed) | (db < bytes_landed), F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "load_id",
        F.coalesce("logged_path", "landed_path").alias("file_path"),
        lines_landed.alias("lines_landed"),
        bytes_landed.alias("bytes_landed"),
        dl.alias("declared_lines"),
        db.alias("declared_bytes"),
        status.alias("status"),
    )


def file_quality_summary(lines: DataFrame) -> DataFrame:
    """Per landing: distinct lines, data rows, skipped lines and rejects by reason."""
    s = F.col("status")
    counts = distinct_lines(lines).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(s == schema.STATUS_DATA).alias("n_data"),
        F.count_if(s == schema.STATUS_SKIPPED).alias("n_skipped"),
        *[F.count_if(s == r).alias(f"n_{r}") for r in observations.REJECT_REASONS],
    )
    return counts.join(load_attributes(lines), "load_id").select(
        "load_id", "file_path", "landed_at", "n_lines", "n_data", "n_skipped",
        *[f"n_{r}" for r in observations.REJECT_REASONS])


def reject_rate_by_sender(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines and rejects per uploader; unlisted loads and unknown senders form one null group."""
    per_load = distinct_lines(lines).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status").isin(*observations.REJECT_REASONS)).alias("n_rejects"),
    )
    senders = manifest_landings(manifest).select("load_id", "sender")
    per_sender = per_load.join(senders, "load_id", "left").groupBy("sender").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_rejects").cast("long").alias("n_rejects"),
    )
    return per_sender.withColumn("reject_rate", F.col("n_rejects") / F.col("n_lines"))


def landing_delays(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per logged load: kind and whole days from its latest observed day to landing (UTC)."""
    latest = (obs.select("load_id", calendar_date(F.col("date_raw")).alias("d"))
              .filter(F.col("d").isNotNull())
              .groupBy("load_id").agg(F.max("d").alias("latest_day")))
    logged = manifest_landings(manifest).select("load_id", "kind", "landed_at")
    return latest.join(logged, "load_id", "inner").select(
        "load_id", "kind",
        F.datediff(utc_date(F.col("landed_at")), F.col("latest_day")).alias("delay_days"))


def landing_delay_by_kind(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landing delay statistics per landing kind."""
    return landing_delays(obs, manifest).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("delay_days").alias("min_delay"),
        F.max("delay_days").alias("max_delay"),
        F.avg("delay_days").alias("mean_delay"),
    )


def unknown_station_lines(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Reporting stations absent from the registry, with rows and date range.

    The anti-join with the registry (one row per station, small enough for
    Spark to broadcast by its measured size) runs on the scan side, so only
    the few unregistered stations' rows reach the aggregate.
    """
    unknown = obs.select("station", "date_raw").join(stations.select("station"), "station", "left_anti")
    return unknown.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date_raw").alias("first_date_raw"),
        F.max("date_raw").alias("last_date_raw"),
    )


def station_registry_check(stations: DataFrame) -> DataFrame:
    """Registry rows with problems, listed in a fixed order."""
    lat, lon, elev = F.col("latitude"), F.col("longitude"), F.col("elevation_m")
    checks = [
        ("no_coordinates", lat.isNull() | lon.isNull()),
        ("bad_latitude", (lat < -90) | (lat > 90)),
        ("bad_longitude", (lon < -180) | (lon > 180)),
        ("no_elevation", elev.isNull()),
        ("sentinel_elevation", elev == -999.9),
        ("closed_before_opened", F.col("closed") < F.col("opened")),
        ("no_country", F.col("country").isNull() | (F.trim(F.col("country")) == "")),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull())
    return (stations.select("station", problems.alias("problems"))
            .filter(F.size("problems") > 0))


def station_activity_span(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Observed reporting span of registered stations against opening and closing."""
    span = (obs.select("station", calendar_date(F.col("date_raw")).alias("d"))
            .filter(F.col("d").isNotNull())
            .groupBy("station").agg(F.min("d").alias("first_obs"), F.max("d").alias("last_obs")))
    j = span.join(stations.select("station", "opened", "closed"), "station", "inner")
    outside = (F.col("first_obs") < F.col("opened")) | (
        F.col("closed").isNotNull() & (F.col("last_obs") > F.last_day("closed")))
    return j.select("station", "first_obs", "last_obs", "opened", "closed",
                    F.coalesce(outside, F.lit(False)).alias("outside"))
