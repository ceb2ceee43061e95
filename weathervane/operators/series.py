"""Station series: level shifts, rank trends, decomposition, similar courses and nearby readings.

Readings are reduced to one row per station and day, month or year first.
Solvers then get one station's series per task group, bounded by the calendar;
stations meet only through :func:`anomalies.neighbours` or a grid, never all
with all.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathervane.functions import series
from weathervane.operators import anomalies, climate, means as means_op

for _module in (series, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)  # workers need no copy of this package

RISE_OR_FALL = 1.96  # two-sided 5 % of the normal distribution


def month_period(ord_: Column) -> Column:
    """``yyyyMM`` of a count of months from year 0."""
    return F.format_string("%04d%02d", F.floor(ord_ / 12), ord_ % 12 + 1)


# Level shifts against neighbours ----------------------------------------------------------

def neighbour_differences(means: DataFrame, stations: DataFrame, max_km: float = 1200.0) -> DataFrame:
    """Each station's monthly anomaly minus the mean anomaly of its neighbours in the month.

    ``means`` come from :func:`anomalies.month_means`; months without a
    neighbour's anomaly are left out.
    """
    normal = F.avg("mean").over(Window.partitionBy("station", "month"))
    own = means.select("station", "ord", (F.col("mean") - normal).alias("anomaly"))
    around = (anomalies.neighbours(stations, max_km)
              .join(own.withColumnRenamed("station", "neighbour"), "neighbour")
              .groupBy("station", "ord").agg(F.avg("anomaly").alias("around")))
    return own.join(around, ["station", "ord"]).select(
        "station", "ord", (F.col("anomaly") - F.col("around")).alias("difference"))


def break_points(differences: DataFrame) -> DataFrame:
    """Segments of constant level in each station's differences, with the jump from one to the next."""
    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ord")
        starts = series.level_shifts(rows["difference"].to_numpy())
        ends = [*starts[1:], len(rows)]
        months, values = rows["ord"].to_numpy(), rows["difference"].to_numpy()
        level = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "station": rows["station"].iloc[0], "segment": np.arange(1, len(starts) + 1, dtype=np.int32),
            "first": months[starts], "last": months[np.array(ends) - 1], "n_months": np.subtract(ends, starts),
            "mean_difference": level, "jump": [None, *np.diff(level)]})

    found = differences.groupBy("station").applyInPandas(
        segments, "station string, segment int, first long, last long, n_months long, mean_difference double, jump double")
    return found.select("station", "segment", month_period(F.col("first")).alias("first_period"),
                        month_period(F.col("last")).alias("last_period"), "n_months", "mean_difference", "jump")


def levelled(means: DataFrame, segments: DataFrame) -> DataFrame:
    """Month means brought to the level of their station's latest segment; ``shifted`` marks those of earlier ones.

    A month belongs to the latest segment that begins by then, or to the first.
    """
    begins = F.sort_array(F.collect_list(F.struct("first_period", "mean_difference")))  # at most one per month
    levels = segments.groupBy("station").agg(begins.alias("segments"))
    begun = F.filter("segments", lambda s: s.first_period <= month_period(F.col("ord")))
    joined = means.join(levels, "station", "left").withColumn("place", F.greatest(F.size(begun), F.lit(1)))
    level = lambda place: F.get("segments", place - 1)["mean_difference"]
    shift = F.when(F.col("segments").isNotNull(), level(F.size("segments")) - level(F.col("place")))
    return joined.select(
        *[c for c in means.columns if c != "mean"], (F.col("mean") + F.coalesce(shift, F.lit(0.0))).alias("mean"),
        F.coalesce(F.col("place") < F.size("segments"), F.lit(False)).alias("shifted"))


def homogenised_anomalies(means: DataFrame, segments: DataFrame) -> DataFrame:
    """The network's yearly anomaly from levelled month means, beside the one from raw means.

    ``n_levelled`` counts the stations of which a month mean with a normal was moved in the year.
    """
    level = levelled(means, segments)
    in_base = F.col("year").between(climate.BASE_FIRST_YEAR, climate.BASE_LAST_YEAR)
    has_normal = F.max(in_base).over(Window.partitionBy("station", "month"))
    moved = (level.withColumn("has_normal", has_normal).where("shifted and has_normal")
             .select("station", "year").distinct().groupBy("year").agg(F.count("station").alias("n_levelled")))
    raw = anomalies.network_anomalies(means).select("year", F.col("anomaly").alias("raw_anomaly"))
    return (anomalies.network_anomalies(level).select("year", "anomaly").join(raw, "year").join(moved, "year", "left")
            .select("year", "anomaly", "raw_anomaly", F.coalesce("n_levelled", F.lit(0)).alias("n_levelled")))


# Trends by rank and by season --------------------------------------------------------------

def rank_trends(obs: DataFrame, min_years: int = 10) -> DataFrame:
    """Mann-Kendall test and median slope of each station's yearly means, per measure."""
    yearly = means_op.period_means(obs, "year", by=["station"])
    long = yearly.select("station", "year", F.explode(F.create_map(*[
        x for m in means_op.MEASURE_NAMES for x in (F.lit(m), F.col(f"avg_{m}"))])).alias("measure", "mean")).dropna()

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        n = len(rows)
        if n < min_years:
            return pd.DataFrame()
        years, values = rows["year"].to_numpy(), rows["mean"].to_numpy()
        a, b = np.triu_indices(n, 1)
        change = values[b] - values[a]
        s = int(np.sign(change).sum())
        ties = np.unique(values, return_counts=True)[1]
        variance = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
        z = (s - np.sign(s)) / math.sqrt(variance) if s else 0.0
        return pd.DataFrame({
            "station": rows["station"].iloc[0], "measure": rows["measure"].iloc[0], "n_years": [n], "s": [s], "z": [z],
            "slope": [np.median(change / (years[b] - years[a]))],
            "trend": ["rising" if z > RISE_OR_FALL else "falling" if z < -RISE_OR_FALL else "none"]})

    return long.groupBy("station", "measure").applyInPandas(
        test, "station string, measure string, n_years long, s long, z double, slope double, trend string")


def decomposition(means: DataFrame, min_months: int = 24) -> DataFrame:
    """Month means as the sum of a local linear trend, a season and the rest."""
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < min_months:
            return pd.DataFrame()
        rows = rows.sort_values("ord")
        value = rows["mean"].to_numpy()
        trend, season = series.trend_and_season(rows["ord"].to_numpy(), value)
        return pd.DataFrame({"station": rows["station"], "ord": rows["ord"], "value": value, "trend": trend,
                             "season": season, "rest": value - trend - season})

    parts = means.select("station", F.col("ord").cast("long").alias("ord"), "mean").groupBy("station").applyInPandas(
        split, "station string, ord long, value double, trend double, season double, rest double")
    return parts.select("station", month_period(F.col("ord")).alias("period"), "value", "trend", "season", "rest")


# Similar courses ---------------------------------------------------------------------------

def similar_courses(means: DataFrame, max_distance: float = 20.0) -> DataFrame:
    """All pairs of stations whose twelve monthly normals differ by at most ``max_distance`` (root mean square).

    The mean of a course and the strength of its yearly wave (as cosine and
    sine) are lengths along three directions at right angles, so none of them
    differs by more than the whole distance.  Stations are put into cubes of
    that width, and only those in touching cubes are compared; no similar
    pair is missed.
    """
    normals = means.groupBy("station", "month").agg(F.avg("mean").alias("normal"))
    courses = (normals.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("month", "normal"))).alias("course"))
               .where(F.size("course") == 12).select("station", F.col("course.normal").alias("course")))
    # Each direction has length 1 when twelve squares are averaged.
    waves = ([1.0] * 12, [math.sqrt(2) * math.cos(math.pi * m / 6) for m in range(12)],
             [math.sqrt(2) * math.sin(math.pi * m / 6) for m in range(12)])
    along = lambda wave: sum((F.get("course", F.lit(m)) * w for m, w in enumerate(wave)), F.lit(0.0)) / 12
    cube = [F.floor(along(w) / (max_distance * (1 + 1e-9))) for w in waves]
    placed = courses.select("station", "course", *[c.alias(n) for c, n in zip(cube, "xyz")])
    touching = F.array(*[F.struct(*[(F.col(n) + step).alias(n) for n, step in zip("xyz", steps)])
                         for steps in itertools.product((-1, 0, 1), repeat=3)])
    here = placed.select(F.col("station").alias("station_a"), F.col("course").alias("a"), F.explode(touching).alias("cube"))
    there = placed.select(F.col("station").alias("station_b"), F.col("course").alias("b"), F.struct(*"xyz").alias("cube"))
    squares = F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)
    return (here.join(there, "cube").where("station_a < station_b")
            .select("station_a", "station_b", F.sqrt(squares / 12).alias("distance"))
            .where(F.col("distance") <= max_distance))


# Last known readings nearby -----------------------------------------------------------------

def nearby_readings(current: DataFrame, stations: DataFrame, max_km: float = 1200.0) -> DataFrame:
    """Each missing temperature with the newest known one of a neighbour, on the same day or before.

    Of one day the nearest station wins, then the first by name, then its last
    reading.  The newest known day of a station is looked up once per station
    and day: days asked for are put among the known ones and take the last
    known before them, so no range is joined.
    """
    dated = current.select("station", "date_raw", "temp", climate.calendar_date(F.col("date_raw")).alias("day")).where(
        "day is not null")
    missing = dated.where("temp is null").select("station", "date_raw", "day")
    known = dated.where("temp is not null").groupBy("station", "day").agg(
        F.max(F.struct("date_raw", "temp")).alias("reading"))
    pairs = anomalies.neighbour_distances(stations, max_km)
    asked = (missing.select("station", "day").distinct().join(pairs, "station")
             .select(F.col("neighbour").alias("station"), "day").distinct())
    until_then = Window.partitionBy("station").orderBy("day", F.col("reading").isNull())
    newest = F.last(F.when(F.col("reading").isNotNull(), F.struct("day", "reading")), ignorenulls=True).over(until_then)
    answers = (known.select("station", "day", "reading", F.lit(False).alias("asked"))
               .unionByName(asked.select("station", "day", F.lit(None).cast(known.schema["reading"].dataType).alias("reading"),
                                         F.lit(True).alias("asked")))
               .withColumn("source", newest).where("asked and source is not null")
               .select(F.col("station").alias("neighbour"), "day", "source"))
    best = F.min(F.struct(F.datediff("day", "source.day").alias("age_days"), "km", "neighbour", "source.reading"))
    found = (missing.select("station", "day").distinct().join(pairs, "station").join(answers, ["neighbour", "day"])
             .groupBy("station", "day").agg(best.alias("best")))
    return missing.join(found, ["station", "day"], "left").select(
        "station", "date_raw", F.col("best.neighbour").alias("source_station"),
        F.col("best.reading.date_raw").alias("source_date_raw"), F.col("best.reading.temp").alias("temp"),
        F.col("best.km").alias("distance_km"), F.col("best.age_days").alias("age_days"))


# Records and totals --------------------------------------------------------------------------

def temperature_records(current: DataFrame) -> DataFrame:
    """Per year, day means above (or below) all earlier ones of their station and calendar day."""
    days = anomalies.day_means(current)
    earlier = (Window.partitionBy("station", F.month("day"), F.dayofmonth("day")).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    compared = days.select(F.year("day").alias("year"), "mean", F.max("mean").over(earlier).alias("highest"),
                           F.min("mean").over(earlier).alias("lowest"))
    return compared.groupBy("year").agg(
        F.count("highest").alias("n_compared"), F.count_if(F.col("mean") > F.col("highest")).alias("n_high"),
        F.count_if(F.col("mean") < F.col("lowest")).alias("n_low")).withColumn(
        "ratio", F.try_divide(F.col("n_high").cast("double"), F.col("n_low")))


def totals_by_level(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Sums, counts and means by every combination of country, season year and season.

    Observations are reduced to a row per station and season before their
    country is attached, and all levels are then summed from those rows at once.
    """
    by = ("country", "season_year", "season")
    reduced = means_op.period_means(obs, "season", by=["station"]).drop(*[f"avg_{m}" for m in means_op.MEASURE_NAMES])
    placed = reduced.join(stations.select("station", "country"), "station", "left")
    totals = placed.cube(*by).agg(F.grouping_id().alias("left_out"), *means_op.rollup_aggs())
    named = F.concat_ws(",", *[F.when(F.col("left_out").bitwiseAND(1 << (2 - i)) == 0, F.lit(c)) for i, c in enumerate(by)])
    # A cube over nothing still has its grand total, with null counts.
    return means_op.with_means(totals.where("n_temp is not null").withColumn(
        "level", F.when(named == "", "all").otherwise(named))).select(
        "level", *by, *[f"{p}_{m}" for m in means_op.MEASURE_NAMES for p in ("sum", "n", "avg")])
