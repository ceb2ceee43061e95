"""Temperature anomalies: heat waves, the network's yearly anomaly, and filled gaps.

All work on current readings (one per station and date, see
:mod:`weathervane.operators.current`), reduced to day or month means first, so
windows and joins see one row per station and day or month.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathervane.functions import periods
from weathervane.operators import climate

EARTH_RADIUS_KM = 6371.0


def heat_waves(current: DataFrame, min_days: int = 3, percent: int = 90) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per station.

    A day is hot above the threshold of its station and calendar month: the
    smallest day mean that ``percent`` of them don't exceed, over all years.
    """
    days = day_means(current).withColumn("month", F.month("day"))
    same_month = Window.partitionBy("station", "month")
    not_above = F.count("mean").over(same_month.orderBy("mean"))  # ties included
    ranked = days.withColumn("reached", 100 * not_above >= percent * F.count("mean").over(same_month))
    threshold = F.min(F.when(F.col("reached"), F.col("mean"))).over(same_month)
    hot = ranked.withColumn("threshold", threshold).where(F.col("mean") > F.col("threshold"))
    # Consecutive days less their rank are one and the same date.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station").orderBy("day")))
    return (hot.withColumn("run", run).groupBy("station", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("day").cast("int").alias("n_days"), F.max("mean").alias("peak_temp"))
            .where(F.col("n_days") >= min_days).drop("run"))


def day_means(current: DataFrame) -> DataFrame:
    """Mean temperature per station and calendar day; readings without a real date are left out."""
    return (current.where(F.col("temp").isNotNull())
            .groupBy("station", climate.calendar_date(F.col("date_raw")).alias("day"))
            .agg(F.avg("temp").alias("mean")).where(F.col("day").isNotNull()))


def month_means(current: DataFrame) -> DataFrame:
    """Mean temperature per station and month; ``ord`` counts months from year 0."""
    usable = periods.with_period(current.where(F.col("temp").isNotNull()), "month")
    return usable.groupBy("station", "year", "month", "ord").agg(F.avg("temp").alias("mean"))


def network_anomalies(means: DataFrame, first_year: int = climate.BASE_FIRST_YEAR,
                      last_year: int = climate.BASE_LAST_YEAR) -> DataFrame:
    """The network's yearly anomaly from :func:`month_means`, each station against its own normals.

    Stations count once a month and months once a year, so neither a change
    of reporting stations nor a busy station shifts the result.
    """
    in_base = F.col("year").between(first_year, last_year)
    normal = F.avg(F.when(in_base, F.col("mean"))).over(Window.partitionBy("station", "month"))
    anomalies = means.withColumn("anomaly", F.col("mean") - normal).where(F.col("anomaly").isNotNull())
    # A station counts in the first month of the year in which it has an anomaly.
    nth_month = F.row_number().over(Window.partitionBy("station", "year").orderBy("month"))
    months = anomalies.withColumn("is_new", (nth_month == 1).cast("long")).groupBy("year", "month").agg(
        F.avg("anomaly").alias("anomaly"), F.sum("is_new").alias("n_new"))
    years = months.groupBy("year").agg(
        F.sum("n_new").alias("n_stations"), F.count("month").alias("n_months"), F.avg("anomaly").alias("anomaly"))
    change = F.col("anomaly") - F.lag("anomaly").over(Window.orderBy("year"))  # one row per year
    return years.withColumn("change", change)


def neighbours(stations: DataFrame, max_km: float) -> DataFrame:
    """Pairs ``station``, ``neighbour`` at most ``max_km`` apart; see :func:`neighbour_distances`."""
    return neighbour_distances(stations, max_km).drop("km")


def neighbour_distances(stations: DataFrame, max_km: float) -> DataFrame:
    """Pairs ``station``, ``neighbour`` at most ``max_km`` apart by great circle, with the distance ``km``.

    Stations are put into cubes as wide as the straight line through the
    earth between two such stations, and only those in touching cubes are
    compared.  Stations without a coordinate have no neighbours.
    """
    width = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station", lat.alias("lat"), lon.alias("lon")).distinct())
    axes = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    cube = [F.floor(axis / width) for axis in axes]
    touching = F.array(*[F.struct(*[(c + step).alias(n) for c, step, n in zip(cube, steps, "xyz")])
                         for steps in itertools.product((-1, 0, 1), repeat=3)])
    here = places.withColumn("cube", F.explode(touching))
    there = places.select(F.col("station").alias("neighbour"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                          F.struct(*[c.alias(n) for c, n in zip(cube, "xyz")]).alias("cube"))
    half_chord_squared = (F.pow(F.sin((F.col("lat") - F.col("lat_b")) / 2), 2)
                          + F.cos("lat") * F.cos("lat_b") * F.pow(F.sin((F.col("lon") - F.col("lon_b")) / 2), 2))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_chord_squared)))
    return (here.join(there, "cube").where((F.col("station") != F.col("neighbour")) & (km <= max_km))
            .groupBy("station", "neighbour").agg(F.min(km).alias("km")))


def fill_month_gaps(means: DataFrame, stations: DataFrame, max_km: float = 1200.0) -> DataFrame:
    """Each station's months from its first to its last mean, gaps estimated from neighbours.

    A missing month gets the station's normal for that calendar month plus
    the mean anomaly of its neighbours in that month.  ``means`` come from
    :func:`month_means` and are read several times.
    """
    normals = means.groupBy("station", "month").agg(F.avg("mean").alias("normal"))
    anomalies = means.join(normals, ["station", "month"]).select(
        F.col("station").alias("neighbour"), "ord", (F.col("mean") - F.col("normal")).alias("anomaly"))
    span = means.groupBy("station").agg(F.min("ord").alias("first"), F.max("ord").alias("last"))
    months = (span.select("station", F.explode(F.sequence("first", "last")).alias("ord"))
              .join(means.select("station", "ord", "mean"), ["station", "ord"], "left")
              .withColumn("month", F.col("ord") % 12 + 1))
    shifts = (months.where(F.col("mean").isNull()).select("station", "ord")
              .join(neighbours(stations, max_km), "station").join(anomalies, ["neighbour", "ord"])
              .groupBy("station", "ord").agg(F.avg("anomaly").alias("shift"), F.count("anomaly").alias("n")))
    estimate = F.col("normal") + F.col("shift")
    return (months.join(normals, ["station", "month"], "left").join(shifts, ["station", "ord"], "left")
            .select("station", F.format_string("%04d%02d", F.floor(F.col("ord") / 12), F.col("month")).alias("period"),
                    F.coalesce("mean", estimate).alias("temp"),
                    F.when(F.col("mean").isNotNull(), "observed").when(estimate.isNotNull(), "estimated")
                    .otherwise("missing").alias("source"),
                    F.when(estimate.isNotNull(), F.col("n")).otherwise(0).alias("n_neighbours")))
