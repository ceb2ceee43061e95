"""Approximate summaries for full-scale data.

Distinct counts and temperature quantiles use mergeable sketches (HyperLogLog++
and the Greenwald-Khanna summary behind ``percentile_approx``), and wind
medians use counts per value.  Spark aggregates all of them partially on every
task before the shuffle, so a station holding a large share of all rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.functions import periods
from weathervane.operators import means as means_op
from weathervane.operators.climate import year_of
from weathervane.plans.reports import load_observations
from weathervane.sources import observations, tables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_per_year(spark: SparkSession, data_dir: str,
                                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct reporting stations per year from a HyperLogLog++ sketch."""
    obs = load_observations(spark, data_dir)
    return obs.groupBy(year_of(F.col("date_raw")).alias("year")).agg(
        F.approx_count_distinct("station", rsd).alias("n_stations"))


def approx_temperature_quantiles_by_month(spark: SparkSession, data_dir: str,
                                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th temperature percentiles per calendar month."""
    obs = load_observations(spark, data_dir)
    m = periods.month_text(F.col("date_raw"))
    usable = obs.filter((F.length("date_raw") >= 6) & m.between("01", "12") & F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy)
    return (usable.groupBy(m.cast("int").alias("month")).agg(q.alias("q"))
            .select("month", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))]))


def approx_wind_median_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median wind per station (the lower of two middle readings) with the reading count.

    Readings are counted per station and value first, so a station with very
    many readings reaches the window as its few distinct values.
    """
    counts = (load_observations(spark, data_dir).filter(F.col("wind").isNotNull())
              .groupBy("station", "wind").agg(F.count(F.lit(1)).alias("n")))
    station = Window.partitionBy("station")
    ranked = counts.select("station", "wind", "n", F.sum("n").over(station.orderBy("wind")).alias("up_to"),
                           F.sum("n").over(station).alias("n_wind"))
    middle = (2 * F.col("up_to") >= F.col("n_wind")) & (2 * (F.col("up_to") - F.col("n")) < F.col("n_wind"))
    return ranked.filter(middle).select("station", F.col("wind").alias("median_wind"), "n_wind")


def heavy_hitter_stations(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Stations with more than ``share`` of all observations.

    Per-station counts are partial aggregates, so the result is exact.  The
    per-station table is written once below the shared folder; the total is
    one number summed from it, and the share test is a plain filter.
    """
    tables.ensure_checkpoint_dir(spark)
    per_station = load_observations(spark, data_dir).groupBy("station").agg(
        F.count(F.lit(1)).alias("est_rows")).checkpoint(eager=True)
    total = per_station.agg(F.sum("est_rows")).first()[0] or 0
    return per_station.filter(F.col("est_rows") > F.lit(total * share)).select("station", "est_rows")


def sampled_yearly_means(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                         seed: int = 7) -> DataFrame:
    """Yearly means estimated from a Bernoulli sample of the landed lines, drawn before they are parsed.

    Per year and measure: the sampled count, the truncated mean of the
    sample, and the standard error of that mean (sample standard deviation
    over the square root of the count), so the fraction can be judged.
    """
    lines = tables.read_obs_lines(spark, data_dir).sample(fraction=fraction, seed=seed)
    obs = periods.with_period(observations.parse_observations(lines), "year")
    aggs = [*means_op.sum_count_aggs()]
    for m in means_op.MEASURE_NAMES:
        aggs.append((F.stddev_samp(m) / F.sqrt(F.count(m))).alias(f"se_{m}"))
    sampled = means_op.with_means(obs.groupBy("period", "year").agg(*aggs))
    return sampled.select(
        "period", "year",
        *[c for m in means_op.MEASURE_NAMES for c in (f"n_{m}", f"avg_{m}", f"se_{m}")],
        F.lit(fraction).alias("fraction"),
    )
