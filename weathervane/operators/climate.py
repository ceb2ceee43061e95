"""Station and network climate summaries built on period means.

Every summary aggregates observations first (partial aggregation before the
shuffle), then works on one row per station-period.  Per-station windows
therefore see at most one row per year, month or season, however many raw
readings a station (such as the mobile platform) reports.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathervane import schema
from weathervane.functions import periods
from weathervane.operators import means as means_op
from weathervane.operators import trends as trends_op

MEASURE_NAMES = means_op.MEASURE_NAMES
BASE_FIRST_YEAR = 1991
BASE_LAST_YEAR = 2020


def year_of(date_raw: Column) -> Column:
    return periods.year_key(date_raw).cast("int")


def calendar_date(date_raw: Column) -> Column:
    """The first eight date characters as a date, null unless a real calendar day."""
    return F.when(F.length(date_raw) >= 8,
                  F.try_to_date(F.substring(date_raw, 1, 8), "yyyyMMdd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# Per-station trends ------------------------------------------------------------------

def station_trends(obs: DataFrame, grain: str = "year") -> DataFrame:
    """Means and trend labels per station, each station its own chain."""
    m = means_op.period_means(obs, grain, by=["station"])
    return trends_op.with_trends(m, grain, by=["station"])


def country_yearly_means(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Yearly means per registered country; unregistered stations are left out.

    Observations are reduced to station-year sums before the join, so the
    join sees one row per station-year rather than one per reading, and
    the country totals are rolled up from those sums.
    """
    station_year = obs.groupBy("station", year_of(F.col("date_raw")).alias("year")).agg(
        *means_op.sum_count_aggs())
    registry = stations.select("station", "country")
    joined = station_year.join(registry, "station", "inner")
    return means_op.with_means(joined.groupBy("country", "year").agg(*means_op.rollup_aggs()))


def country_yearly_trends(country_means: DataFrame) -> DataFrame:
    """Year-over-year labels per country; the null country is one chain."""
    df = country_means.withColumn("period", F.col("year").cast("string")).withColumn("ord", F.col("year"))
    t = trends_op.with_previous(df, ["year"], by=["country"])
    t = trends_op.with_trends(t, "year", by=["country"])
    return t.select("country", "year", "avg_temp", "avg_prcp", "avg_wind",
                    F.col("prev_year"), "temp_trend", "prcp_trend", "wind_trend")


def decade_means(yearly: DataFrame) -> DataFrame:
    """Means per decade rolled up from yearly sums and counts."""
    decade = F.expr("(year div 10) * 10").cast("int")
    return means_op.with_means(yearly.groupBy(decade.alias("decade")).agg(*means_op.rollup_aggs()))


# Coverage and completeness --------------------------------------------------------

def station_year_coverage(obs: DataFrame) -> DataFrame:
    """Rows, reporting days and valid readings per station-year.

    Days are counted in two steps (station-year-day, then station-year), so
    the distinct count is itself a partial aggregate.
    """
    day = F.when(F.length("date_raw") >= 8, F.substring("date_raw", 1, 8))
    all_missing = F.col("temp").isNull() & F.col("prcp").isNull() & F.col("wind").isNull()
    per_day = obs.groupBy("station", year_of(F.col("date_raw")).alias("year"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(m).alias(f"n_{m}") for m in MEASURE_NAMES],
        F.count_if(all_missing).alias("n_all_missing"),
    )
    return per_day.groupBy("station", "year").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("day").alias("n_days"),
        *[F.sum(f"n_{m}").cast("long").alias(f"n_{m}") for m in MEASURE_NAMES],
        F.sum("n_all_missing").cast("long").alias("n_all_missing"),
    )


def missing_reading_rates(obs: DataFrame) -> DataFrame:
    """Share of rows per year whose reading is missing, per measure."""
    return obs.groupBy(year_of(F.col("date_raw")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(m).isNull().cast("double")).alias(f"missing_{m}") for m in MEASURE_NAMES],
    )


def monthly_normals(obs: DataFrame, first_year: int = BASE_FIRST_YEAR,
                    last_year: int = BASE_LAST_YEAR) -> DataFrame:
    """Per station and calendar month, the mean of each measure over a base period."""
    year = year_of(F.col("date_raw"))
    month_txt = periods.month_text(F.col("date_raw"))
    base = obs.filter(year.between(first_year, last_year)
                      & (F.length("date_raw") >= 6)
                      & month_txt.between("01", "12"))
    aggs = []
    for m in MEASURE_NAMES:
        aggs += [F.avg(m).alias(f"normal_{m}"), F.count(m).alias(f"n_{m}")]
    return base.groupBy("station", month_txt.cast("int").alias("month")).agg(*aggs)


def yearly_temperature_anomalies(obs: DataFrame, first_year: int = BASE_FIRST_YEAR,
                                 last_year: int = BASE_LAST_YEAR) -> DataFrame:
    """Station-year mean temperature minus the station's base-period mean.

    The base mean is rolled up from station-year sums and counts over a
    per-station window, so no second pass over the readings is needed.
    """
    sy = obs.groupBy("station", year_of(F.col("date_raw")).alias("year")).agg(
        F.sum("temp").alias("s"), F.count("temp").alias("n"))
    in_base = F.col("year").between(first_year, last_year)
    w = Window.partitionBy("station")
    base_sum = F.sum(F.when(in_base, F.col("s"))).over(w)
    base_n = F.sum(F.when(in_base, F.col("n"))).over(w)
    return sy.select(
        "station", "year",
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("year_mean"),
        F.when(base_n > 0, base_sum / base_n).alias("base_mean"),
    ).withColumn("anomaly", F.col("year_mean") - F.col("base_mean"))


def monthly_temperature_anomalies(obs: DataFrame, first_year: int = BASE_FIRST_YEAR,
                                  last_year: int = BASE_LAST_YEAR) -> DataFrame:
    """Station-month mean temperature minus the station's base-period normal for that month.

    Station-month sums come from one partial aggregate; the normal is rolled
    up over a window per (station, calendar month), which holds one row per
    year.
    """
    month_ok = (F.length("date_raw") >= 6) & periods.month_text(F.col("date_raw")).between("01", "12")
    sm = obs.filter(month_ok).groupBy(
        "station", F.substring("date_raw", 1, 6).alias("period"),
        year_of(F.col("date_raw")).alias("year"),
        periods.month_text(F.col("date_raw")).cast("int").alias("month"),
    ).agg(F.sum("temp").alias("s"), F.count("temp").alias("n"))
    in_base = F.col("year").between(first_year, last_year)
    w = Window.partitionBy("station", "month")
    base_n = F.sum(F.when(in_base, F.col("n"))).over(w)
    normal = F.when(base_n > 0, F.sum(F.when(in_base, F.col("s"))).over(w) / base_n)
    mean = F.when(F.col("n") > 0, F.col("s") / F.col("n"))
    return sm.select("station", "period", "month", mean.alias("month_mean"), normal.alias("normal")) \
        .withColumn("anomaly", F.col("month_mean") - F.col("normal"))


def station_linear_trend(station_yearly: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year, per station."""
    s = station_yearly.filter(F.col("avg_temp").isNotNull()).withColumn("year", F.col("period").cast("int"))
    return (s.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(F.col("avg_temp").cast("double"), F.col("year").cast("double")).alias("slope"),
    ).filter(F.col("n_years") >= min_years))


def warming_streaks(station_yearly: DataFrame) -> DataFrame:
    """Longest run of consecutive 'warmer' labels per station (gaps-and-islands)."""
    warmer = schema.labels(schema.TEMP, "year")[0]
    flag = F.col("temp_trend") == F.lit(warmer)
    w = Window.partitionBy("station").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    runs = station_yearly.withColumn("_run", F.sum(F.when(flag, 0).otherwise(1)).over(w))
    per_run = runs.groupBy("station", "_run").agg(
        F.count_if(flag).alias("length"),
        F.max(F.when(flag, F.col("ord"))).alias("end_year"),
    )
    # Longest run first, then the latest: one numeric key keeps both steps hash aggregates.
    score = F.col("length") * 100_000 + F.coalesce(F.col("end_year"), F.lit(0))
    best = per_run.groupBy("station").agg(
        F.max("length").alias("longest"), F.max_by("end_year", score).alias("end_year"))
    return best.select(
        "station",
        F.col("longest").cast("int").alias("longest"),
        F.when(F.col("longest") > 0, F.lpad(F.col("end_year").cast("string"), 4, "0")).alias("end_period"),
    )


def trend_label_counts(station_yearly: DataFrame) -> DataFrame:
    """How many years per station were warmer, colder, the same or not compared."""
    rise, fall, same = schema.labels(schema.TEMP, "year")
    t = F.col("temp_trend")
    return station_yearly.groupBy("station").agg(
        F.count_if(t == rise).alias("n_warmer"),
        F.count_if(t == fall).alias("n_colder"),
        F.count_if(t == same).alias("n_same"),
        F.count_if(t == schema.NOT_COMPARED).alias("n_not_compared"),
    )


def period_gaps(station_yearly: DataFrame) -> DataFrame:
    """Station-years whose previous year present is not the calendar year before."""
    gap = F.col("period").cast("int") - F.col("prev_period").cast("int") - 1
    return (station_yearly.filter(F.col("prev_period").isNotNull() & (gap != 0))
            .select("station", "period", "prev_period", gap.cast("int").alias("gap_years")))


def seasonal_cycle_amplitude(station_seasonal: DataFrame) -> DataFrame:
    """Summer minus Winter mean temperature per station and season year."""
    s = F.col("season")
    agg = station_seasonal.groupBy("station", "season_year").agg(
        F.count_if(s == "Summer").alias("_has_summer"),
        F.count_if(s == "Winter").alias("_has_winter"),
        F.max(F.when(s == "Summer", F.col("avg_temp"))).alias("summer_temp"),
        F.max(F.when(s == "Winter", F.col("avg_temp"))).alias("winter_temp"),
    )
    return (agg.filter((F.col("_has_summer") > 0) & (F.col("_has_winter") > 0))
            .select("station", "season_year", "summer_temp", "winter_temp",
                    (F.col("summer_temp") - F.col("winter_temp")).alias("amplitude")))


def warmest_years(station_yearly: DataFrame, top: int = 3) -> DataFrame:
    """Each station's ``top`` warmest years; ties go to the earlier year."""
    w = Window.partitionBy("station").orderBy(F.col("avg_temp").desc(), F.col("period").cast("int"))
    return (station_yearly.filter(F.col("avg_temp").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("station", "rank", "period", "avg_temp"))


def yearly_extremes(obs: DataFrame) -> DataFrame:
    """Per year: highest and lowest temperature, highest precipitation and wind.

    ``n_max_temp`` (rows at the maximum temperature) comes from a first
    aggregate per (year, temperature), which is small because readings
    take few distinct values, so no second pass over the rows is needed.
    """
    per_value = obs.groupBy(year_of(F.col("date_raw")).alias("year"), "temp").agg(
        F.count(F.lit(1)).alias("c"), F.max("prcp").alias("mp"), F.max("wind").alias("mw"))
    return per_value.groupBy("year").agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.max("mp").alias("max_prcp"),
        F.max("mw").alias("max_wind"),
        F.coalesce(F.max_by("c", "temp"), F.lit(0)).cast("long").alias("n_max_temp"),
    )


def station_daily_means(obs: DataFrame) -> DataFrame:
    """Per station and day (first eight date characters), counts and truncated means."""
    day = obs.filter(F.length("date_raw") >= 8).withColumn("day", F.substring("date_raw", 1, 8))
    agg = day.groupBy("station", "day").agg(F.count(F.lit(1)).alias("n_rows"), *means_op.sum_count_aggs())
    cols = ["station", "day", "n_rows"]
    for m in MEASURE_NAMES:
        cols += [F.col(f"n_{m}"), means_op.truncated_mean(f"sum_{m}", f"n_{m}").alias(f"avg_{m}")]
    return agg.select(*cols)

