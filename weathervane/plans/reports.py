"""Trend reports and feature exports: landed lines in, text files out.

Each job is one DataFrame plan: scan, classify lines, partial aggregate per
period, exchange, final aggregate, one window over the period rows, render,
range-partitioned sorted write.  The jobs return what they wrote, read back
from the files, so callers see exactly the published output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane import schema
from weathervane.functions import periods, text
from weathervane.operators import climate
from weathervane.operators import means as means_op
from weathervane.operators import trends as trends_op
from weathervane.plans import sql_parts
from weathervane.sources import files, observations, tables

REPORT_COLUMNS = ("period", "avg_temp", "avg_prcp", "avg_wind",
                  "temp_trend", "prcp_trend", "wind_trend", "line")


def load_observations(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Parsed observations of the ``obs_lines`` table in ``data_dir``."""
    return observations.parse_observations(tables.read_obs_lines(spark, data_dir), on_error=on_error)


def trend_report(obs: DataFrame, grain: str = "year", mode: str = "corrected",
                 measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Report rows: period means, trend labels and the rendered line.

    The legacy monthly key is the whole date text, which can give one
    period per minute; its comparison chain is therefore split by year
    (a key prefix, contiguous in text order) so the window runs in parallel.
    """
    period_means = means_op.period_means(obs, grain, mode, measures=[m.name for m in measures])
    chunk = F.substring("period", 1, 4) if (grain == "month" and mode == "compat") else None
    report = trends_op.with_trends(period_means, grain, mode, chunk=chunk, measures=measures)
    return report.withColumn("line", text.report_line(measures))


def write_report(report: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write report lines as key-ordered text part files; fails if ``path`` exists."""
    files.write_ordered_lines(report, path, "ord", "line", num_files)


def read_report(spark: SparkSession, path: str,
                measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Typed report rows parsed back from written report lines."""
    return text.parse_report_lines(files.read_lines(spark, path), measures=measures)


def report_job(lines: DataFrame, output: str, grain: str = "year", mode: str = "corrected",
               num_files: int | None = None, on_error: str = "drop",
               measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Landed lines to a written trend report of ``measures``; returns the report read back."""
    obs = observations.parse_observations(lines, on_error, measures)
    write_report(trend_report(obs, grain, mode, measures), output, num_files)
    return read_report(lines.sparkSession, output, measures)


def text_folder_reports(spark: SparkSession, source: str, output: str, num_files: int | None = None) -> DataFrame:
    """Raw observation text files to the yearly, monthly and seasonal report in one job.

    Each report is a folder of ``num_files`` text files below ``output``, which
    must not exist.  Returns the written lines read back, with ``report`` and
    ``period``.  The files are read once: sums per month, and per year for
    dates without a month, serve all three reports.
    """
    tables.refuse_existing(spark, output)
    tables.ensure_checkpoint_dir(spark)
    obs = observations.parse_observations(files.read_observation_text(spark, source))
    sums = (obs.groupBy(F.substring("date_raw", 1, 6).alias("date_raw"))
            .agg(*means_op.sum_count_aggs()).checkpoint())
    written = []
    for name, grain in (("yearly", "year"), ("monthly", "month"), ("seasonal", "season")):
        period_sums = periods.with_period(sums, grain).groupBy("period", "ord").agg(*means_op.rollup_aggs())
        report = trends_op.with_trends(means_op.with_means(period_sums), grain)
        write_report(report.withColumn("line", text.report_line()), f"{output}/{name}", num_files)
        written.append(files.read_lines(spark, f"{output}/{name}").select(
            F.lit(name).alias("report"), F.substring_index("value", "\t", 1).alias("period"),
            F.col("value").alias("line")))
    return written[0].union(written[1]).union(written[2])


def feature_export_job(lines: DataFrame, output: str, num_files: int | None = None,
                       on_error: str = "drop") -> DataFrame:
    """Yearly means as a feature CSV (header, NA for null); returns the file read back."""
    obs = observations.parse_observations(lines, on_error=on_error)
    yearly = means_op.period_means(obs, "year")
    files.write_feature_csv(yearly, output, num_files)
    return files.read_feature_csv(lines.sparkSession, output)


def legacy_feature_export_job(lines: DataFrame, output: str, num_files: int | None = None) -> DataFrame:
    """Yearly means in the legacy ``year<TAB>,t,p,w`` layout; returns the lines read back."""
    obs = observations.parse_observations(lines)
    yearly = means_op.period_means(obs, "year", "compat").withColumn("line", text.feature_line())
    files.write_ordered_lines(yearly, output, "ord", "line", num_files)
    back = files.read_lines(lines.sparkSession, output)
    return back.select(F.substring_index("value", "\t", 1).alias("period"), F.col("value").alias("line"))


def keyed_readings_job(lines: DataFrame, output: str) -> DataFrame:
    """Unaggregated ``year<TAB>temp,prcp,wind`` lines with tokens as written.

    Map-only: the lines are written from the scan partitions with no
    shuffle or sort.
    """
    classified = observations.classify_lines(lines).filter(F.col("status") == "data")
    out = classified.select(text.keyed_readings_line(
        F.col("date_raw"), [F.col("temp_token"), F.col("prcp_token"), F.col("wind_token")]
    ).alias("line"))
    files.write_unordered_lines(out, output)
    return files.read_lines(lines.sparkSession, output).select(F.col("value").alias("line"))


def _report_query(spark: SparkSession, data_dir: str, grain: str, mode: str) -> DataFrame:
    out = tables.fresh_output(spark, f"{grain}_report_{mode}")
    return report_job(tables.read_obs_lines(spark, data_dir), out, grain, mode).select(*REPORT_COLUMNS)


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year report written under the shared folder and read back."""
    return _report_query(spark, data_dir, "year", "corrected")


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month report (``yyyyMM`` periods)."""
    return _report_query(spark, data_dir, "month", "corrected")


def seasonal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-over-season report, December in the next year's Winter."""
    return _report_query(spark, data_dir, "season", "corrected")


def yearly_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report as the legacy job prints it."""
    return _report_query(spark, data_dir, "year", "compat")


def monthly_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy "monthly" report, keyed by the whole date text."""
    return _report_query(spark, data_dir, "month", "compat")


def seasonal_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy seasonal report: same-year December, text order, legacy wording."""
    return _report_query(spark, data_dir, "season", "compat")


def yearly_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means written as a feature CSV with header and NA, read back."""
    out = tables.fresh_output(spark, "yearly_features")
    return feature_export_job(tables.read_obs_lines(spark, data_dir), out)


def yearly_feature_export_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means in the legacy year-tab-comma layout, read back."""
    out = tables.fresh_output(spark, "yearly_features_legacy")
    return legacy_feature_export_job(tables.read_obs_lines(spark, data_dir), out)


def keyed_readings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation as its year key and raw reading tokens, written map-only."""
    out = tables.fresh_output(spark, "keyed_readings")
    return keyed_readings_job(tables.read_obs_lines(spark, data_dir), out)


# Typed summaries without a file sink -------------------------------------------------

def _means(spark: SparkSession, data_dir: str, grain: str, mode: str = "corrected") -> DataFrame:
    return means_op.period_means(load_observations(spark, data_dir), grain, mode)


MEASURE_COLS = [f"{p}_{m}" for m in ("temp", "prcp", "wind") for p in ("sum", "n", "avg")]


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: sums, counts and truncated means of valid readings."""
    return _means(spark, data_dir, "year").select("period", "year", *MEASURE_COLS)


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``yyyyMM``: sums, counts and truncated means."""
    return _means(spark, data_dir, "month").select("period", "year", "month", *MEASURE_COLS)


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meteorological season: sums, counts and truncated means."""
    return _means(spark, data_dir, "season").select(
        "period", "season_year", "season", "season_index", *MEASURE_COLS)


def monthly_means_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per whole date text, 0 when a measure has no reading."""
    return _means(spark, data_dir, "month", "compat").select("period", *MEASURE_COLS)


def _trends(spark: SparkSession, data_dir: str, grain: str, extra: list[str]) -> DataFrame:
    m = _means(spark, data_dir, grain)
    return trends_op.with_trends(m, grain, row_numbers=True).select(
        "period", *extra, "avg_temp", "avg_prcp", "avg_wind", "prev_period",
        "temp_trend", "prcp_trend", "wind_trend", "row_number")


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means with the previous year present and typed trend labels."""
    return _trends(spark, data_dir, "year", ["year"])


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with the previous month present and typed labels."""
    return _trends(spark, data_dir, "month", [])


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal means with the previous season present and typed labels."""
    return _trends(spark, data_dir, "season", [])


def month_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations the month and season grains leave out, with the reason.

    Dates shorter than six digits are ``short_date``; months outside 01-12
    are ``bad_month``.  Both grains apply the same rule.
    """
    return periods.period_rejects(load_observations(spark, data_dir), "month").select(
        "load_id", "file_path", "byte_offset", "station", "date_raw", "reason")


def chosen_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report of daily highs, daily lows and gusts, written and read back."""
    out = tables.fresh_output(spark, "yearly_extremes_report")
    return report_job(tables.read_obs_lines(spark, data_dir), out, measures=schema.DAILY_EXTREMES)


def restatements(obs: DataFrame) -> DataFrame:
    """Each year's report line as published on 1 April of the next year (UTC), and as it is now.

    A landing first counts in the report published after it, so the readings
    are summed up by year and by that report (``since``), in one pass.  A
    published report is made of the sums that it could know.  All that follows
    works on these sums, a few rows per year.
    """
    tables.ensure_checkpoint_dir(obs.sparkSession)
    landed = climate.utc_date(F.col("landed_at"))
    since = F.year(landed) - F.when(F.month(landed) < 4, 1).otherwise(0)
    sums = (periods.with_period(obs.withColumn("since", since), "year").groupBy("period", "ord", "since")
            .agg(F.count(F.lit(1)).alias("n_rows"), *means_op.sum_count_aggs()).checkpoint())

    now = sums.groupBy("period", "ord").agg(
        F.sum(F.when(F.col("since") > F.col("ord"), F.col("n_rows")).otherwise(0)).alias("n_late"),
        *means_op.rollup_aggs())
    now = trends_op.with_trends(means_op.with_means(now)).select(
        "period", F.col("ord").alias("edition"), "n_late", text.report_line().alias("current_line"))

    editions = sums.select(F.col("ord").alias("edition")).distinct()
    known = (editions.join(sums, (F.col("ord") <= F.col("edition")) & (F.col("since") <= F.col("edition")))
             .groupBy("edition", "period", "ord").agg(*means_op.rollup_aggs()))
    published = (trends_op.with_trends(means_op.with_means(known), by=["edition"])
                 .where(F.col("ord") == F.col("edition")).select("edition", text.report_line().alias("published_line")))
    return now.join(published, "edition", "left").select(
        "period", "published_line", "current_line", "n_late",
        (~F.col("published_line").eqNullSafe(F.col("current_line"))).alias("restated"))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly report lines that late, repeated or revised landings changed after publication."""
    return restatements(load_observations(spark, data_dir))


# Reference SQL (DuckDB) stating what the queries above return -------------------------

_YEAR = "substr(date_raw, 1, 4)"
_MONTH_OK = "length(date_raw) >= 6 AND substr(date_raw, 5, 2) BETWEEN '01' AND '12'"
_SEASON_OF = ("CASE WHEN substr(date_raw, 5, 2) IN ('12', '01', '02') THEN 'Winter' "
              "WHEN substr(date_raw, 5, 2) IN ('03', '04', '05') THEN 'Spring' "
              "WHEN substr(date_raw, 5, 2) IN ('06', '07', '08') THEN 'Summer' ELSE 'Fall' END")

YEARLY_MEANS_BODY = f"""
SELECT {_YEAR} AS period, CAST({_YEAR} AS INTEGER) AS year,
       {sql_parts.measure_sums()}
FROM obs GROUP BY 1, 2"""

MONTHLY_MEANS_BODY = f"""
SELECT substr(date_raw, 1, 6) AS period, CAST({_YEAR} AS INTEGER) AS year,
       CAST(substr(date_raw, 5, 2) AS INTEGER) AS month,
       {sql_parts.measure_sums()}
FROM obs WHERE {_MONTH_OK} GROUP BY 1, 2, 3"""

SEASON_ROWS_SQL = f"""
SELECT *, CAST({_YEAR} AS INTEGER) + CASE WHEN substr(date_raw, 5, 2) = '12' THEN 1 ELSE 0 END AS season_year,
       {_SEASON_OF} AS season
FROM obs WHERE {_MONTH_OK}"""

SEASONAL_MEANS_BODY = f"""
SELECT lpad(CAST(season_year AS VARCHAR), 4, '0') || season AS period, season_year, season,
       season_year * 4 + CASE season WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1
                                     WHEN 'Summer' THEN 2 ELSE 3 END AS season_index,
       {sql_parts.measure_sums()}
FROM ({SEASON_ROWS_SQL}) AS s
GROUP BY 1, 2, 3, 4"""

YEARLY_MEANS_SQL = sql_parts.OBSERVATIONS_CTE + YEARLY_MEANS_BODY
MONTHLY_MEANS_SQL = sql_parts.OBSERVATIONS_CTE + MONTHLY_MEANS_BODY
SEASONAL_MEANS_SQL = sql_parts.OBSERVATIONS_CTE + SEASONAL_MEANS_BODY

MONTHLY_MEANS_COMPAT_SQL = sql_parts.OBSERVATIONS_CTE + f"""
SELECT date_raw AS period, {sql_parts.legacy_measure_sums()}
FROM obs GROUP BY 1"""


def _trends_sql(body: str, unit: str, order: str, extra: str = "") -> str:
    return sql_parts.OBSERVATIONS_CTE + f""", m AS ({body})
SELECT period, {extra}avg_temp, avg_prcp, avg_wind, lag(period) OVER w AS prev_period,
       {sql_parts.trend_cases(unit, "w")},
       CAST(row_number() OVER w AS INTEGER) AS row_number
FROM m WINDOW w AS (ORDER BY {order})"""


YEARLY_TRENDS_SQL = _trends_sql(YEARLY_MEANS_BODY, "Year", "year", "year, ")
MONTHLY_TRENDS_SQL = _trends_sql(MONTHLY_MEANS_BODY, "Month", "year, month")
SEASONAL_TRENDS_SQL = _trends_sql(SEASONAL_MEANS_BODY, "Season", "season_index")


def _report_sql(means: str, unit: str, order: str, legacy: bool = False, season_legacy: bool = False) -> str:
    return sql_parts.OBSERVATIONS_CTE + f""", m AS ({means}),
t AS (SELECT period, avg_temp, avg_prcp, avg_wind,
             {sql_parts.trend_cases(unit, "w", legacy, season_legacy)}
      FROM m WINDOW w AS (ORDER BY {order}))
SELECT period, avg_temp, avg_prcp, avg_wind, temp_trend, prcp_trend, wind_trend,
       {sql_parts.report_line_sql()} AS line
FROM t"""


YEARLY_REPORT_SQL = _report_sql(YEARLY_MEANS_BODY, "Year", "year")
MONTHLY_REPORT_SQL = _report_sql(MONTHLY_MEANS_BODY, "Month", "year, month")
SEASONAL_REPORT_SQL = _report_sql(SEASONAL_MEANS_BODY, "Season", "season_index")

_LEGACY_YEAR_BODY = f"SELECT {_YEAR} AS period, {sql_parts.legacy_measure_sums()} FROM obs GROUP BY 1"
_LEGACY_MONTH_BODY = f"SELECT date_raw AS period, {sql_parts.legacy_measure_sums()} FROM obs GROUP BY 1"
_LEGACY_SEASON_BODY = (f"SELECT {_YEAR} || {_SEASON_OF} AS period, {sql_parts.legacy_measure_sums()} "
                       "FROM obs WHERE length(date_raw) >= 6 GROUP BY 1")

YEARLY_REPORT_COMPAT_SQL = _report_sql(_LEGACY_YEAR_BODY, "Year", "period", legacy=True)
MONTHLY_REPORT_COMPAT_SQL = _report_sql(_LEGACY_MONTH_BODY, "Month", "period", legacy=True)
SEASONAL_REPORT_COMPAT_SQL = _report_sql(_LEGACY_SEASON_BODY, "season", "period", legacy=True,
                                         season_legacy=True)

YEARLY_FEATURE_EXPORT_SQL = sql_parts.OBSERVATIONS_CTE + f""", m AS ({YEARLY_MEANS_BODY})
SELECT year, avg_temp, avg_prcp, avg_wind FROM m"""

YEARLY_FEATURE_EXPORT_COMPAT_SQL = sql_parts.OBSERVATIONS_CTE + f""", m AS ({_LEGACY_YEAR_BODY})
SELECT period, period || chr(9) || ',' || avg_temp || ',' || avg_prcp || ',' || avg_wind AS line FROM m"""

KEYED_READINGS_EXPORT_SQL = sql_parts.OBSERVATIONS_CTE + f"""
SELECT {_YEAR} || chr(9) || temp_token || ',' || prcp_token || ',' || wind_token AS line
FROM classified WHERE status = 'data'"""

MONTH_REJECTS_SQL = sql_parts.OBSERVATIONS_CTE + """
SELECT * FROM (
  SELECT load_id, file_path, byte_offset, station, date_raw,
         CASE WHEN length(date_raw) < 6 THEN 'short_date'
              WHEN substr(date_raw, 5, 2) NOT BETWEEN '01' AND '12' THEN 'bad_month' END AS reason
  FROM obs) AS r
WHERE reason IS NOT NULL"""


_T, _L, _G = (schema.labels(m, "year") for m in schema.DAILY_EXTREMES)
_EXTREME_MEANS = ", ".join(
    f"CAST(sum({m}) AS BIGINT) // nullif(count({m}), 0) AS avg_{m}" for m in ("tmax", "tmin", "gust"))

CHOSEN_MEASURES_REPORT_SQL = f"""
WITH line_fields AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM obs_lines),
readings AS (
SELECT substr(f[3], 1, 4) AS period, list_transform([f[5], f[6], f[12]], lambda x: nullif(x, '')) AS r
FROM line_fields WHERE len(f) >= 14 AND regexp_full_match(f[3], '[0-9]+') AND length(f[3]) >= 4),
valid AS (
SELECT period, nullif(TRY_CAST(r[1] AS INTEGER), -9999) AS tmax, nullif(TRY_CAST(r[2] AS INTEGER), -9999) AS tmin,
       nullif(TRY_CAST(r[3] AS INTEGER), -9999) AS gust
FROM readings WHERE len(list_filter(r, lambda x: x IS NOT NULL AND NOT (
    regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) = 0),
m AS (SELECT period, {_EXTREME_MEANS} FROM valid GROUP BY 1),
t AS (SELECT *, {sql_parts.trend_case("avg_tmax", "lag(avg_tmax) OVER w", *_T)} AS tmax_trend,
             {sql_parts.trend_case("avg_tmin", "lag(avg_tmin) OVER w", *_L)} AS tmin_trend,
             {sql_parts.trend_case("avg_gust", "lag(avg_gust) OVER w", *_G)} AS gust_trend
      FROM m WINDOW w AS (ORDER BY period))
SELECT period, avg_tmax, avg_tmin, avg_gust, tmax_trend, tmin_trend, gust_trend,
       period || chr(9) || ' ---- ' || coalesce(printf('%.1f', avg_tmax / 10.0), 'NA') || 'C -' || tmax_trend
       || ' ---- ' || coalesce(printf('%.1f', avg_tmin / 10.0), 'NA') || 'C -' || tmin_trend
       || ' ---- ' || coalesce(printf('%.1f', avg_gust / 10.0), 'NA') || 'm/s - ' || gust_trend AS line
FROM t"""

_TRENDS_BY_EDITION = sql_parts.trend_cases("Year", "(PARTITION BY edition ORDER BY period)")

REPORT_RESTATEMENTS_SQL = sql_parts.OBSERVATIONS_CTE + f""", dated AS (
SELECT *, {_YEAR} AS period FROM obs),
editions AS (
SELECT DISTINCT period AS edition, make_timestamp(CAST(period AS BIGINT) + 1, 4, 1, 0, 0, 0) AS published FROM dated),
known AS (
SELECT edition, period, {sql_parts.measure_sums()}
FROM editions JOIN dated ON period <= edition AND CAST(landed_at AS TIMESTAMP) < published GROUP BY 1, 2),
now AS (SELECT '' AS edition, period, {sql_parts.measure_sums()} FROM dated GROUP BY 2),
labelled AS (SELECT *, {_TRENDS_BY_EDITION} FROM (SELECT * FROM known UNION ALL SELECT * FROM now) AS k),
lines AS (SELECT edition, period, {sql_parts.report_line_sql()} AS line FROM labelled)
SELECT n.period, p.line AS published_line, n.line AS current_line,
       (SELECT count(*) FROM dated AS d JOIN editions AS e ON d.period = e.edition
        WHERE d.period = n.period AND CAST(d.landed_at AS TIMESTAMP) >= e.published) AS n_late,
       p.line IS DISTINCT FROM n.line AS restated
FROM lines AS n LEFT JOIN lines AS p ON p.edition = n.period AND p.period = n.period
WHERE n.edition = ''"""
