"""Station, country and network summaries over the landing tables.

Each function takes the folder holding the landing tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathervane.operators import climate, current, landing
from weathervane.operators import means as means_op
from weathervane.plans import sql_parts
from weathervane.plans.reports import MEASURE_COLS, load_observations
from weathervane.sources import files, tables

TREND_COLS = ("station", "period", "avg_temp", "avg_prcp", "avg_wind", "prev_period",
              "temp_trend", "prcp_trend", "wind_trend")


def _station_trends(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return climate.station_trends(load_observations(spark, data_dir), grain)


def station_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year means and labels, one comparison chain per station."""
    return _station_trends(spark, data_dir, "year").select(*TREND_COLS)


def station_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month means and labels (yyyyMM periods), one chain per station."""
    return _station_trends(spark, data_dir, "month").select(*TREND_COLS)


def station_seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-over-season means and labels, one chain per station."""
    return _station_trends(spark, data_dir, "season").select(*TREND_COLS)


def country_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sums, counts and means per registered country (null country is one group)."""
    obs = load_observations(spark, data_dir)
    m = climate.country_yearly_means(obs, tables.read_stations(spark, data_dir))
    return m.select("country", "year", *MEASURE_COLS)


def country_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year labels per country, each country its own chain."""
    obs = load_observations(spark, data_dir)
    return climate.country_yearly_trends(
        climate.country_yearly_means(obs, tables.read_stations(spark, data_dir)))


def decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per decade, rolled up from yearly sums and counts."""
    yearly = means_op.period_means(load_observations(spark, data_dir), "year")
    return climate.decade_means(yearly).select("decade", *MEASURE_COLS)


def station_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station yearly means as feature CSVs, one folder per station, read back."""
    out = tables.fresh_output(spark, "station_features")
    yearly = means_op.period_means(load_observations(spark, data_dir), "year", by=["station"])
    files.write_feature_folders(yearly, out, "station")
    return files.read_feature_folders(spark, out, "station")


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, reporting days and valid readings per station-year."""
    return climate.station_year_coverage(load_observations(spark, data_dir))


def missing_reading_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of observations per year with a missing reading, per measure."""
    return climate.missing_reading_rates(load_observations(spark, data_dir))


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month, the 1991-2020 mean of each measure."""
    return climate.monthly_normals(load_observations(spark, data_dir))


def yearly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year mean temperature minus the station's 1991-2020 mean."""
    return climate.yearly_temperature_anomalies(load_observations(spark, data_dir))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-month mean temperature minus the station's 1991-2020 normal for that calendar month."""
    return climate.monthly_temperature_anomalies(load_observations(spark, data_dir))


def station_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature per station (10+ years)."""
    return climate.station_linear_trend(_station_trends(spark, data_dir, "year"))


def warming_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest run of 'warmer than last year' labels."""
    return climate.warming_streaks(_station_trends(spark, data_dir, "year"))


def trend_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, years warmer, colder, the same or not compared."""
    return climate.trend_label_counts(_station_trends(spark, data_dir, "year"))


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-years whose previous year present is not the calendar year before."""
    return climate.period_gaps(_station_trends(spark, data_dir, "year"))


def seasonal_cycle_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer minus Winter mean temperature per station and season year."""
    return climate.seasonal_cycle_amplitude(_station_trends(spark, data_dir, "season"))


def warmest_years_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's three warmest years, earlier year first on ties."""
    return climate.warmest_years(_station_trends(spark, data_dir, "year"))


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, extreme single readings and how many rows hit the top temperature."""
    return climate.yearly_extremes(load_observations(spark, data_dir))


def station_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, counts and truncated means; sub-daily reports collapse."""
    return climate.station_daily_means(load_observations(spark, data_dir))


def station_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reporting span of registered stations against their open and close dates."""
    return landing.station_activity_span(load_observations(spark, data_dir),
                                         tables.read_stations(spark, data_dir))


def station_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with missing or impossible coordinates, elevations, dates or country."""
    return landing.station_registry_check(tables.read_stations(spark, data_dir))


def unknown_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations missing from the registry, with rows and date range."""
    return landing.unknown_station_lines(load_observations(spark, data_dir),
                                         tables.read_stations(spark, data_dir))


# Landings ---------------------------------------------------------------------------

def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing against the uploaders' log: unlisted, missing, short, long or ok."""
    return landing.manifest_reconciliation(tables.read_obs_lines(spark, data_dir),
                                           tables.read_manifest(spark, data_dir))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing, distinct lines, data rows, skipped lines and rejects by reason."""
    return landing.file_quality_summary(tables.read_obs_lines(spark, data_dir))


def reject_rate_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, rejects and reject rate per uploader."""
    return landing.reject_rate_by_sender(tables.read_obs_lines(spark, data_dir),
                                         tables.read_manifest(spark, data_dir))


def landing_delay_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the latest observed day to landing, summarised per landing kind."""
    return landing.landing_delay_by_kind(load_observations(spark, data_dir),
                                         tables.read_manifest(spark, data_dir))


# Repeated landings and revisions ----------------------------------------------------------

def upsert_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading per station and date: the latest landing wins."""
    return current.current_readings(load_observations(spark, data_dir))


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical observations collapsed, with their number of copies."""
    return current.distinct_observations(load_observations(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-dates landed with two or more different readings."""
    return current.conflicting_readings(load_observations(spark, data_dir))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-landed and current readings of station-dates where they differ."""
    return current.revision_changes(load_observations(spark, data_dir))


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as typed observations; rejected and non-data lines skipped."""
    return load_observations(spark, data_dir)



# Reference SQL (DuckDB) stating what the queries above return -------------------------

_CTE = sql_parts.OBSERVATIONS_CTE
_YEAR_INT = "CAST(substr(date_raw, 1, 4) AS INTEGER)"
_MONTH_OK = "length(date_raw) >= 6 AND substr(date_raw, 5, 2) BETWEEN '01' AND '12'"
_DAY = "TRY_CAST(TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') AS DATE)"
_WARMER = "Getting Warmer than Last Year"
_REJECTS = "('short_record', 'short_date', 'bad_measure')"

_STATION_YEAR_MEANS = f"""SELECT station, substr(date_raw, 1, 4) AS period, {_YEAR_INT} AS year,
       {sql_parts.measure_sums()}
FROM obs GROUP BY 1, 2, 3"""

_STATION_SEASON_MEANS = f"""SELECT station, lpad(CAST(season_year AS VARCHAR), 4, '0') || season AS period,
       season_year, season,
       season_year * 4 + CASE season WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1
                                     WHEN 'Summer' THEN 2 ELSE 3 END AS season_index,
       {sql_parts.measure_sums()}
FROM (SELECT *, {_YEAR_INT} + CASE WHEN substr(date_raw, 5, 2) = '12' THEN 1 ELSE 0 END AS season_year,
             CASE WHEN substr(date_raw, 5, 2) IN ('12', '01', '02') THEN 'Winter'
                  WHEN substr(date_raw, 5, 2) IN ('03', '04', '05') THEN 'Spring'
                  WHEN substr(date_raw, 5, 2) IN ('06', '07', '08') THEN 'Summer' ELSE 'Fall' END AS season
      FROM obs WHERE {_MONTH_OK}) AS s
GROUP BY 1, 2, 3, 4, 5"""

_STATION_YEAR_TRENDS = f""", m AS ({_STATION_YEAR_MEANS}),
st AS (SELECT station, period, year, avg_temp, avg_prcp, avg_wind, lag(period) OVER w AS prev_period,
              {sql_parts.trend_cases("Year", "w")}
       FROM m WINDOW w AS (PARTITION BY station ORDER BY year))"""

STATION_YEARLY_TRENDS_SQL = _CTE + _STATION_YEAR_TRENDS + """
SELECT station, period, avg_temp, avg_prcp, avg_wind, prev_period, temp_trend, prcp_trend, wind_trend FROM st"""

STATION_MONTHLY_TRENDS_SQL = _CTE + f""", m AS (
SELECT station, substr(date_raw, 1, 6) AS period, {_YEAR_INT} AS year,
       CAST(substr(date_raw, 5, 2) AS INTEGER) AS month, {sql_parts.measure_sums()}
FROM obs WHERE {_MONTH_OK} GROUP BY 1, 2, 3, 4)
SELECT station, period, avg_temp, avg_prcp, avg_wind, lag(period) OVER w AS prev_period,
       {sql_parts.trend_cases("Month", "w")}
FROM m WINDOW w AS (PARTITION BY station ORDER BY year, month)"""

STATION_SEASONAL_TRENDS_SQL = _CTE + f""", m AS ({_STATION_SEASON_MEANS})
SELECT station, period, avg_temp, avg_prcp, avg_wind, lag(period) OVER w AS prev_period,
       {sql_parts.trend_cases("Season", "w")}
FROM m WINDOW w AS (PARTITION BY station ORDER BY season_index)"""

_COUNTRY_MEANS = f"""SELECT s.country, CAST(substr(o.date_raw, 1, 4) AS INTEGER) AS year,
       {sql_parts.measure_sums("o.")}
FROM obs AS o JOIN stations AS s ON o.station = s.station GROUP BY 1, 2"""

COUNTRY_YEARLY_MEANS_SQL = _CTE + _COUNTRY_MEANS

COUNTRY_YEARLY_TRENDS_SQL = _CTE + f""", m AS ({_COUNTRY_MEANS})
SELECT country, year, avg_temp, avg_prcp, avg_wind, lag(year) OVER w AS prev_year,
       {sql_parts.trend_cases("Year", "w")}
FROM m WINDOW w AS (PARTITION BY country ORDER BY year)"""

DECADE_MEANS_SQL = _CTE + f"""
SELECT CAST(({_YEAR_INT} // 10) * 10 AS INTEGER) AS decade, {sql_parts.measure_sums()}
FROM obs GROUP BY 1"""

STATION_YEAR_COVERAGE_SQL = _CTE + f"""
SELECT station, {_YEAR_INT} AS year, count(*) AS n_rows,
       count(DISTINCT CASE WHEN length(date_raw) >= 8 THEN substr(date_raw, 1, 8) END) AS n_days,
       count(temp) AS n_temp, count(prcp) AS n_prcp, count(wind) AS n_wind,
       count(*) FILTER (WHERE temp IS NULL AND prcp IS NULL AND wind IS NULL) AS n_all_missing
FROM obs GROUP BY 1, 2"""

MISSING_READING_RATES_SQL = _CTE + f"""
SELECT {_YEAR_INT} AS year, count(*) AS n_rows,
       avg(CASE WHEN temp IS NULL THEN 1.0 ELSE 0.0 END) AS missing_temp,
       avg(CASE WHEN prcp IS NULL THEN 1.0 ELSE 0.0 END) AS missing_prcp,
       avg(CASE WHEN wind IS NULL THEN 1.0 ELSE 0.0 END) AS missing_wind
FROM obs GROUP BY 1"""

MONTHLY_NORMALS_SQL = _CTE + f"""
SELECT station, CAST(substr(date_raw, 5, 2) AS INTEGER) AS month,
       avg(temp) AS normal_temp, count(temp) AS n_temp, avg(prcp) AS normal_prcp, count(prcp) AS n_prcp,
       avg(wind) AS normal_wind, count(wind) AS n_wind
FROM obs WHERE {_YEAR_INT} BETWEEN 1991 AND 2020 AND {_MONTH_OK}
GROUP BY 1, 2"""

YEARLY_TEMPERATURE_ANOMALIES_SQL = _CTE + f""",
sy AS (SELECT station, {_YEAR_INT} AS year, avg(temp) AS year_mean FROM obs GROUP BY 1, 2),
base AS (SELECT station, avg(temp) AS base_mean FROM obs WHERE {_YEAR_INT} BETWEEN 1991 AND 2020 GROUP BY 1)
SELECT sy.station, year, year_mean, base_mean, year_mean - base_mean AS anomaly
FROM sy LEFT JOIN base ON sy.station = base.station"""

STATION_LINEAR_TREND_SQL = _CTE + f""", m AS ({_STATION_YEAR_MEANS})
SELECT station, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(avg_temp, year) AS slope
FROM m WHERE avg_temp IS NOT NULL GROUP BY station HAVING count(*) >= 10"""

WARMING_STREAKS_SQL = _CTE + _STATION_YEAR_TRENDS + f""",
r AS (SELECT *, sum(CASE WHEN temp_trend = '{_WARMER}' THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station ORDER BY year ROWS UNBOUNDED PRECEDING) AS grp FROM st),
runs AS (SELECT station, grp, count(*) FILTER (WHERE temp_trend = '{_WARMER}') AS len,
                max(CASE WHEN temp_trend = '{_WARMER}' THEN period END) AS end_period
         FROM r GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY len DESC, end_period DESC NULLS LAST) AS rn
           FROM runs)
SELECT station, CAST(len AS INTEGER) AS longest, CASE WHEN len > 0 THEN end_period END AS end_period
FROM ranked WHERE rn = 1"""

TREND_LABEL_COUNTS_SQL = _CTE + _STATION_YEAR_TRENDS + f"""
SELECT station,
       count(*) FILTER (WHERE temp_trend = '{_WARMER}') AS n_warmer,
       count(*) FILTER (WHERE temp_trend = 'Getting Colder than Last Year') AS n_colder,
       count(*) FILTER (WHERE temp_trend = 'Same Result as Last Year') AS n_same,
       count(*) FILTER (WHERE temp_trend = 'NOT COMPARED') AS n_not_compared
FROM st GROUP BY 1"""

PERIOD_GAPS_SQL = _CTE + _STATION_YEAR_TRENDS + """
SELECT station, period, prev_period,
       CAST(CAST(period AS INTEGER) - CAST(prev_period AS INTEGER) - 1 AS INTEGER) AS gap_years
FROM st
WHERE prev_period IS NOT NULL AND CAST(period AS INTEGER) - CAST(prev_period AS INTEGER) <> 1"""

SEASONAL_CYCLE_AMPLITUDE_SQL = _CTE + f""", m AS ({_STATION_SEASON_MEANS})
SELECT station, season_year,
       max(avg_temp) FILTER (WHERE season = 'Summer') AS summer_temp,
       max(avg_temp) FILTER (WHERE season = 'Winter') AS winter_temp,
       max(avg_temp) FILTER (WHERE season = 'Summer') - max(avg_temp) FILTER (WHERE season = 'Winter') AS amplitude
FROM m GROUP BY 1, 2
HAVING count(*) FILTER (WHERE season = 'Summer') > 0 AND count(*) FILTER (WHERE season = 'Winter') > 0"""

WARMEST_YEARS_PER_STATION_SQL = _CTE + f""", m AS ({_STATION_YEAR_MEANS}),
r AS (SELECT station, period, avg_temp,
             CAST(row_number() OVER (PARTITION BY station ORDER BY avg_temp DESC, year) AS INTEGER) AS rank
      FROM m WHERE avg_temp IS NOT NULL)
SELECT station, rank, period, avg_temp FROM r WHERE rank <= 3"""

YEARLY_EXTREMES_SQL = _CTE + f""",
e AS (SELECT {_YEAR_INT} AS year, max(temp) AS max_temp, min(temp) AS min_temp,
             max(prcp) AS max_prcp, max(wind) AS max_wind FROM obs GROUP BY 1)
SELECT e.*, (SELECT count(*) FROM obs AS o
             WHERE CAST(substr(o.date_raw, 1, 4) AS INTEGER) = e.year AND o.temp = e.max_temp) AS n_max_temp
FROM e"""

STATION_DAILY_MEANS_SQL = _CTE + """
SELECT station, substr(date_raw, 1, 8) AS day, count(*) AS n_rows,
       count(temp) AS n_temp, CASE WHEN count(temp) > 0 THEN CAST(sum(temp) AS BIGINT) // count(temp) END AS avg_temp,
       count(prcp) AS n_prcp, CASE WHEN count(prcp) > 0 THEN CAST(sum(prcp) AS BIGINT) // count(prcp) END AS avg_prcp,
       count(wind) AS n_wind, CASE WHEN count(wind) > 0 THEN CAST(sum(wind) AS BIGINT) // count(wind) END AS avg_wind
FROM obs WHERE length(date_raw) >= 8 GROUP BY 1, 2"""

STATION_ACTIVITY_SPAN_SQL = _CTE + f""",
d AS (SELECT station, {_DAY} AS d FROM obs WHERE length(date_raw) >= 8)
SELECT s.station, min(d.d) AS first_obs, max(d.d) AS last_obs, s.opened, s.closed,
       coalesce(min(d.d) < s.opened OR (s.closed IS NOT NULL AND max(d.d) > last_day(s.closed)), false) AS outside
FROM d JOIN stations AS s ON d.station = s.station
WHERE d.d IS NOT NULL
GROUP BY s.station, s.opened, s.closed"""

STATION_REGISTRY_CHECK_SQL = """
SELECT station, problems FROM (
  SELECT station, list_filter([
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END,
      CASE WHEN latitude < -90 OR latitude > 90 THEN 'bad_latitude' END,
      CASE WHEN longitude < -180 OR longitude > 180 THEN 'bad_longitude' END,
      CASE WHEN elevation_m IS NULL THEN 'no_elevation' END,
      CASE WHEN elevation_m = -999.9 THEN 'sentinel_elevation' END,
      CASE WHEN closed < opened THEN 'closed_before_opened' END,
      CASE WHEN country IS NULL OR trim(country) = '' THEN 'no_country' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM stations) AS c
WHERE len(problems) > 0"""

UNKNOWN_STATION_LINES_SQL = _CTE + """
SELECT station, count(*) AS n_rows, min(date_raw) AS first_date_raw, max(date_raw) AS last_date_raw
FROM obs AS o
WHERE NOT EXISTS (SELECT 1 FROM stations AS s WHERE s.station = o.station)
GROUP BY 1"""

MANIFEST_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT ON (load_id, byte_offset) load_id, byte_offset, file_path, line FROM obs_lines),
landed AS (SELECT load_id, max(file_path) AS landed_path, count(*) AS lines_landed,
                  CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes_landed
           FROM lines GROUP BY 1),
logged AS (SELECT DISTINCT ON (load_id) load_id, file_path, declared_lines, declared_bytes FROM file_manifest)
SELECT coalesce(l.load_id, g.load_id) AS load_id, coalesce(g.file_path, l.landed_path) AS file_path,
       coalesce(l.lines_landed, 0) AS lines_landed, coalesce(l.bytes_landed, 0) AS bytes_landed,
       g.declared_lines, g.declared_bytes,
       CASE WHEN g.load_id IS NULL THEN 'unlisted'
            WHEN coalesce(l.lines_landed, 0) = 0 THEN 'missing'
            WHEN g.declared_lines > coalesce(l.lines_landed, 0)
              OR g.declared_bytes > coalesce(l.bytes_landed, 0) THEN 'short'
            WHEN g.declared_lines < coalesce(l.lines_landed, 0)
              OR g.declared_bytes < coalesce(l.bytes_landed, 0) THEN 'long'
            ELSE 'ok' END AS status
FROM landed AS l FULL OUTER JOIN logged AS g ON l.load_id = g.load_id"""

_DISTINCT_LINES = ", dl AS (SELECT DISTINCT ON (load_id, byte_offset) * FROM classified)"

FILE_QUALITY_SUMMARY_SQL = _CTE + _DISTINCT_LINES + """
SELECT load_id, max(file_path) AS file_path, max(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'data') AS n_data,
       count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE status = 'short_record') AS n_short_record,
       count(*) FILTER (WHERE status = 'short_date') AS n_short_date,
       count(*) FILTER (WHERE status = 'bad_measure') AS n_bad_measure
FROM dl GROUP BY 1"""

REJECT_RATE_BY_SENDER_SQL = _CTE + _DISTINCT_LINES + f""",
per_load AS (SELECT load_id, count(*) AS n_lines, count(*) FILTER (WHERE status IN {_REJECTS}) AS n_rejects
             FROM dl GROUP BY 1),
m AS (SELECT DISTINCT ON (load_id) load_id, sender FROM file_manifest)
SELECT m.sender, CAST(sum(p.n_lines) AS BIGINT) AS n_lines, CAST(sum(p.n_rejects) AS BIGINT) AS n_rejects,
       CAST(sum(p.n_rejects) AS DOUBLE) / CAST(sum(p.n_lines) AS DOUBLE) AS reject_rate
FROM per_load AS p LEFT JOIN m ON p.load_id = m.load_id GROUP BY 1"""

LANDING_DELAY_BY_KIND_SQL = _CTE + f""",
latest AS (SELECT load_id, max({_DAY}) AS d FROM obs WHERE length(date_raw) >= 8 GROUP BY 1),
m AS (SELECT DISTINCT ON (load_id) load_id, kind, landed_at FROM file_manifest),
dl AS (SELECT m.kind, CAST(date_diff('day', latest.d, CAST(timezone('UTC', m.landed_at) AS DATE)) AS INTEGER) AS delay
       FROM latest JOIN m ON latest.load_id = m.load_id WHERE latest.d IS NOT NULL)
SELECT kind, count(*) AS n_loads, min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay
FROM dl GROUP BY 1"""

_RANKED_VERSIONS = """, v AS (
SELECT *, row_number() OVER (PARTITION BY station, date_raw
                             ORDER BY landed_at DESC, load_id DESC, byte_offset DESC) AS newest,
          row_number() OVER (PARTITION BY station, date_raw
                             ORDER BY landed_at, load_id, byte_offset) AS oldest
FROM obs)"""

UPSERT_CURRENT_OBSERVATIONS_SQL = _CTE + _RANKED_VERSIONS + """
SELECT station, date_raw, temp, prcp, wind, load_id, landed_at FROM v WHERE newest = 1"""

DISTINCT_OBSERVATIONS_SQL = _CTE + """
SELECT station, date_raw, temp, prcp, wind, count(*) AS n_copies FROM obs GROUP BY 1, 2, 3, 4, 5"""

CONFLICTING_READINGS_SQL = _CTE + """
SELECT * FROM (
  SELECT station, date_raw, count(*) AS n_rows,
         count(DISTINCT coalesce(CAST(temp AS VARCHAR), 'null') || '|' || coalesce(CAST(prcp AS VARCHAR), 'null')
                        || '|' || coalesce(CAST(wind AS VARCHAR), 'null')) AS n_versions,
         count(DISTINCT load_id) AS n_loads
  FROM obs GROUP BY 1, 2) AS c
WHERE n_versions >= 2"""

REVISION_CHANGES_SQL = _CTE + _RANKED_VERSIONS + """
SELECT o.station, o.date_raw, o.temp AS old_temp, n.temp AS new_temp, o.prcp AS old_prcp, n.prcp AS new_prcp,
       o.wind AS old_wind, n.wind AS new_wind, o.landed_at AS old_landed_at, n.landed_at AS new_landed_at
FROM v AS o JOIN v AS n ON o.station = n.station AND o.date_raw = n.date_raw AND o.oldest = 1 AND n.newest = 1
WHERE o.temp IS DISTINCT FROM n.temp OR o.prcp IS DISTINCT FROM n.prcp OR o.wind IS DISTINCT FROM n.wind"""

PARSE_OBSERVATIONS_SQL = _CTE + """
SELECT load_id, file_path, byte_offset, landed_at, station, date_raw, temp, prcp, wind FROM obs"""

MONTHLY_TEMPERATURE_ANOMALIES_SQL = _CTE + f""",
sm AS (SELECT station, substr(date_raw, 1, 6) AS period, CAST(substr(date_raw, 5, 2) AS INTEGER) AS month,
              avg(temp) AS month_mean
       FROM obs WHERE {_MONTH_OK} GROUP BY 1, 2, 3),
base AS (SELECT station, CAST(substr(date_raw, 5, 2) AS INTEGER) AS month, avg(temp) AS normal
         FROM obs WHERE {_MONTH_OK} AND {_YEAR_INT} BETWEEN 1991 AND 2020 GROUP BY 1, 2)
SELECT sm.station, sm.period, sm.month, sm.month_mean, base.normal, sm.month_mean - base.normal AS anomaly
FROM sm LEFT JOIN base ON sm.station = base.station AND sm.month = base.month"""

STATION_FEATURE_EXPORT_SQL = _CTE + f""", m AS ({_STATION_YEAR_MEANS})
SELECT station, year, avg_temp, avg_prcp, avg_wind FROM m"""
