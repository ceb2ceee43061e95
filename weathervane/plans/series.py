"""Station series over the landing tables: level shifts, trends by rank and season, records, neighbours, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathervane.operators import anomalies, current, series
from weathervane.plans.anomalies import MONTHS_SQL, READINGS_SQL
from weathervane.plans.reports import SEASON_ROWS_SQL, load_observations
from weathervane.plans.sql_parts import OBSERVATIONS_CTE, measure_sums
from weathervane.plans.stations import STATION_YEARLY_TRENDS_SQL, UPSERT_CURRENT_OBSERVATIONS_SQL
from weathervane.sources import tables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_readings(load_observations(spark, data_dir))


def _month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month means, cut off from the readings, as several steps read them."""
    tables.ensure_checkpoint_dir(spark)
    return anomalies.month_means(_current(spark, data_dir)).checkpoint()


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of each station's temperature level against its neighbours, as after a move or a new instrument."""
    means = _month_means(spark, data_dir)
    return series.break_points(series.neighbour_differences(means, tables.read_stations(spark, data_dir)))


def homogenised_network_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature anomaly of the network after levelling each station's jumps."""
    means = _month_means(spark, data_dir)
    differences = series.neighbour_differences(means, tables.read_stations(spark, data_dir))
    return series.homogenised_anomalies(means, series.break_points(differences).checkpoint())


def station_rank_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station's yearly temperature, precipitation and wind rise or fall steadily, by ranks."""
    return series.rank_trends(load_observations(spark, data_dir))


def station_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly temperatures split into trend, season and rest."""
    return series.decomposition(anomalies.month_means(_current(spark, data_dir)))


def similar_station_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stations with nearly the same yearly course, so that one can stand in for the other."""
    return series.similar_courses(anomalies.month_means(_current(spark, data_dir)))


def last_known_nearby_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in for every missing temperature: the newest reading known nearby by that day."""
    tables.ensure_checkpoint_dir(spark)
    # A checkpoint keeps every column it is given, so those nobody reads are left out before the readings are merged.
    readings = _current(spark, data_dir).select("station", "date_raw", "temp").checkpoint()
    return series.nearby_readings(readings, tables.read_stations(spark, data_dir))


def temperature_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heat and cold records broken per year, over all stations."""
    return series.temperature_records(_current(spark, data_dir))


def climate_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and means by country, year, season and every combination of them."""
    return series.totals_by_level(load_observations(spark, data_dir), tables.read_stations(spark, data_dir))


# Reference SQL (DuckDB) stating what the queries above return -------------------------

STATION_RANK_TRENDS_SQL = f"""WITH yearly AS (SELECT * FROM ({STATION_YEARLY_TRENDS_SQL}) AS t),
means AS (SELECT station, CAST(period AS INTEGER) AS year, measure, mean FROM yearly
          UNPIVOT (mean FOR measure IN (avg_temp AS 'temp', avg_prcp AS 'prcp', avg_wind AS 'wind'))),
counted AS (SELECT station, measure, count(*) AS n FROM means GROUP BY 1, 2 HAVING count(*) >= 10),
tied AS (SELECT station, measure, sum(t * (t - 1) * (2 * t + 5)) AS ties
         FROM (SELECT station, measure, count(*) AS t FROM means GROUP BY station, measure, mean) AS g GROUP BY 1, 2),
pairs AS (SELECT a.station, a.measure, CAST(sum(sign(b.mean - a.mean)) AS BIGINT) AS s,
                 median((b.mean - a.mean) / (b.year - a.year)) AS slope
          FROM means AS a JOIN means AS b ON a.station = b.station AND a.measure = b.measure AND a.year < b.year
          GROUP BY 1, 2),
tested AS (SELECT *, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z
           FROM counted JOIN tied USING (station, measure) JOIN pairs USING (station, measure))
SELECT station, measure, n AS n_years, s, z, slope,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM tested"""

SIMILAR_STATION_COURSES_SQL = MONTHS_SQL + """, normals AS (
SELECT station, month, avg(mean) AS normal FROM months GROUP BY 1, 2),
courses AS (SELECT station FROM normals GROUP BY 1 HAVING count(*) = 12)
SELECT a.station AS station_a, b.station AS station_b, sqrt(avg(pow(a.normal - b.normal, 2))) AS distance
FROM normals AS a JOIN normals AS b ON a.month = b.month AND a.station < b.station
WHERE a.station IN (FROM courses) AND b.station IN (FROM courses)
GROUP BY 1, 2 HAVING sqrt(avg(pow(a.normal - b.normal, 2))) <= 20"""

LAST_KNOWN_NEARBY_READINGS_SQL = f"""WITH dated AS (
SELECT station, date_raw, temp, CAST(TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') AS DATE) AS day
FROM ({UPSERT_CURRENT_OBSERVATIONS_SQL}) AS u
WHERE length(date_raw) >= 8 AND TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') IS NOT NULL),
near AS (
SELECT a.station, b.station AS neighbour,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
FROM stations AS a JOIN stations AS b ON a.station <> b.station),
known AS (SELECT station, day, max(date_raw) AS date_raw, arg_max(temp, date_raw) AS temp
          FROM dated WHERE temp IS NOT NULL GROUP BY 1, 2),
newest AS (
SELECT m.station, m.date_raw, m.day, near.neighbour, near.km, k.date_raw AS source_date_raw, k.temp,
       CAST(m.day - k.day AS INTEGER) AS age_days
FROM (SELECT * FROM dated WHERE temp IS NULL) AS m JOIN near ON near.station = m.station AND near.km <= 1200
ASOF JOIN known AS k ON k.station = near.neighbour AND k.day <= m.day),
best AS (SELECT * FROM newest
         QUALIFY row_number() OVER (PARTITION BY station, date_raw ORDER BY age_days, km, neighbour) = 1)
SELECT d.station, d.date_raw, b.neighbour AS source_station, b.source_date_raw, b.temp, b.km AS distance_km, b.age_days
FROM dated AS d LEFT JOIN best AS b USING (station, date_raw) WHERE d.temp IS NULL"""

TEMPERATURE_RECORDS_BY_YEAR_SQL = READINGS_SQL + """, days AS (
SELECT station, CAST(TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') AS DATE) AS day, avg(temp) AS mean
FROM readings WHERE length(date_raw) >= 8 AND TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') IS NOT NULL
GROUP BY 1, 2),
compared AS (
SELECT a.station, a.day, a.mean, max(b.mean) AS highest, min(b.mean) AS lowest
FROM days AS a LEFT JOIN days AS b ON a.station = b.station AND b.day < a.day
AND strftime(a.day, '%m%d') = strftime(b.day, '%m%d') GROUP BY 1, 2, 3)
SELECT CAST(year(day) AS INTEGER) AS year, count(highest) AS n_compared, count(*) FILTER (mean > highest) AS n_high,
       count(*) FILTER (mean < lowest) AS n_low,
       CASE WHEN count(*) FILTER (mean < lowest) > 0
            THEN count(*) FILTER (mean > highest) / count(*) FILTER (mean < lowest) END AS ratio
FROM compared GROUP BY 1"""

CLIMATE_TOTALS_BY_LEVEL_SQL = OBSERVATIONS_CTE + ", placed AS (SELECT s.*, country FROM (" + SEASON_ROWS_SQL + """
) AS s LEFT JOIN stations USING (station))""" + " UNION ALL ".join(f"""
SELECT '{','.join(level) or 'all'}' AS level, {', '.join(
    c if c in level else f'CAST(NULL AS {kind}) AS {c}'
    for c, kind in (('country', 'VARCHAR'), ('season_year', 'INTEGER'), ('season', 'VARCHAR')))},
       {measure_sums()}
FROM placed {'GROUP BY ' + ', '.join(level) if level else 'HAVING count(*) > 0'}""" for level in (
    (), ("country",), ("season_year",), ("season",), ("country", "season_year"), ("country", "season"),
    ("season_year", "season"), ("country", "season_year", "season")))
