"""Heat waves, the network's temperature anomaly and gap-filled series over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathervane.operators import anomalies, current
from weathervane.plans.reports import load_observations
from weathervane.plans.stations import UPSERT_CURRENT_OBSERVATIONS_SQL
from weathervane.sources import tables


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's runs of three or more days that are unusually warm for the time of year."""
    return anomalies.heat_waves(current.current_readings(load_observations(spark, data_dir)))


def network_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature anomaly of the whole network against the stations' 1991-2020 normals."""
    means = anomalies.month_means(current.current_readings(load_observations(spark, data_dir)))
    return anomalies.network_anomalies(means)


def gap_filled_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly temperatures without gaps, missing months estimated from stations nearby."""
    tables.ensure_checkpoint_dir(spark)
    means = anomalies.month_means(current.current_readings(load_observations(spark, data_dir))).checkpoint()
    return anomalies.fill_month_gaps(means, tables.read_stations(spark, data_dir))


# Reference SQL (DuckDB) stating what the queries above return -------------------------

READINGS_SQL = f"WITH readings AS (SELECT * FROM ({UPSERT_CURRENT_OBSERVATIONS_SQL}) AS u WHERE temp IS NOT NULL)"
MONTHS_SQL = READINGS_SQL + """, months AS (
SELECT station, CAST(substr(date_raw, 1, 4) AS INTEGER) AS year, CAST(substr(date_raw, 5, 2) AS INTEGER) AS month,
       avg(temp) AS mean
FROM readings WHERE length(date_raw) >= 6 AND substr(date_raw, 5, 2) BETWEEN '01' AND '12' GROUP BY 1, 2, 3)"""

HEAT_WAVES_SQL = READINGS_SQL + """, days AS (
SELECT station, CAST(TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') AS DATE) AS day, avg(temp) AS mean
FROM readings WHERE length(date_raw) >= 8 AND TRY_STRPTIME(substr(date_raw, 1, 8), '%Y%m%d') IS NOT NULL
GROUP BY 1, 2),
limits AS (
SELECT station, month(day) AS month, quantile_disc(mean, 0.9) AS threshold FROM days GROUP BY 1, 2),
hot AS (
SELECT station, day, mean, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run
FROM days JOIN limits USING (station) WHERE month = month(day) AND mean > threshold)
SELECT station, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, max(mean) AS peak_temp
FROM hot GROUP BY station, run HAVING count(*) >= 3"""

NETWORK_TEMPERATURE_ANOMALIES_SQL = MONTHS_SQL + """, normals AS (
SELECT station, month, avg(mean) AS normal FROM months WHERE year BETWEEN 1991 AND 2020 GROUP BY 1, 2),
station_anomalies AS (
SELECT station, year, month, mean - normal AS anomaly FROM months JOIN normals USING (station, month)),
network AS (SELECT year, month, avg(anomaly) AS anomaly FROM station_anomalies GROUP BY 1, 2),
years AS (SELECT year, count(*) AS n_months, avg(anomaly) AS anomaly FROM network GROUP BY 1)
SELECT year, (SELECT count(DISTINCT station) FROM station_anomalies AS s WHERE s.year = years.year) AS n_stations,
       n_months, anomaly, anomaly - lag(anomaly) OVER (ORDER BY year) AS change
FROM years"""

GAP_FILLED_STATION_MONTHS_SQL = MONTHS_SQL + """, normals AS (
SELECT station, month, avg(mean) AS normal FROM months GROUP BY 1, 2),
known AS (SELECT station, year * 12 + month - 1 AS ord, mean, mean - normal AS anomaly
          FROM months JOIN normals USING (station, month)),
series AS (SELECT station, unnest(range(min(ord), max(ord) + 1)) AS ord FROM known GROUP BY station),
near AS (
SELECT DISTINCT a.station, b.station AS neighbour FROM stations AS a JOIN stations AS b ON a.station <> b.station
AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 1200),
shifts AS (
SELECT near.station, known.ord, avg(anomaly) AS shift, count(*) AS n
FROM near JOIN known ON known.station = near.neighbour GROUP BY 1, 2)
SELECT s.station, printf('%04d%02d', s.ord // 12, s.ord % 12 + 1) AS period, coalesce(k.mean, normal + shift) AS temp,
       CASE WHEN k.mean IS NOT NULL THEN 'observed' WHEN normal + shift IS NOT NULL THEN 'estimated'
            ELSE 'missing' END AS source,
       CASE WHEN k.mean IS NULL AND normal + shift IS NOT NULL THEN n ELSE 0 END AS n_neighbours
FROM series AS s LEFT JOIN known AS k ON k.station = s.station AND k.ord = s.ord
LEFT JOIN normals AS m ON m.station = s.station AND m.month = s.ord % 12 + 1
LEFT JOIN shifts AS h ON h.station = s.station AND h.ord = s.ord"""
