"""Queries over the reading history: scoring, filters, trends, hotspots, integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.functions.geo import point
from smogwatch.operators import dedup, documents, integrity, quality, reports, scoring, stations, trends
from smogwatch.plans.sql import AQI, CATEGORY
from smogwatch.session import read_table, use_utc


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "readings")


def aqi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """EPA AQI and category for every PM2.5 reading."""
    return scoring.aqi_scores(_readings(spark, data_dir))


AQI_SCORES_SQL = f"SELECT id, {AQI} AS aqi, {CATEGORY} AS category FROM readings WHERE pollutant = 'pm25'"


def breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PM2.5 reading at or above the alert AQI, shaped as an alert."""
    return scoring.breaches(_readings(spark, data_dir))


BREACHES_SQL = f"""
SELECT id, source, sensor_id, pollutant, CAST({AQI} AS DOUBLE) AS value, {CATEGORY} AS level,
       lat, lon, ts
FROM readings WHERE pollutant = 'pm25' AND {AQI} >= 101
"""


def plausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without PM2.5 sentinels, spikes, NaN or missing values."""
    return quality.plausible_readings(_readings(spark, data_dir))


PLAUSIBLE_READINGS_SQL = """
SELECT * FROM readings
WHERE pollutant IS DISTINCT FROM 'pm25' OR (value >= 0 AND value <= 1000 AND NOT isnan(value))
"""


def bbox_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inside the continental box, bounds inclusive."""
    return quality.bbox_readings(_readings(spark, data_dir))


BBOX_READINGS_SQL = """
SELECT * FROM readings
WHERE lon >= -125 AND lon <= -66 AND lat >= 24 AND lat <= 50 AND NOT isnan(lon) AND NOT isnan(lat)
"""


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the quality filters drop, with the first failing reason."""
    return quality.rejected_readings(_readings(spark, data_dir))


REJECTED_READINGS_SQL = """
SELECT * FROM (
  SELECT id, source, sensor_id, value,
    CASE WHEN pollutant = 'pm25' AND (value IS NULL OR isnan(value) OR value < 0 OR value > 1000)
           THEN 'implausible'
         WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
         WHEN NOT (lon >= -125 AND lon <= -66 AND lat >= 24 AND lat <= 50)
              OR isnan(lon) OR isnan(lat) THEN 'outside_box'
    END AS reason
  FROM readings) r
WHERE reason IS NOT NULL
"""


def reading_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's GeoJSON point, NULL without both coordinates."""
    return _readings(spark, data_dir).select("id", point("lon", "lat").alias("geom"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum per sensor, pollutant and UTC month over all readings."""
    return trends.monthly_trends(_readings(spark, data_dir))


MONTHLY_TRENDS_SQL = """
SELECT sensor_id, pollutant, date_trunc('month', ts) AS month,
       avg(value) AS avg_value, max(value) AS max_value
FROM readings GROUP BY ALL
"""


def trend_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's ten-row sample of the trends."""
    return trends.trend_sample(trends.monthly_trends(_readings(spark, data_dir)), k=10)


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile: calendar-month statistics pooled across years."""
    return trends.seasonal_trends(_readings(spark, data_dir))


SEASONAL_TRENDS_SQL = """
SELECT sensor_id, pollutant, CAST(month(ts) AS INTEGER) AS month_of_year,
       avg(value) AS avg_value, max(value) AS max_value,
       count(DISTINCT year(ts)) AS n_years, count(*) AS n_rows
FROM readings WHERE ts IS NOT NULL GROUP BY ALL
"""


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 rows, distinct stations and distinct sources (exact)."""
    return reports.coverage(_readings(spark, data_dir))


COVERAGE_SQL = """
SELECT count(*) AS readings, count(DISTINCT sensor_id) AS stations, count(DISTINCT source) AS sources
FROM readings WHERE pollutant = 'pm25'
"""


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage with sketch-based distinct estimates."""
    return reports.approx_coverage(_readings(spark, data_dir))


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-degree cells with their PM2.5 breach counts and shares."""
    return reports.hotspot_cells(_readings(spark, data_dir))


HOTSPOT_CELLS_SQL = f"""
SELECT floor(lat / 0.5) * 0.5 AS cell_lat, floor(lon / 0.5) * 0.5 AS cell_lon,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (WHERE {AQI} >= 101) AS n_breaches,
       (count(*) FILTER (WHERE {AQI} >= 101)) / count(*) AS breach_share,
       avg(value) AS mean_value
FROM readings
WHERE pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value) AND ts IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
"""


def hotspot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sensors with the most PM2.5 breaches."""
    return reports.hotspot_sensors(_readings(spark, data_dir))


HOTSPOT_SENSORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_breaches DESC, sensor_id) AS INTEGER) AS rank, *
FROM (
  SELECT sensor_id, count(*) FILTER (WHERE {AQI} >= 101) AS n_breaches, count(*) AS n_readings,
         max({AQI}) AS max_aqi
  FROM readings
  WHERE pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value) AND ts IS NOT NULL
    AND sensor_id IS NOT NULL
  GROUP BY sensor_id) s
WHERE n_breaches > 0
ORDER BY n_breaches DESC, sensor_id LIMIT 20
"""


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest located PM2.5 reading per sensor among the 5,000 newest, scored."""
    return stations.station_snapshot(_readings(spark, data_dir), cap=stations.STATION_CAP)


def station_latest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest located PM2.5 reading per sensor over the whole history, scored."""
    return stations.station_snapshot(_readings(spark, data_dir), cap=None)


_STATION_SQL = """
WITH located AS (
  SELECT * FROM readings WHERE pollutant = 'pm25' AND lat IS NOT NULL AND lon IS NOT NULL
  {cap}),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC NULLS FIRST, id DESC) AS rn
  FROM located)
SELECT sensor_id, source,
       CASE WHEN isnan(value) THEN value ELSE CAST(printf('%.1f', value) AS DOUBLE) END AS value,
       {aqi} AS aqi, {category} AS category, lat, lon, ts
FROM newest WHERE rn = 1 AND value IS NOT NULL AND value >= 0
"""
STATION_LATEST_ALL_SQL = _STATION_SQL.format(cap="", aqi=AQI, category=CATEGORY)
STATION_SNAPSHOT_SQL = _STATION_SQL.format(
    cap="ORDER BY ts DESC NULLS FIRST, id DESC LIMIT 5000", aqi=AQI, category=CATEGORY)


def batch_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert history rebuilt from readings with batch-independent repeat suppression."""
    return dedup.batch_alert_dedup(scoring.breaches(_readings(spark, data_dir)), 3600)


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids shared by more than one provider."""
    return integrity.id_collisions(_readings(spark, data_dir))


ID_COLLISIONS_SQL = """
SELECT sensor_id, count(DISTINCT source) AS n_sources, list_sort(list(DISTINCT source)) AS sources,
       count(*) AS n_rows
FROM readings WHERE sensor_id IS NOT NULL AND source IS NOT NULL
GROUP BY sensor_id HAVING count(DISTINCT source) >= 2
"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column but the id."""
    return integrity.repeated_readings(_readings(spark, data_dir))


REPEATED_READINGS_SQL = """
SELECT id, first_id FROM (
  SELECT id, min(id) OVER (PARTITION BY source, sensor_id, pollutant, value, unit, lat, lon, ts) AS first_id
  FROM readings) r
WHERE id <> first_id
"""


def station_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station map document over the capped station snapshot."""
    return documents.station_geojson(stations.station_snapshot(_readings(spark, data_dir)))


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC month, the share of hours with a plausible PM2.5 reading."""
    return reports.sensor_uptime(_readings(spark, data_dir))


SENSOR_UPTIME_SQL = """
SELECT sensor_id, month, count(*) AS hours_with_data,
       CAST(epoch(month + INTERVAL 1 MONTH) - epoch(month) AS BIGINT) // 3600 AS hours_in_month,
       count(*) / ((epoch(month + INTERVAL 1 MONTH) - epoch(month)) / 3600) AS uptime
FROM (SELECT DISTINCT sensor_id, date_trunc('month', ts) AS month, date_trunc('hour', ts) AS hour
      FROM readings
      WHERE pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value)
        AND ts IS NOT NULL AND sensor_id IS NOT NULL) h
GROUP BY sensor_id, month
"""


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day, the mean plausible PM2.5 concentration and its AQI."""
    return reports.daily_aqi(_readings(spark, data_dir))


DAILY_AQI_SQL = f"""
SELECT sensor_id, day, n_readings, value AS mean_value,
       {AQI} AS aqi, {CATEGORY} AS category
FROM (SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n_readings, avg(value) AS value
      FROM readings
      WHERE pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value)
        AND ts IS NOT NULL AND sensor_id IS NOT NULL
      GROUP BY ALL) d
"""
