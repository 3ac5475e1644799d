"""Queries for analysts: how far stations can be trusted, current air quality, episodes and detection times."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import confirmation, dedup, episodes, hourly, reports, scoring
from smogwatch.plans.sql import AQI, aqi_case
from smogwatch.session import materialize, read_table, use_utc

log = logging.getLogger(__name__)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


_USABLE = """pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value)
      AND ts IS NOT NULL AND sensor_id IS NOT NULL"""


def low_cost_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each PurpleAir sensor against the nearest AirNow station, to see how far its readings can be trusted."""
    return hourly.low_cost_bias(_table(spark, data_dir, "readings"))


_PAIRS_SQL = f"""
WITH used AS (
  SELECT *, date_trunc('hour', ts) AS hour FROM readings
  WHERE {_USABLE} AND source IN ('purpleair', 'airnow')
    AND lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180 AND NOT isnan(lat) AND NOT isnan(lon)),
places AS (
  SELECT source, sensor_id, radians(lat) AS lat, radians(lon) AS lon FROM used
  QUALIFY row_number() OVER (PARTITION BY source, sensor_id ORDER BY ts DESC, id DESC) = 1),
means AS (SELECT source, sensor_id, hour, avg(value) AS mean FROM used GROUP BY ALL),
apart AS (
  SELECT p.sensor_id, a.sensor_id AS station_id,
         2 * 6371 * asin(least(1, sqrt(sin((p.lat - a.lat) / 2) ** 2
                                       + cos(p.lat) * cos(a.lat) * sin((p.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM (SELECT * FROM places WHERE source = 'purpleair') p
  LEFT JOIN (SELECT * FROM places WHERE source = 'airnow') a ON true),
pairs AS (
  SELECT * FROM apart QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY distance_km, station_id) = 1),
shared AS (
  SELECT q.sensor_id, p.mean AS sensor_mean, a.mean AS station_mean
  FROM pairs q
  JOIN means p ON p.source = 'purpleair' AND p.sensor_id = q.sensor_id
  JOIN means a ON a.source = 'airnow' AND a.sensor_id = q.station_id AND a.hour = p.hour)
"""
LOW_COST_BIAS_SQL = f"""{_PAIRS_SQL}
SELECT sensor_id, station_id, distance_km, count(sensor_mean) AS shared_hours, avg(sensor_mean) AS sensor_avg,
       avg(station_mean) AS station_avg
FROM pairs LEFT JOIN shared USING (sensor_id) GROUP BY ALL
"""


def purpleair_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """PurpleAir readings brought to the level of the AirNow stations near them, by one line for the whole network."""
    readings = _table(spark, data_dir, "readings")
    intercept, slope, points = hourly.fit_correction(readings)
    log.info("corrected = %g + %g * value, from %d shared hours", intercept, slope, points)
    return materialize(hourly.corrected(readings, intercept, slope), "corrected")


PURPLEAIR_CORRECTION_SQL = f"""{_PAIRS_SQL},
line AS (
  SELECT CASE WHEN min(sensor_mean) < max(sensor_mean) THEN regr_intercept(station_mean, sensor_mean) ELSE 0 END AS a,
         CASE WHEN min(sensor_mean) < max(sensor_mean) THEN regr_slope(station_mean, sensor_mean) ELSE 1 END AS b
  FROM shared)
SELECT id, value, greatest(a + b * value, 0) AS corrected FROM readings, line
WHERE source = 'purpleair' AND pollutant = 'pm25' AND value >= 0 AND value <= 1000 AND NOT isnan(value)
"""


def nowcast_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EPA NowCast of every sensor and hour."""
    return hourly.nowcast_aqi(_table(spark, data_dir, "readings"))


NOWCAST_AQI_SQL = f"""
WITH means AS (
  SELECT sensor_id, date_trunc('hour', ts) AS hour, avg(value) AS c FROM readings WHERE {_USABLE} GROUP BY ALL),
seen AS (  -- each hour's mean counts for the hour itself and the eleven after it
  SELECT sensor_id, hour + INTERVAL 1 HOUR * i AS hour, i, c FROM means, range(12) r(i)),
spread AS (
  SELECT sensor_id, hour, CASE WHEN max(c) = 0 THEN 1 ELSE greatest(min(c) / max(c), 0.5) END AS w
  FROM seen GROUP BY ALL HAVING count(*) FILTER (WHERE i < 3) >= 2),
cast_ AS (
  SELECT sensor_id, hour, CAST(count(*) AS INTEGER) AS hours, sum(w ** i * c) / sum(w ** i) AS nowcast
  FROM seen JOIN spread USING (sensor_id, hour) GROUP BY ALL)
SELECT *, {aqi_case('round(nowcast, 6)')} AS aqi, {aqi_case('round(nowcast, 6)', pick_index=False)} AS category FROM cast_
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's breaches joined into episodes of bad air, with their start, end and peak."""
    return episodes.pollution_episodes(_table(spark, data_dir, "readings"))


POLLUTION_EPISODES_SQL = f"""
WITH breaches AS (
  SELECT sensor_id, ts, value, {AQI} AS aqi FROM readings WHERE {_USABLE} AND {AQI} >= 101),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM breaches WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS breaches, max(aqi) AS peak_aqi,
       arg_min(ts, (-aqi, ts)) AS peak_at, avg(value) AS avg_value
FROM numbered GROUP BY sensor_id, episode
"""


def archive_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings against live ones of the same OpenAQ location, hour by hour."""
    return hourly.archive_vs_live(_table(spark, data_dir, "readings"), _table(spark, data_dir, "openaq_sensors"))


ARCHIVE_VS_LIVE_SQL = f"""
WITH placed AS (
  SELECT CASE WHEN source = 'openaq' THEN location_id ELSE r.sensor_id END AS location_id, source,
         date_trunc('hour', ts) AS hour, value
  FROM (SELECT * FROM readings WHERE {_USABLE} AND source IN ('openaq', 'openaq_archive')) r
  LEFT JOIN openaq_sensors s ON r.source = 'openaq' AND r.sensor_id = s.sensor_id)
SELECT location_id, hour, count(*) FILTER (WHERE source <> 'openaq') AS archive_rows,
       count(*) FILTER (WHERE source = 'openaq') AS live_rows, avg(value) FILTER (WHERE source <> 'openaq') AS archive_avg,
       avg(value) FILTER (WHERE source = 'openaq') AS live_avg
FROM placed WHERE location_id IS NOT NULL GROUP BY ALL
"""


def alert_dedup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time between a sensor's alerts, to tune how long repeats are suppressed."""
    candidates = scoring.breaches(_table(spark, data_dir, "readings"))
    return episodes.alert_gaps(materialize(dedup.batch_alert_dedup(candidates, 3600), "emitted"))


def detection_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much sooner the alert stream finds breaches than an hourly batch run would, by severity."""
    return reports.detection_lanes(_table(spark, data_dir, "alerts"))


DETECTION_LANES_SQL = """
WITH once AS (
  SELECT source, sensor_id, pollutant, value, level, lat, lon, ts, min(ingested_at) AS written
  FROM alerts WHERE ts IS NOT NULL GROUP BY ALL),
delays AS (
  SELECT level, (epoch_us(written) - epoch_us(ts)) / 1e6 AS stream, 3600 - epoch_us(ts) % 3600000000 / 1e6 AS batch
  FROM once)
SELECT level, count(*) AS alerts, avg(stream) AS stream_avg, max(stream) AS stream_max, avg(batch) AS batch_avg,
       max(batch) AS batch_max, count(*) FILTER (WHERE stream < batch) AS stream_first
FROM delays GROUP BY level
"""


def alert_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert against the nearest other station of the same hour, to tell real pollution from a faulty sensor."""
    return confirmation.confirmed_alerts(_table(spark, data_dir, "alerts"), _table(spark, data_dir, "readings"))


ALERT_CONFIRMATION_SQL = f"""
WITH stations AS (
  SELECT id, sensor_id, ts, {AQI} AS aqi, radians(lat) AS lat, radians(lon) AS lon FROM readings
  WHERE {_USABLE} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
numbered AS (SELECT row_number() OVER () AS rowid, * FROM alerts),
places AS (SELECT rowid AS n, id, sensor_id, ts, lat AS deg, lon AS deg_lon, radians(lat) AS lat, radians(lon) AS lon FROM numbered),
apart AS (
  SELECT a.n, s.sensor_id, s.aqi, s.id, abs(epoch_us(s.ts) - epoch_us(a.ts)) AS gap,
         2 * 6371 * asin(least(1, sqrt(sin((a.lat - s.lat) / 2) ** 2
                                       + cos(a.lat) * cos(s.lat) * sin((a.lon - s.lon) / 2) ** 2))) AS distance_km
  FROM places a JOIN stations s ON s.ts >= a.ts - INTERVAL 1 HOUR AND s.ts <= a.ts + INTERVAL 1 HOUR
    AND s.sensor_id IS DISTINCT FROM a.sensor_id
  WHERE a.deg BETWEEN -90 AND 90 AND a.deg_lon BETWEEN -180 AND 180),
best AS (SELECT * FROM apart QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_km, gap, id) = 1)
SELECT a.id, b.sensor_id AS station_id, b.distance_km, b.aqi AS station_aqi, b.aqi >= 101 AS confirmed
FROM numbered a LEFT JOIN best b ON a.rowid = b.n
"""
