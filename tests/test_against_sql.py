"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from smogwatch.plans import alerts, analysis, readings
from tests.compare import assert_same_rows, duck

CASES = [
    ("aqi_scores", readings.aqi_scores, readings.AQI_SCORES_SQL),
    ("breaches", readings.breaches, readings.BREACHES_SQL),
    ("plausible_readings", readings.plausible_readings, readings.PLAUSIBLE_READINGS_SQL),
    ("bbox_readings", readings.bbox_readings, readings.BBOX_READINGS_SQL),
    ("rejected_readings", readings.rejected_readings, readings.REJECTED_READINGS_SQL),
    ("monthly_trends", readings.monthly_trends, readings.MONTHLY_TRENDS_SQL),
    ("seasonal_trends", readings.seasonal_trends, readings.SEASONAL_TRENDS_SQL),
    ("coverage", readings.coverage, readings.COVERAGE_SQL),
    ("hotspot_cells", readings.hotspot_cells, readings.HOTSPOT_CELLS_SQL),
    ("hotspot_sensors", readings.hotspot_sensors, readings.HOTSPOT_SENSORS_SQL),
    ("station_snapshot", readings.station_snapshot, readings.STATION_SNAPSHOT_SQL),
    ("station_latest_all", readings.station_latest_all, readings.STATION_LATEST_ALL_SQL),
    ("id_collisions", readings.id_collisions, readings.ID_COLLISIONS_SQL),
    ("repeated_readings", readings.repeated_readings, readings.REPEATED_READINGS_SQL),
    ("sensor_uptime", readings.sensor_uptime, readings.SENSOR_UPTIME_SQL),
    ("daily_aqi", readings.daily_aqi, readings.DAILY_AQI_SQL),
    ("alerts_by_level", alerts.alerts_by_level, alerts.ALERTS_BY_LEVEL_SQL),
    ("alert_latency", alerts.alert_latency, alerts.ALERT_LATENCY_SQL),
    ("latency_by_source", alerts.latency_by_source, alerts.LATENCY_BY_SOURCE_SQL),
    ("recent_alerts", alerts.recent_alerts, alerts.RECENT_ALERTS_SQL),
    ("monthly_alert_counts", alerts.monthly_alert_counts, alerts.MONTHLY_ALERT_COUNTS_SQL),
    ("alert_repeats", alerts.alert_repeats, alerts.ALERT_REPEATS_SQL),
    ("low_cost_bias", analysis.low_cost_bias, analysis.LOW_COST_BIAS_SQL),
    ("purpleair_correction", analysis.purpleair_correction, analysis.PURPLEAIR_CORRECTION_SQL),
    ("nowcast_aqi", analysis.nowcast_aqi, analysis.NOWCAST_AQI_SQL),
    ("pollution_episodes", analysis.pollution_episodes, analysis.POLLUTION_EPISODES_SQL),
    ("archive_vs_live", analysis.archive_vs_live, analysis.ARCHIVE_VS_LIVE_SQL),
    ("detection_lanes", analysis.detection_lanes, analysis.DETECTION_LANES_SQL),
    ("alert_confirmation", analysis.alert_confirmation, analysis.ALERT_CONFIRMATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, query, sql):
    from tests.conftest import data_dir
    d = data_dir(folder)
    got = query(spark, d).collect()
    want = duck(d, sql)
    assert_same_rows(got, want, rel=1e-9)
