"""Alerts against the nearest other station that reported at about the same time."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import ALERT_AQI, aqi_index
from smogwatch.operators.hourly import usable_pm25
from smogwatch.operators.nearest import EARTH_RADIUS_KM, distance_km, in_space, valid_place
from smogwatch.session import materialize

# Cubes along each axis of the space around the globe, from about 6 km wide to 3,000 km; the last holds the whole globe.
_CUBES = (2048, 256, 32, 4, 0)
_REACH = 0.25  # how far an alert looks beyond its place, in cubes; farther, it would have to look into more of them
_SLOTS = 8  # stretches of time that are joined as one


def _cube(x: Column, y: Column, z: Column) -> Column:
    return x + F.shiftleft(y, 20) + F.shiftleft(z, 40)


def _cubes_within(per_axis: int, reach: float) -> Column:
    """The different cubes, up to eight, that hold everything within ``reach`` cubes of a place."""
    ends = {v: [F.floor((F.col(v) + 1) / 2 * per_axis + r) for r in {-reach, reach}] for v in "xyz"}
    return F.array_distinct(F.array(*[_cube(x, y, z) for x in ends["x"] for y in ends["y"] for z in ends["z"]]))


def confirmed_alerts(alerts: DataFrame, readings: DataFrame, window: timedelta = timedelta(hours=1),
                     threshold: int = ALERT_AQI) -> DataFrame:
    """For each alert the nearest other station with a PM2.5 reading within ``window``, and whether it shows bad air too.

    Of equally near readings the nearest in time counts, then the one with the smallest id. ``confirmed`` tells whether
    its AQI reaches ``threshold``. Alerts without a time or place, or that no other station can judge, get NULLs.

    Each station's readings are first reduced to one row for each stretch of ``window``. Alerts then look for stations
    in small cubes of space around them; only those that find none near enough go on to larger ones.
    """
    length = int(window.total_seconds() * 1_000_000)
    time = F.unix_micros("ts")
    rows = in_space(readings.filter(usable_pm25() & valid_place())).select(
        "id", "sensor_id", "lat", "lon", "x", "y", "z", time.alias("time"), F.floor(time / length).alias("slot"),
        aqi_index("value").alias("aqi"))
    stations = materialize(rows.groupBy("slot", "sensor_id", "lat", "lon", "x", "y", "z")
                           .agg(F.min("time").alias("first"), F.max("time").alias("last")), "stations")

    place = ["sensor_id", "lat", "lon", "ts"]
    known = alerts.where(valid_place() & F.col("ts").isNotNull()).select(*place).distinct()  # equal alerts are judged once
    known = materialize(in_space(known.withColumns({f"at_{c}": F.col(c) for c in place})).select(
        F.monotonically_increasing_id().alias("alert"), *[f"at_{c}" for c in place], "lat", "lon", "x", "y", "z", time.alias("at")), "alerts")
    left, found = known, []
    for per_axis in _CUBES:
        reach = _REACH if per_axis else 0.0
        block = lambda t: F.floor(t / (length * _SLOTS))
        blocks = F.array_distinct(F.array(block(F.col("at") - length), block(F.col("at") + length)))
        places = (left.select("alert", "at", "at_sensor_id", F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
                              F.explode(blocks).alias("block"), _cubes_within(per_axis, reach).alias("cubes"))
                  .withColumn("cube", F.explode("cubes")).drop("cubes"))
        there = stations.select("sensor_id", "lat", "lon", "first", "last", block(F.col("first")).alias("block"),
                                _cubes_within(per_axis, 0.0)[0].alias("cube"))
        near = (places.join(there, ["block", "cube"])
                .where((F.col("last") >= F.col("at") - length) & (F.col("first") <= F.col("at") + length)
                       & ~F.col("at_sensor_id").eqNullSafe(F.col("sensor_id")))
                .withColumn("distance_km", distance_km(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon"))))
        if per_axis:
            near = near.where(F.col("distance_km") <= 2 * EARTH_RADIUS_KM * math.asin(reach / per_axis) - 1e-6)
        nearest = near.withColumn("place", F.rank().over(Window.partitionBy("alert").orderBy("distance_km"))).where("place = 1")
        found.append(materialize(nearest.select("alert", "at", F.floor(F.col("first") / length).alias("slot"), "sensor_id", "lat",
                                                "lon", "distance_km"), "nearest"))
        if per_axis:
            left = materialize(left.join(found[-1].select("alert"), "alert", "left_anti"), "alerts")

    apart = F.abs(F.col("time") - F.col("at"))
    best = (reduce(DataFrame.unionByName, found).join(rows, ["slot", "sensor_id", "lat", "lon"]).where(apart <= length)
            .groupBy("alert").agg(F.min(F.struct(apart.alias("apart"), "id", "sensor_id", "distance_km", "aqi")).alias("best")))
    judged = known.select("alert", *[f"at_{c}" for c in place]).join(best, "alert")
    same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in place]
    return (alerts.select("id", *place).join(judged, same, "left")
            .select("id", F.col("best.sensor_id").alias("station_id"), "best.distance_km", F.col("best.aqi").alias("station_aqi"),
                    (F.col("best.aqi") >= threshold).alias("confirmed")))
