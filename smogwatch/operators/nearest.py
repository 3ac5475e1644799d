"""Nearest places on the globe, without comparing every pair.

Places are points in space on a unit sphere, so neither the poles nor the date line need care. Space is cut into
cubes, each into 64 smaller ones, and so on. For each point the search goes down from large cubes to small ones and
keeps only those that can hold the nearest target: a cube's members lie at most its diagonal farther apart than any
one of them. A few cubes a point remain at each level, however many targets there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MAX_LEVEL = 8  # cubes of about 200 m
PER_CUBE = 64  # targets that a point may be compared with one by one


def valid_place(lat: str = "lat", lon: str = "lon") -> Column:
    """Coordinates are present and on the globe."""
    return F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    part = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def in_space(places: DataFrame) -> DataFrame:
    """``places`` with one longitude for each meridian, and their position as ``x``, ``y`` and ``z``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    one_lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    return places.withColumn("lon", one_lon).withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """The number of the cube that a position lies in: 20 bits for each axis."""
    per_axis = 4 ** level
    axis = lambda v: F.least(F.floor((F.col(v) + 1) / 2 * per_axis), F.lit(per_axis - 1))
    return axis("x") + F.shiftleft(axis("y"), 20) + F.shiftleft(axis("z"), 40)


def _levels(spots: DataFrame, per_cube: int) -> int:
    """How far to go down until no cube holds more than ``per_cube`` targets."""
    cubes = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), _cube(n).alias("cube")) for n in range(MAX_LEVEL + 1)]))
    fullest = (spots.select(cubes.alias("at")).groupBy("at").count().groupBy("at.level").agg(F.max("count").alias("n"))
               .where(F.col("n") > per_cube))
    return min(MAX_LEVEL, fullest.count())  # deeper cubes are never fuller


def nearest(points: DataFrame, targets: DataFrame, per_cube: int = PER_CUBE) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for each row of ``points``; NULL where there are no targets.

    Both tables have ``id``, ``lat`` and ``lon`` with valid coordinates, and ``id`` is unique among the points. Of
    equally near targets the one with the smallest id is taken.
    """
    spots = in_space(targets.select("id", "lat", "lon")).groupBy("lat", "lon", "x", "y", "z").agg(F.min("id").alias("id"))
    levels = _levels(spots, per_cube)
    here = ["id", "lat", "lon", "x", "y", "z"]
    found = in_space(points.select("id", "lat", "lon")).select(*here, F.lit(0).cast("long").alias("cube"))
    for level in range(1, levels + 1):
        cubes = (spots.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner"))
                 .agg(F.min(F.struct("id", "x", "y", "z")).alias("member")))
        apart = F.sqrt(sum((F.pow(F.col(v) - F.col(f"member.{v}"), F.lit(2.0)) for v in "xyz"), F.lit(0.0)))
        diagonal = math.sqrt(3) * 2 / 4 ** level + 1e-9
        found = (found.join(cubes, "cube").select(*here, F.col("inner").alias("cube"), apart.alias("apart"))
                 .withColumn("least", F.min("apart").over(Window.partitionBy("id")))
                 .where(F.col("apart") <= F.col("least") + diagonal).select(*here, "cube"))
    there = spots.select(_cube(levels).alias("cube"), F.col("id").alias("nearest_id"), F.col("lat").alias("to_lat"),
                         F.col("lon").alias("to_lon"))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    best = (found.join(there, "cube").groupBy("id")
            .agg(F.min(F.struct(away.alias("distance_km"), "nearest_id")).alias("best")))
    return points.select("id").join(best, "id", "left").select("id", "best.nearest_id", "best.distance_km")
