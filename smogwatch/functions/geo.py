"""GeoJSON points, features and documents as Spark structs and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# to_json keeps nulls and writes instants with microseconds and an offset.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def to_json(col: Column) -> Column:
    return F.to_json(col, JSON_OPTIONS)


def point(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """GeoJSON Point ``{type, coordinates: [lon, lat]}``; NULL unless both are set."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    geom = F.struct(F.lit("Point").alias("type"),
                    F.array(lon_c.cast("double"), lat_c.cast("double")).alias("coordinates"))
    return F.when(lon_c.isNotNull() & lat_c.isNotNull(), geom)


def located(lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def feature(properties: list[str | Column], lon: str = "lon", lat: str = "lat") -> Column:
    """A GeoJSON Feature struct with the given columns as properties."""
    props = [F.col(p) if isinstance(p, str) else p for p in properties]
    return F.struct(
        F.lit("Feature").alias("type"),
        point(lon, lat).alias("geometry"),
        F.struct(*props).alias("properties"),
    )


def feature_collection(ranked_features: Column) -> Column:
    """FeatureCollection struct from an array of ``struct(rank, feature)``.

    ``collect_list`` does not keep order, so features travel with an explicit
    rank and are sorted inside the array before the rank is dropped.
    """
    ordered = F.transform(F.array_sort(ranked_features), lambda x: x["feature"])
    return F.struct(F.lit("FeatureCollection").alias("type"), ordered.alias("features"))
