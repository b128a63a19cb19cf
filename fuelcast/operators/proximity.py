"""Compare stations with their competitors nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def nearby_prices(board: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Each station's price against those of other stations within ``radius_km``.

    ``board`` holds one row per (station_id, fuel_type) with country_code,
    price, latitude and longitude.  Positions are placed in cubes of space at
    least ``radius_km`` wide, so competitors lie in the same or an adjoining
    cube, also at the poles and across the 180th meridian, and the join is an
    equality join on the cube.
    """
    edge = max(radius_km * 1.001, 1.0)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = board.select("country_code", "fuel_type", "station_id", "price", "latitude", "longitude",
                          *[F.floor(v * (EARTH_RADIUS_KM / edge)).alias(k) for k, v in axes.items()])
    around = placed
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    own, other = around.alias("own"), placed.alias("other")
    # Every row also meets itself, so that one without competitors stays.
    met = own.join(other, ["country_code", "fuel_type", *axes]).where(
        _distance_km(F.col("own.latitude"), F.col("own.longitude"), F.col("other.latitude"), F.col("other.longitude"))
        <= radius_km)
    rival = F.when(F.col("own.station_id") != F.col("other.station_id"), F.col("other.price"))
    return (met.select(F.col("own.station_id"), "fuel_type", F.col("own.price").alias("price"), rival.alias("rival"))
            .groupBy("station_id", "fuel_type", "price").agg(
                F.count("rival").alias("competitors"),
                F.count_if(F.col("rival") < F.col("price")).alias("cheaper_competitors"),
                F.min("rival").alias("min_competitor_price"),
                F.avg("rival").alias("avg_competitor_price")))
