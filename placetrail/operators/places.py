"""Place-table analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km
from placetrail.operators.enrich import usable_places


def city_distances(cities: DataFrame) -> DataFrame:
    """Great-circle km between every ordered pair of distinct usable places.

    The output is quadratic in the place table by definition.
    Columns: city_a, city_b, km.
    """
    a = usable_places(cities).select(F.col("city").alias("city_a"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"))
    b = usable_places(cities).select(F.col("city").alias("city_b"), F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"))
    km = haversine_km("lat_a", "lng_a", "lat_b", "lng_b")
    return a.join(b, F.col("city_a") != F.col("city_b")).select("city_a", "city_b", km.alias("km"))
