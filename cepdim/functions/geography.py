"""Places and distances on the earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_place(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are there and in range."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance between two places in degrees, on a sphere of radius 6,371 km."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c.cast("double")) for c in (lat_a, lon_a, lat_b, lon_b))
    chord = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
