"""Spherical geometry and Web Mercator projection. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth, and the equatorial radius used by Web Mercator.
EARTH_RADIUS_KM = 6371.0
MERCATOR_RADIUS_M = 6378137.0


def on_globe(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def on_map(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are valid for the Mercator projection, which excludes the poles."""
    return (F.abs(lat) < 90) & (F.abs(lon) <= 180)


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    hav_central_angle = haversine(other_lat - lat) + cos_lat_product * haversine(
        other_lon - lon
    )
    # Clamp to 1: for antipodal points, rounding error can push the value outside the domain of asin.
    distance = (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))
    )
    return F.when(on_globe(lat, lon) & on_globe(other_lat, other_lon), distance)


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Convert coordinates to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]


def mercator_x(lon: Column) -> Column:
    """Project a longitude to a Web Mercator easting, in metres from the prime meridian."""
    return MERCATOR_RADIUS_M * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    """Project a latitude to a Web Mercator northing, in metres from the equator."""
    northing = MERCATOR_RADIUS_M * F.log(F.tan(math.pi / 4 + F.radians(lat) / 2))
    return F.when(lat == 0, 0.0).otherwise(northing)


def mercator_lon(x: Column) -> Column:
    """Convert a Web Mercator easting to longitude. Out-of-bounds values are not wrapped to [-180, 180]."""
    return F.degrees(x / MERCATOR_RADIUS_M)


def mercator_lat(y: Column) -> Column:
    """Convert a Web Mercator northing to latitude."""
    return F.degrees(F.atan(F.sinh(y / MERCATOR_RADIUS_M)))
