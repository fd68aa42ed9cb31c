"""Distances between points given as ``(lat, lon)`` column pairs, in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from celltrail.functions.columns import ColumnOrName, column

Point = tuple[ColumnOrName, ColumnOrName]

EARTH_RADIUS_METRES = 6_371_000.0
DEFAULT_POINT_COLUMNS: Point = ("lat", "lon")


def is_valid_coordinate(point: Point = DEFAULT_POINT_COLUMNS) -> Column:
    """Check that lat is in [-90, 90] and lon in [-180, 180]. False for NaN; null or false if a coordinate is null."""
    lat, lon = point
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def squared_distance_degrees(
    start: Point, end: Point = DEFAULT_POINT_COLUMNS
) -> Column:
    """Return the squared Euclidean distance, treating latitude and longitude as planar coordinates."""
    dlat, dlon = (
        column(end_coord) - column(start_coord)
        for start_coord, end_coord in zip(start, end)
    )
    return dlat * dlat + dlon * dlon


def great_circle_metres(start: Point, end: Point = DEFAULT_POINT_COLUMNS) -> Column:
    """Return the haversine distance in metres: exactly 0 for identical points, null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(column, (*start, *end))
    sin_dlat = sin(radians(lat2 - lat1) / 2)
    sin_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_dlon * sin_dlon
    )
    # Clamp to 1, since floating-point error can push the value slightly higher for antipodal points.
    return (
        2
        * EARTH_RADIUS_METRES
        * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
