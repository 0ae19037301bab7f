"""Geographic distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in miles between two points given in degrees, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    longitude_scale = cos(radians(latitude_a)) * cos(radians(latitude_b))
    hav_angle = haversine(latitude_b - latitude_a) + longitude_scale * haversine(
        longitude_b - longitude_a
    )
    clamped = when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_MILES * asin(sqrt(clamped))
