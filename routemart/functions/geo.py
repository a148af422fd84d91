"""Distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    haversine = f"""
        pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({to_latitude}))
        * pow(sin(radians({to_longitude} - {longitude}) / 2), 2)"""
    # Rounding can push the haversine of antipodal points just above 1, where asin returns NaN.
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert a point to geocentric ``x``, ``y`` and ``z`` coordinates in km.

    A grid over these coordinates needs no special cases at the poles or the antimeridian, and the
    Euclidean distance between two points never exceeds their great-circle distance.
    """
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    unit_vector = {
        "x": f"cos({lat_rad}) * cos({lon_rad})",
        "y": f"cos({lat_rad}) * sin({lon_rad})",
        "z": f"sin({lat_rad})",
    }
    return {
        axis: F.expr(f"{EARTH_RADIUS_KM}D * {coord}")
        for axis, coord in unit_vector.items()
    }
