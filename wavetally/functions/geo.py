"""Geospatial column expressions for a spherical Earth.

Points are represented as unit vectors, so the antimeridian and the poles need no special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are valid. Missing ones are loaded as (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def unit_vector() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to the unit vector columns ``x``, ``y`` and ``z``."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def degree_cell() -> dict[str, Column]:
    """Return the south-west corner of a row's one-degree cell as ``cell_lat`` and ``cell_lon``."""
    return {
        "cell_lat": F.least(F.floor("latitude"), F.lit(89)).cast("int"),
        "cell_lon": ((F.floor("longitude") + 180) % 360 - 180).cast("int"),
    }


def latitude_of(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return F.degrees(F.atan2(z, F.hypot(x, y)))


def longitude_of(vector: Sequence[Column]) -> Column:
    x, y, _ = vector
    return F.degrees(F.atan2(y, x))


def distance_km(first: Sequence[Column], second: Sequence[Column]) -> Column:
    """Return the great-circle distance between two unit vectors."""
    chord = F.sqrt(sum((a - b) * (a - b) for a, b in zip(first, second, strict=True)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def chord_length(arc_length_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between the two unit vectors."""
    return 2 * math.sin(arc_length_km / (2 * EARTH_RADIUS_KM))
