"""Geospatial expressions for coordinates, distances and geohashes."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asin,
    atan2,
    cos,
    floor,
    getbit,
    hypot,
    lit,
    nanvl,
    radians,
    shiftright,
    sin,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# The geohash base-32 alphabet.
_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _parse_degrees(text: Column, limit: float) -> Column:
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= limit), value)


def parse_position(lon_text: Column, lat_text: Column) -> Column:
    """Parse two strings into ``struct(lon, lat)``. Return null unless both are decimal degrees within range."""
    lon = _parse_degrees(lon_text, 180.0)
    lat = _parse_degrees(lat_text, 90.0)
    return when(lon.isNotNull() & lat.isNotNull(), make_point(lon, lat))


def make_point(lon: Column, lat: Column) -> Column:
    """Build ``struct(lon, lat)`` from two numeric columns."""
    return struct(lon.alias("lon"), lat.alias("lat"))


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance between two points, or null if either is null."""
    lat_term = sin(radians(b["lat"] - a["lat"]) / 2) ** 2
    lon_term = sin(radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    # For antipodal points, floating-point error can push the haversine just above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def to_cartesian_km(point: Column) -> dict[str, Column]:
    """Convert a point to geocentric ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def from_cartesian(x: Column, y: Column, z: Column) -> Column:
    """Convert a geocentric direction vector to ``struct(lon, lat)``. Inverse of :func:`to_cartesian_km`."""
    return make_point(F.degrees(atan2(y, x)), F.degrees(atan2(z, hypot(x, y))))


def _axis_cell_index(degrees: Column, extent: float, bits: int) -> Column:
    """Return the cell index along one axis.

    Cell boundaries are exactly representable as doubles, so the boundary check corrects any rounding error.
    """
    cell_width = extent / 2**bits
    estimate = floor(degrees / cell_width)
    cell = estimate - (estimate * cell_width > degrees).cast("long") + 2 ** (bits - 1)
    return cell - (cell == 2**bits).cast("long")


def geohash(point: Column, length: int = 6) -> Column:
    """Encode a point as a geohash. A point on a boundary belongs to the cell to its east or north."""
    if not 1 <= length <= 12:
        raise ValueError("a geohash has 1 to 12 characters")
    axis_bits = [(5 * length + 1) // 2, 5 * length // 2]
    cells = array(
        _axis_cell_index(point["lon"], 360.0, axis_bits[0]),
        _axis_cell_index(point["lat"], 180.0, axis_bits[1]),
    )

    def get_bit(position: Column) -> Column:
        axis = position % 2
        return getbit(
            cells[axis], lit(axis_bits)[axis] - 1 - shiftright(position, 1)
        ).cast("int")

    def encode_char(index: Column) -> Column:
        value = reduce(
            add,
            (get_bit(5 * index + offset) * 2 ** (4 - offset) for offset in range(5)),
        )
        return substring(lit(_GEOHASH_ALPHABET), value + 1, 1)

    return when(
        point.isNotNull(),
        array_join(transform(lit(list(range(length))), encode_char), ""),
    )
