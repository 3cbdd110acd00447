"""Distances on the sphere, and grid cells that find what lies near a position.

Cells are cubes in space, not squares of latitude and longitude: they have the same width everywhere, and
neither the poles nor the 180th meridian is an edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two WGS84 positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _axes(lat: str, lon: str) -> list[Column]:
    """The position as three coordinates in kilometres from the Earth's centre."""
    p, q = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS_KM for axis in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))]


def _number(x: Column, y: Column, z: Column) -> Column:
    """One number for the three of a cell, each from -2**20 up to 2**20 (so cells are at least 7 metres wide)."""
    whole = lambda v: v.cast("bigint") + (1 << 20)
    return whole(x) * (1 << 42) + whole(y) * (1 << 21) + whole(z)


def cell(lat: str, lon: str, width: float) -> Column:
    """Number of the cell of ``width`` km that a position lies in; null without a position."""
    return _number(*[F.floor(a / width) for a in _axes(lat, lon)])


def cells_within(lat: str, lon: str, distance: float, width: float) -> Column:
    """All cells that hold positions up to ``distance`` km away: eight at most if ``width`` is twice the distance or more."""
    reach = distance * 1.001  # room for the rounding of coordinates and radii
    spans = [F.sequence(F.floor((a - reach) / width), F.floor((a + reach) / width)) for a in _axes(lat, lon)]
    return F.flatten(F.transform(spans[0], lambda x: F.flatten(F.transform(spans[1], lambda y: F.transform(spans[2], lambda z: _number(x, y, z))))))
