"""Distances on the globe, and cubes in space by which near points find each other in an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def valid_position(lat: str, lng: str) -> Column:
    """Whether a position is a place on the globe; false for NaN, null for null."""
    return F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)


def great_circle_miles(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """The shortest way over the globe between two positions in degrees."""
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    up, across = half(lat, other_lat), half(lng, other_lng)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across)))


def with_cube(rows: DataFrame, lat: str, lng: str, edge_miles: float, reach_miles: float | None = None) -> DataFrame:
    """``rows`` with the cube (x, y, z) of space that their position lies in, or a row for each cube that their
    surroundings touch, up to ``reach_miles`` away on every axis. So near positions share a cube, also at the
    poles and the date line. Cubes wider than the reach need fewer rows."""
    a, b = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    for name, axis in axes.items():
        cube = lambda off: F.floor((axis * EARTH_RADIUS_MILES + off) / edge_miles)
        rows = rows.select("*", (cube(0.0) if reach_miles is None else F.explode(F.sequence(cube(-reach_miles), cube(reach_miles)))).alias(name))
    return rows
