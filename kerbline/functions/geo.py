"""Grid cells and distances. Coordinates are column names or SQL expressions, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.settings import Box, Grid

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
Z_ORDER_BITS = 62


def in_bounding_box(lat: str, lon: str, bbox: Box) -> Column:
    """Return whether the point is in the bounding box (inclusive), or null if coordinates are missing."""
    return F.expr(
        f"{lat} >= {bbox.south}D AND {lat} <= {bbox.north}D AND {lon} >= {bbox.west}D AND {lon} <= {bbox.east}D"
    )


def grid_cell(lat: str, lon: str, grid: Grid) -> tuple[Column, Column]:
    """Return the row and column indices of the point's grid cell, truncated toward zero."""
    return F.expr(f"bigint({lat} / {grid.lat_step}D)"), F.expr(
        f"bigint({lon} / {grid.lon_step}D)"
    )


def cell_id(row: Column | str, column: Column | str) -> Column:
    """Build the cell id used in published outputs, such as `9593_55935`."""
    return F.concat(row, F.lit("_"), column)


def cell_centroid(row: str, column: str, grid: Grid) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centroid."""
    return F.expr(f"({row} + 0.5D) * {grid.lat_step}D"), F.expr(
        f"({column} + 0.5D) * {grid.lon_step}D"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return `haversine_m` as a SQL string, for use inside higher-order array functions."""
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt(greatest(0D, least({haversine}, 1D))))"


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the unrounded haversine distance in metres."""
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def truncated_haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance, truncated to whole metres."""
    return F.floor(haversine_m(lat1, lon1, lat2, lon2))


def z_order(lat: str, lon: str) -> Column:
    """Return a Z-order (Morton) key of `Z_ORDER_BITS` bits that sorts nearby points together, at ~3 cm resolution.

    Dropping the lowest 2n bits gives the key of the enclosing square tile that is 2**n times as wide.
    """

    def spread_bits(degrees: str) -> str:
        quantized = f"try_cast(pmod({degrees} + 180, 360) * {2**22} AS BIGINT)"
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin({quantized}), 4, 10))"

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
