"""Planar geometry helpers as column expressions.

Stop spacing uses the ellipsoidal Lambert azimuthal equal-area projection
(Snyder 1987, USGS Professional Paper 1395, pp. 187-190) with the parameters of
the European grid EPSG:3035.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.functions.text import col_of

# EPSG:3035 (ETRS89-extended / LAEA Europe): GRS80 ellipsoid, centre 52N 10E,
# false easting 4321000 m, false northing 3210000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAEA_LAT0 = 52.0
LAEA_LON0 = 10.0
LAEA_FALSE_EASTING = 4321000.0
LAEA_FALSE_NORTHING = 3210000.0

_F = 1.0 / GRS80_INV_F
_E2 = 2 * _F - _F * _F
_E = math.sqrt(_E2)


def _q_value(sin_phi: float) -> float:
    return (1 - _E2) * (sin_phi / (1 - _E2 * sin_phi ** 2)
                        - (1 / (2 * _E)) * math.log((1 - _E * sin_phi) / (1 + _E * sin_phi)))


_QP = _q_value(1.0)
_SIN_LAT0 = math.sin(math.radians(LAEA_LAT0))
_BETA1 = math.asin(_q_value(_SIN_LAT0) / _QP)
_RQ = GRS80_A * math.sqrt(_QP / 2)
_M1 = math.cos(math.radians(LAEA_LAT0)) / math.sqrt(1 - _E2 * _SIN_LAT0 ** 2)
_D = GRS80_A * _M1 / (_RQ * math.cos(_BETA1))


def laea_europe(lat, lon) -> tuple[Column, Column]:
    """(easting, northing) in metres of WGS 84 degrees on EPSG:3035."""
    sin_phi = F.sin(F.radians(col_of(lat)))
    q = F.lit(1 - _E2) * (sin_phi / (F.lit(1.0) - F.lit(_E2) * sin_phi * sin_phi)
                          - F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - F.lit(_E) * sin_phi)
                                                        / (F.lit(1.0) + F.lit(_E) * sin_phi)))
    beta = F.asin(q / F.lit(_QP))
    dlon = F.radians(col_of(lon) - F.lit(LAEA_LON0))
    b = F.lit(_RQ) * F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(math.sin(_BETA1)) * F.sin(beta)
                                          + F.lit(math.cos(_BETA1)) * F.cos(beta) * F.cos(dlon)))
    x = b * F.lit(_D) * F.cos(beta) * F.sin(dlon)
    y = (b / F.lit(_D)) * (F.lit(math.cos(_BETA1)) * F.sin(beta)
                          - F.lit(math.sin(_BETA1)) * F.cos(beta) * F.cos(dlon))
    return x + F.lit(LAEA_FALSE_EASTING), y + F.lit(LAEA_FALSE_NORTHING)


def planar_bearing(lat_from, lon_from, lat_to, lon_to) -> Column:
    """Degrees of the planar direction from one point to another.

    North is 0 and east 90, in the range -180 to 180; longitude and latitude
    differences are treated as plane coordinates.
    """
    return F.degrees(F.atan2(col_of(lon_to) - col_of(lon_from), col_of(lat_to) - col_of(lat_from)))


def planar_distance(lat_from, lon_from, lat_to, lon_to) -> Column:
    return F.sqrt((col_of(lat_to) - col_of(lat_from)) ** 2 + (col_of(lon_to) - col_of(lon_from)) ** 2)


def point(lon, lat) -> Column:
    """A line vertex: struct<lon, lat>."""
    return F.struct(col_of(lon).cast("double").alias("lon"), col_of(lat).cast("double").alias("lat"))
