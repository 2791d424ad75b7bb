"""Project longitude and latitude to metres in EPSG:9473, the Australian Albers equal-area projection.

Uses the ellipsoidal formulas from Snyder, "Map Projections: A Working Manual" (1987), chapter 14.
"""

import math

from ampatlas.functions.expressions import double

# The GRS80 ellipsoid, and the parameters of EPSG:9473 in degrees.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (-18.0, -36.0)
ORIGIN_LATITUDE = 0.0
CENTRAL_MERIDIAN = 132.0

METRES_PER_DEGREE = math.radians(SEMI_MAJOR_AXIS_M)

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _m_squared(latitude: float) -> float:
    phi = math.radians(latitude)
    return math.cos(phi) ** 2 / (1 - _E2 * math.sin(phi) ** 2)


def _q(latitude: float) -> float:
    sin_phi = math.sin(math.radians(latitude))
    return (1 - _E2) * (
        sin_phi / (1 - _E2 * sin_phi * sin_phi) + math.atanh(_E * sin_phi) / _E
    )


_FIRST, _SECOND = STANDARD_PARALLELS
_N = (_m_squared(_FIRST) - _m_squared(_SECOND)) / (_q(_SECOND) - _q(_FIRST))
_C = _m_squared(_FIRST) + _N * _q(_FIRST)
_RHO_ORIGIN = SEMI_MAJOR_AXIS_M * math.sqrt(_C - _N * _q(ORIGIN_LATITUDE)) / _N


def albers(longitude: str, latitude: str) -> tuple[str, str]:
    """Return SQL for easting and northing in metres, given SQL for longitude and latitude in degrees."""
    sin_phi = f"sin(radians({latitude}))"
    q = (
        f"{double(1 - _E2)} * ({sin_phi} / (1 - {double(_E2)} * {sin_phi} * {sin_phi})"
        f" + atanh({double(_E)} * {sin_phi}) / {double(_E)})"
    )
    rho = (
        f"({double(SEMI_MAJOR_AXIS_M / _N)} * sqrt({double(_C)} - {double(_N)} * {q}))"
    )
    offset = f"({longitude} - {double(CENTRAL_MERIDIAN)})"
    theta = f"({double(_N)} * radians(if(abs({offset}) <= 180, {offset}, pmod({offset} + 180, 360) - 180)))"
    return f"{rho} * sin({theta})", f"{double(_RHO_ORIGIN)} - {rho} * cos({theta})"
