"""Great-circle geometry as Spark Column expressions (no UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Haversine form, 2R*asin(min(1, sqrt(h))); the cap keeps rounding from
    pushing the arcsine out of its domain for nearly antipodal points. NULL
    when any coordinate is NULL: the cap is a CASE, not ``least``, which
    skips NULLs and would turn a missing coordinate into the antipodal
    distance. :func:`haversine_sql` is the same formula as SQL text.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    root = F.sqrt(h)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(capped)


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """:func:`haversine_km` as Spark SQL text; the arguments are SQL terms."""
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"({sql_double(2.0 * radius_km)} * asin(CASE WHEN sqrt({h}) > 1.0D THEN 1.0D ELSE sqrt({h}) END))"


def sql_double(v: float) -> str:
    """A double as an exact Spark SQL literal."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def xyz_km(lat: Column | str, lon: Column | str, radius_km: float = EARTH_RADIUS_KM):
    """Earth-centred Cartesian coordinates in km of a point given in degrees.

    The straight-line (chord) distance between two such points grows
    monotonically with their great-circle distance, so it orders places by
    distance with plain arithmetic and bounds them in a grid of cubes.
    """
    lat, lon = _col(lat), _col(lon)
    phi, lam = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius_km) * F.cos(phi) * F.cos(lam),
        F.lit(radius_km) * F.cos(phi) * F.sin(lam),
        F.lit(radius_km) * F.sin(phi),
    )


def xyz_km_py(lat: float, lon: float, radius_km: float = EARTH_RADIUS_KM) -> tuple[float, float, float]:
    """Python twin of :func:`xyz_km` for constants such as a place table."""
    phi, lam = math.radians(lat), math.radians(lon)
    return (
        radius_km * math.cos(phi) * math.cos(lam),
        radius_km * math.cos(phi) * math.sin(lam),
        radius_km * math.sin(phi),
    )


def chord_km_for_arc(arc_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length of an arc: a pair within ``arc_km`` is within this chord."""
    angle = min(arc_km / radius_km, math.pi)
    return 2.0 * radius_km * math.sin(angle / 2.0)


def great_circle_distance(
    df,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "dist",
    radius_km: float = EARTH_RADIUS_KM,
):
    """Add column ``out``: the great-circle km between two points of each row."""
    return df.withColumn(out, haversine_km(lat1, lon1, lat2, lon2, radius_km))
