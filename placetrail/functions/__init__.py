"""Column-level building blocks: geometry and time."""

from placetrail.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km_for_arc,
    great_circle_distance,
    haversine_km,
    haversine_sql,
    sql_double,
    xyz_km,
    xyz_km_py,
)
from placetrail.functions.times import (
    TIME_TEXT_PATTERN,
    epoch_micros,
    local_wall_clock,
    month_start,
    parse_utc,
    utc_day,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "TIME_TEXT_PATTERN",
    "chord_km_for_arc",
    "epoch_micros",
    "great_circle_distance",
    "haversine_km",
    "haversine_sql",
    "local_wall_clock",
    "month_start",
    "parse_utc",
    "sql_double",
    "utc_day",
    "week_start",
    "xyz_km",
    "xyz_km_py",
]
