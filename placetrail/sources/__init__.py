"""Table schemas and Parquet reads and writes."""

from placetrail.sources.schemas import (
    CITIES_SCHEMA,
    EVENT_STRUCT,
    EVENTS_CITY_SCHEMA,
    EVENTS_SCHEMA,
    REC_SYS_SCHEMA,
    REGION_MART_SCHEMA,
    USER_MART_SCHEMA,
)
from placetrail.sources.tables import (
    checkpoint_dir,
    materialize,
    overwrite_partitions,
    read_cities,
    read_events,
    read_table,
    write_table,
)

__all__ = [
    "CITIES_SCHEMA",
    "EVENT_STRUCT",
    "EVENTS_CITY_SCHEMA",
    "EVENTS_SCHEMA",
    "REC_SYS_SCHEMA",
    "REGION_MART_SCHEMA",
    "USER_MART_SCHEMA",
    "checkpoint_dir",
    "materialize",
    "overwrite_partitions",
    "read_cities",
    "read_events",
    "read_table",
    "write_table",
]
