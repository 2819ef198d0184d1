"""Events on a grid: counts on the tiles of web maps, and areas where events cluster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.operators.enrich import dedupe_events
from placetrail.operators.events import actor_col
from placetrail.operators.graph import connected_components
from placetrail.sources.tables import materialize

MAX_ZOOM = 14

# Cells of a hundredth of a degree: so many lie around the earth in one row.
CELLS_AROUND = 36_000


def _positioned(events: DataFrame) -> DataFrame:
    """One row per payload whose position is set, possible and not exactly (0, 0)."""
    lat, lon = F.col("lat"), F.col("lon")
    return dedupe_events(events).where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))


def map_tiles(events: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Events and distinct users per tile at every zoom level up to ``max_zoom``.

    Copies of an event count once; positions that are missing, impossible or
    exactly (0, 0) don't count. A tile's number at a lower zoom is its number
    at the highest, halved, so positions are projected once and counted per
    user before the levels fan out. Rows beyond the map's edge near a pole count
    in the outermost tiles. Columns: zoom, x, y, events, users.
    """
    side = 1 << max_zoom
    lat, lon = F.col("lat"), F.col("lon")
    phi = F.radians(F.greatest(F.lit(-86.0), F.least(F.lit(86.0), lat)))  # the map ends at about 85.05 degrees
    column = F.floor(side * (F.when(lon == 180, -180.0).otherwise(lon) + 180) / 360)
    row = F.floor(side * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2)
    finest = _positioned(events).select(
        actor_col().alias("user_id"), column.cast("int").alias("x"), F.greatest(F.lit(0), F.least(F.lit(side - 1), row)).cast("int").alias("y")
    ).groupBy("user_id", "x", "y").agg(F.count("*").alias("n"))
    up = F.lit(max_zoom) - F.col("zoom")
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))).select(
        "user_id", "n", "zoom", *[F.call_function("shiftright", c, up).alias(c) for c in ("x", "y")]
    )
    return levels.groupBy("zoom", "x", "y", "user_id").agg(F.sum("n").alias("n")).groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("users")
    )


def hot_spots(events: DataFrame, min_events: int = 50) -> DataFrame:
    """Areas where events cluster, whatever places are known there.

    The earth is cut into cells of a hundredth of a degree. Cells with at least
    ``min_events`` events that touch at a side or corner, also across longitude
    180, form one hot spot, named after its smallest cell. Copies of an event
    count once. Columns: cell_row, cell_col, cells, events, users.
    """
    row, col = (F.floor(F.col(c).cast("decimal(9,6)") * 100).cast("long") for c in ("lat", "lon"))
    # One number per cell that orders cells by row, then column; longitude 180 is -180.
    cell = (row + 9000) * CELLS_AROUND + (col + 18_000) % CELLS_AROUND
    counts = materialize(_positioned(events).groupBy(cell.alias("node"), actor_col().alias("user_id")).agg(F.count("*").alias("n")))
    dense = materialize(counts.groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") >= min_events).select("node"))

    along = F.col("node") % CELLS_AROUND
    start = F.col("node") - along
    beside = [start + up * CELLS_AROUND + F.pmod(along + aside, F.lit(CELLS_AROUND)) for up, aside in ((0, 1), (1, -1), (1, 0), (1, 1))]
    touching = dense.select("node", F.explode(F.array(*beside)).alias("root")).join(dense.select(F.col("node").alias("root")), "root", "left_semi")
    spots = dense.join(connected_components(touching.select("node", "root")), "node", "left").select("node", F.coalesce("root", "node").alias("spot"))

    per_user = counts.join(spots, "node").groupBy("spot", "user_id").agg(F.sum("n").alias("n"))
    totals = per_user.groupBy("spot").agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))
    return spots.groupBy("spot").agg(F.count("*").alias("cells")).join(totals, "spot").select(
        (F.floor(F.col("spot") / CELLS_AROUND) - 9000).cast("int").alias("cell_row"),
        (F.col("spot") % CELLS_AROUND - 18_000).cast("int").alias("cell_col"),
        "cells", "events", "users",
    )
