"""Enrichment: nearest place, payload deduplication, sampling, local time.

``events_city`` is the detail table every mart reads. It is built without
shuffling the events for the place lookup: the place table is small and
bounded, so it travels inside the plan as one constant array and every event
picks its nearest place with an in-row arg-min. Only rows whose payload may occur
more than once are shuffled to collapse copies; payloads with very many copies are
combined map-side first.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import EARTH_RADIUS_KM, haversine_km, xyz_km, xyz_km_py
from placetrail.sources.tables import materialize
from placetrail.functions.times import local_wall_clock
from placetrail.operators.events import event_time_col

# Largest place table carried inside the plan as a constant. Beyond it the
# per-event arg-min would dominate the job, and a grid join is used instead.
MAX_INLINE_PLACES = 20000

# Places whose chord distance is within this many km of the smallest one are
# compared by exact great-circle distance, so float rounding in the chord
# cannot change the winner or its tie-break.
_CHORD_SLACK_KM = 1e-6

# Distances computed at once inside one Arrow batch, whatever the number of places.
_BLOCK_DISTANCES = 400_000

# Copies of one payload above which they are folded before the shuffle.
MANY_COPIES = 10_000

# Hashes of repeated payloads that are sent to every task at most; with more, all rows are shuffled.
BROADCAST_HASHES = 5_000_000

EVENTS_CITY_COLUMNS = ["event_id", "event", "event_type", "lat", "lon", "date", "dist", "city", "timezone"]


def usable_places(cities: DataFrame) -> DataFrame:
    """Places that can be assigned: both ``lat`` and ``lng`` set."""
    return cities.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "city", "timezone", "lat", "lng"
    )


def _inline_places(
    cities: DataFrame, limit: int = MAX_INLINE_PLACES
) -> list[tuple[float, float, float, float, float, str, str]] | None:
    """The usable places with their Cartesian coordinates, or None above ``limit``."""
    rows = usable_places(cities).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    out = []
    for r in sorted(rows, key=lambda r: (r["city"], r["timezone"])):
        x, y, z = xyz_km_py(r["lat"], r["lng"])
        if all(math.isfinite(v) for v in (x, y, z)):
            out.append((x, y, z, float(r["lat"]), float(r["lng"]), r["city"], r["timezone"]))
    return out


def _json_array_literal(values: list, element_type: str) -> Column:
    """A constant array column built from one JSON text (folded at planning)."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _nearest_index_udf(places: list[tuple]) -> Callable[[Column, Column], Column]:
    """Vectorised arg-min over the place table, one Arrow batch at a time.

    Returns a 1-based index into ``places`` (sorted by city, then zone), or
    NULL for rows without a usable position. Candidates are ordered by
    squared chord distance; every place within a hair of the closest chord
    is then compared by exact haversine, the lower index (smaller name)
    winning exact ties.
    """
    xyz = np.array([p[:3] for p in places], dtype=np.float64)
    block_rows = max(1, _BLOCK_DISTANCES // len(places))
    plat = np.radians(np.array([p[3] for p in places], dtype=np.float64))
    plng = np.array([p[4] for p in places], dtype=np.float64)

    @F.pandas_udf("int")
    def nearest_index(lat: pd.Series, lon: pd.Series) -> pd.Series:
        la = lat.to_numpy(dtype=np.float64, na_value=np.nan)
        lo = lon.to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.full(la.shape[0], -1, dtype=np.int64)
        phi, lam = np.radians(la), np.radians(lo)
        pts = np.stack(
            [
                EARTH_RADIUS_KM * np.cos(phi) * np.cos(lam),
                EARTH_RADIUS_KM * np.cos(phi) * np.sin(lam),
                EARTH_RADIUS_KM * np.sin(phi),
            ],
            axis=1,
        )
        ok = np.isfinite(pts).all(axis=1)
        for start in range(0, la.shape[0], block_rows):
            sl = slice(start, start + block_rows)
            rows = np.nonzero(ok[sl])[0] + start
            if rows.size == 0:
                continue
            d = pts[rows, None, :] - xyz[None, :, :]
            c2 = np.einsum("ijk,ijk->ij", d, d)
            best = c2.min(axis=1)
            bound = (np.sqrt(best) + _CHORD_SLACK_KM) ** 2
            cand = c2 <= bound[:, None]
            single = cand.sum(axis=1) == 1
            out[rows[single]] = np.argmin(c2[single], axis=1)
            for r in np.nonzero(~single)[0]:
                ids = np.nonzero(cand[r])[0]
                e_phi, e_lam = np.radians(la[rows[r]]), lo[rows[r]]
                h = np.sin((plat[ids] - e_phi) / 2) ** 2 + np.cos(e_phi) * np.cos(plat[ids]) * np.sin(
                    np.radians(plng[ids] - e_lam) / 2
                ) ** 2
                dist = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))
                out[rows[r]] = ids[np.lexsort((ids, dist))[0]]
        result = pd.Series(out + 1, dtype="Int32")
        result[out < 0] = pd.NA
        return result

    return nearest_index


# Cube sides (km) of the place grid used when the place table is too large
# to inline; the last level covers the whole globe.
GRID_LEVELS_KM = (10.0, 80.0, 640.0, 5120.0, 40960.0)

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cells(x: Column, y: Column, z: Column, size: float) -> list[Column]:
    return [F.floor(c / size).cast("long") for c in (x, y, z)]


def _nearest_place_grid(
    events: DataFrame, cities: DataFrame, lat: str, lon: str
) -> tuple[DataFrame, Callable[[Column], tuple[Column, Column]]]:
    """Nearest place for a place table too large to inline: a multi-level grid join.

    Distinct event positions are matched to places in the 27 cubes around
    them, first with small cubes; a position whose nearest candidate lies
    within the cube side is settled (every closer place would be in those
    cubes), the others move to the next, coarser level, the last of which
    spans the globe. Each level is an equi-join on cube coordinates, and the
    settled positions are joined back to the events.
    """
    px, py, pz = xyz_km("lat", "lng")
    places = usable_places(cities).select(
        F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), "city", "timezone", px.alias("px"), py.alias("py"), pz.alias("pz")
    )
    ex, ey, ez = xyz_km("_lat", "_lon")
    pending = (
        events.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
        .distinct()
        .withColumns({"ex": ex, "ey": ey, "ez": ez})
    )
    offsets = F.explode(
        F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    )
    settled = []
    for size in GRID_LEVELS_KM:
        pc = _cells(F.col("px"), F.col("py"), F.col("pz"), size)
        around = places.select("*", offsets.alias("o")).select(
            "p_lat", "p_lng", "city", "timezone", "px", "py", "pz",
            (pc[0] + F.col("o.a")).alias("cx"), (pc[1] + F.col("o.b")).alias("cy"), (pc[2] + F.col("o.c")).alias("cz"),
        )
        ec = _cells(F.col("ex"), F.col("ey"), F.col("ez"), size)
        keyed = pending.withColumns({"cx": ec[0], "cy": ec[1], "cz": ec[2]})
        chord2 = (
            (F.col("px") - F.col("ex")) ** 2 + (F.col("py") - F.col("ey")) ** 2 + (F.col("pz") - F.col("ez")) ** 2
        )
        found = materialize(
            keyed.join(around, ["cx", "cy", "cz"])
            .where(chord2 <= size * size)
            .groupBy("_lat", "_lon")
            .agg(
                F.min(
                    F.struct(
                        haversine_km(F.col("_lat"), F.col("_lon"), F.col("p_lat"), F.col("p_lng")).alias("dist"),
                        F.struct("city", "timezone").alias("place"),
                    )
                ).alias("w")
            )
        )
        settled.append(found)
        pending = materialize(pending.join(found.select("_lat", "_lon"), ["_lat", "_lon"], "left_anti"))
    nearest = settled[0]
    for part in settled[1:]:
        nearest = nearest.unionByName(part)
    staged = events.join(
        nearest, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon")), "left"
    ).select(*events.columns, F.col("w.place").alias("_i"), F.col("w.dist").alias("dist"))

    def names(place: Column) -> tuple[Column, Column]:
        return place["city"], place["timezone"]

    return staged, names


def _nearest_place(
    events: DataFrame, cities: DataFrame, lat: str, lon: str, max_inline_places: int = MAX_INLINE_PLACES
) -> tuple[DataFrame, Callable[[Column], tuple[Column, Column]] | None]:
    """Add ``_i`` (a place key, NULL when none) and ``dist``.

    Also returns a function mapping the key column to (city, timezone)
    columns, so names can be attached after a shuffle instead of before it.
    Keys order like (city, timezone). A place table of at most
    ``max_inline_places`` usable rows is inlined (key: 1-based index);
    a larger one is matched with a grid join (key: the place struct).
    """
    places = _inline_places(cities, max_inline_places)
    if places is None:
        return _nearest_place_grid(events, cities, lat, lon)
    if not places:
        staged = events.withColumns({"_i": F.lit(None).cast("int"), "dist": F.lit(None).cast("double")})
        return staged, None
    p_lat = _json_array_literal([p[3] for p in places], "double")
    p_lng = _json_array_literal([p[4] for p in places], "double")
    p_city = _json_array_literal([p[5] for p in places], "string")
    p_tz = _json_array_literal([p[6] for p in places], "string")
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    nearest_index = _nearest_index_udf(places)
    staged = events.withColumn("_i", F.when(located, nearest_index(F.col(lat), F.col(lon))))
    i = F.col("_i")
    staged = staged.withColumn(
        "dist", haversine_km(F.col(lat), F.col(lon), F.element_at(p_lat, i), F.element_at(p_lng, i))
    )

    def names(idx: Column) -> tuple[Column, Column]:
        return F.element_at(p_city, idx), F.element_at(p_tz, idx)

    return staged, names


def _attach_names(df: DataFrame, names, out_cols: list[str]) -> DataFrame:
    if names is None:
        city, tz = F.lit(None).cast("string"), F.lit(None).cast("string")
    else:
        city, tz = names(F.col("_i"))
    return df.select(*out_cols, "dist", city.alias("city"), tz.alias("timezone"))


def nearest_city(
    events: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_inline_places: int = MAX_INLINE_PLACES,
) -> DataFrame:
    """Add ``dist`` (km), ``city`` and ``timezone`` of each row's nearest place.

    Every input row is kept. The nearest place is the one with the smallest
    great-circle distance among places with both coordinates, at any range;
    equal distances go to the smaller city name. Rows without a coordinate,
    or when no place is usable, get NULLs.

    The size-checked place table travels with the plan as constants. Each
    Arrow batch of positions finds its nearest places in one vectorised
    pass (:func:`_nearest_index_udf`); names, zones and the exact distance
    are then looked up and computed by Spark expressions. No join and no
    shuffle: the events stream through a projection.
    """
    out_cols = [c for c in events.columns if c not in ("dist", "city", "timezone")]
    staged, names = _nearest_place(events.select(*out_cols), cities, lat, lon, max_inline_places)
    return _attach_names(staged, names, out_cols)


def _located() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def _much_repeated(events: DataFrame, many: int) -> list[int]:
    """Hashes of the payloads with more than ``many`` copies and a thousandth of all rows, 100 at most."""
    top = F.expr("approx_top_k(xxhash64(event), 100, 10000)")
    found = events.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [r["item"] for r in found["top"] if r["count"] > max(many, found["n"] // 1000)]


def _per_payload(events: DataFrame, rows: DataFrame, survivor: Column, many: int = MANY_COPIES) -> DataFrame:
    """The ``survivor`` of all ``rows`` with one payload, for every payload of ``events``.

    Folding copies before the shuffle sorts every row with its text, more than a
    task's memory holds, and spares next to nothing where copies are few. So only
    payloads with very many copies are folded first; they would otherwise meet in one task.
    """
    keyed = rows.withColumn("_h", F.xxhash64("event"))
    repeated = _much_repeated(events, many)
    others = keyed.where(~F.col("_h").isin(repeated)) if repeated else keyed
    found = others.repartition("_h").groupBy("_h", "event").agg(survivor)
    if repeated:
        found = found.unionByName(keyed.where(F.col("_h").isin(repeated)).groupBy("_h", "event").agg(survivor))
    return found


def _told_apart(events: DataFrame, limit: int = BROADCAST_HASHES) -> DataFrame:
    """``events`` with ``_copied``: false only on rows whose payload occurs once.

    Hashes alone tell which payloads may have copies. With more than ``limit`` of
    these every row counts as copied.
    """
    key = F.xxhash64("event").alias("_h")
    repeated = materialize(events.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_h"))
    if repeated.count() > limit:
        return events.withColumn("_copied", F.lit(True))
    keyed, hashes = events.select("*", key), F.broadcast(repeated)
    copies = materialize(keyed.join(hashes, "_h", "left_semi").drop("_h"))
    alone = keyed.join(hashes, "_h", "left_anti").drop("_h")
    return copies.withColumn("_copied", F.lit(True)).unionByName(alone.withColumn("_copied", F.lit(False)))


def _survivors(rows: DataFrame, best: Column) -> DataFrame:
    """The smallest ``best`` of every payload, for rows that :func:`_told_apart` has marked.

    Only copies are shuffled, with their texts. Columns: event, s (``best``).
    """
    copies = rows.where("_copied")
    alone = rows.where("not _copied").select("event", best.alias("s"))
    return _per_payload(copies, copies, F.min(best).alias("s")).select("event", "s").unionByName(alone)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One unchanged input row per distinct payload (``event`` struct).

    Copies are all rows with equal payloads, whatever their type, position or
    date. The survivor is a located copy if any, then the earliest date, the
    smallest lat, the smallest lon, the smallest event_id. Grouping is a hash
    of the payload plus the payload itself.
    """
    best = F.struct(
        F.when(_located(), 0).otherwise(1).alias("rank"),
        "date",
        "lat",
        "lon",
        "event_id",
        "event_type",
    )
    return _survivors(_told_apart(events), best).select("s.event_id", "event", "s.event_type", "s.lat", "s.lon", "s.date")


def events_city(events: DataFrame, cities: DataFrame, max_inline_places: int = MAX_INLINE_PLACES) -> DataFrame:
    """The enriched event table: one row per distinct payload with its place.

    Copies of a payload are all rows with equal ``event`` structs. The
    survivor is a located copy, then the smallest dist, the earliest date,
    the smallest event_id; the remaining fields only make the choice total.
    The shuffle that brings copies together carries the place as a small
    index; names and zones are attached after it.

    Columns: event_id, event, event_type, lat, lon, date, dist, city,
    timezone. Every event row is read (no sampling); use
    :func:`sample_events` first for a cheaper run.
    """
    base = events.select(*EVENTS_CITY_COLUMNS[:6])
    staged, names = _nearest_place(_told_apart(base), cities, "lat", "lon", max_inline_places)
    best = F.struct(
        F.when(_located(), 0).otherwise(1).alias("rank"),
        F.coalesce(F.col("dist"), F.lit(float("inf"))).alias("dkey"),
        "date",
        "event_id",
        "event_type",
        "lat",
        "lon",
        "dist",
        "_i",
    )
    collapsed = _survivors(staged, best).select(
        "s.event_id", "event", "s.event_type", "s.lat", "s.lon", "s.date", "s.dist", "s._i"
    )
    return _attach_names(collapsed, names, EVENTS_CITY_COLUMNS[:6])


def sample_keep(event_id: Column, fraction: float, seed: int) -> Column:
    """True for the event ids a repeatable Bernoulli sample keeps.

    A seeded 64-bit hash of the id, mapped to [0, 1), is compared with the
    fraction: all copies of an id share the decision, the decision does not
    depend on row order or partitioning, and a larger fraction keeps a
    superset of ids.
    """
    u = F.shiftrightunsigned(F.xxhash64(event_id, F.lit(int(seed))), 11).cast("double") / float(2**53)
    return u < F.lit(float(fraction))


def sample_events(events: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Rows of the event ids kept by a repeatable sample, unchanged."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return events.where(sample_keep(F.col("event_id"), fraction, seed))


def events_city_sampled(events: DataFrame, cities: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """``events_city`` over a repeatable sample of event ids."""
    return events_city(sample_events(events, fraction, seed), cities)


def local_time(df: DataFrame, ts: str = "ts", zone: str = "timezone", out: str = "local_time") -> DataFrame:
    """Add column ``out``: the wall-clock time of UTC ``ts`` in the per-row zone."""
    return df.withColumn(out, local_wall_clock(ts, zone))


def event_local_time(events_city_df: DataFrame) -> DataFrame:
    """Local wall-clock time of each enriched event in its place's zone.

    Rows without a place, zone or valid time are left out. Columns:
    event_id, city, timezone, ts (UTC), local_ts.
    """
    return (
        events_city_df.select("event_id", "city", "timezone", event_time_col().alias("ts"))
        .where(F.col("city").isNotNull() & F.col("timezone").isNotNull() & F.col("ts").isNotNull())
        .withColumn("local_ts", local_wall_clock("ts", "timezone"))
    )
