"""User mobility: current place, streaks, home place, visits and the user mart.

All inputs are the enriched event table; a user's *placed rows* are those
with an actor, a place, a zone and a valid time (:func:`placed_rows`).
Per-user results are aggregates (``max`` of a struct picks the latest row),
so partial aggregation collapses a hot user's rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km
from placetrail.functions.times import epoch_micros, local_wall_clock, utc_day, week_start
from placetrail.operators.events import placed_rows, with_actor_and_time
from placetrail.operators.sequence import DEFAULT_HOT_ROWS, with_previous
from placetrail.sources.tables import materialize

DEFAULT_HOME_DAYS = 27


def current_city(events_city: DataFrame) -> DataFrame:
    """Each user's place, zone, UTC time and local time at their latest placed row.

    Latest is the greatest (ts, event_id), whatever the event type.
    Columns: user_id, act_city, timezone, last_ts, local_time.
    """
    latest = (
        placed_rows(events_city)
        .groupBy("user_id")
        .agg(F.max(F.struct("ts", "event_id", "city", "timezone")).alias("m"))
    )
    return latest.select(
        "user_id",
        F.col("m.city").alias("act_city"),
        F.col("m.timezone").alias("timezone"),
        F.col("m.ts").alias("last_ts"),
        local_wall_clock(F.col("m.ts"), F.col("m.timezone")).alias("local_time"),
    )


def user_city_day_set(events_city: DataFrame) -> DataFrame:
    """Distinct (user_id, city, day) of placed rows, day being the UTC day of ts."""
    return placed_rows(events_city).select("user_id", "city", utc_day("ts").alias("day")).distinct()


def city_streaks(events_city: DataFrame) -> DataFrame:
    """Maximal runs of consecutive UTC days with a placed row in one place.

    Gaps and islands on the distinct active days of each (user, city):
    consecutive days share ``day - row_number``. The window sees at most one
    row per calendar day per (user, city), however many events a user has.
    Columns: user_id, city, start_day, end_day, days.
    """
    days = user_city_day_set(events_city)
    w = Window.partitionBy("user_id", "city").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    return (
        islands.groupBy("user_id", "city", "_grp")
        .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"))
        .select(
            "user_id",
            "city",
            "start_day",
            "end_day",
            (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"),
        )
    )


def home_city(events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS) -> DataFrame:
    """Each user's most recent place with a streak of at least ``min_days`` days.

    Among qualifying streaks the greatest (end_day, days, city) wins. Users
    without one are absent. Columns: user_id, home_city, end_day, days.
    """
    best = (
        city_streaks(events_city)
        .where(F.col("days") >= min_days)
        .groupBy("user_id")
        .agg(F.max(F.struct("end_day", "days", "city")).alias("m"))
    )
    return best.select(
        "user_id", F.col("m.city").alias("home_city"), F.col("m.end_day").alias("end_day"), F.col("m.days").alias("days")
    )


def visit_starts(events_city: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Placed rows that start a visit: the first row of a user or a change of place.

    Rows are ordered per user by (ts, event_id); a visit is a maximal run of
    consecutive rows in one place.
    """
    rows = placed_rows(events_city).select("user_id", "ts", "event_id", "city")
    with_prev = with_previous(rows, "user_id", "ts", ["event_id", "city"], ["city"], hot_rows=hot_rows)
    return with_prev.where(F.col("prev_city").isNull() | (F.col("prev_city") != F.col("city")))


def travel_history(events_city: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each user's visits in time order and their number.

    Only visit starts (far fewer rows than events) are collected, first for each
    week of a user, so that no task sorts all visits of a very active one.
    Columns: user_id, travel_count, travel_array.
    """
    weekly = (
        visit_starts(events_city, hot_rows=hot_rows)
        .groupBy("user_id", week_start(utc_day("ts")).alias("week"))
        .agg(F.sort_array(F.collect_list(F.struct("ts", "event_id", "city"))).alias("v"))
        .select("user_id", "week", F.col("v.city").alias("cities"))
    )
    visits = weekly.groupBy("user_id").agg(F.flatten(F.sort_array(F.collect_list(F.struct("week", "cities")))["cities"]).alias("v"))
    return visits.select(
        "user_id",
        F.size("v").cast("long").alias("travel_count"),
        F.col("v").alias("travel_array"),
    )


def user_mart(
    events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """One row per user with a placed row: current place, home, visits, local time.

    Columns: user_id, act_city, home_city (NULL without a home),
    travel_count, travel_array, local_time. The events are read, and their times
    parsed, once.
    """
    rows = materialize(placed_rows(events_city).select("user_id", "event_id", "ts", "city", "timezone"))
    current = current_city(rows).select("user_id", "act_city", "local_time")
    home = home_city(rows, min_days).select("user_id", "home_city")
    travel = travel_history(rows, hot_rows=hot_rows)
    return (
        current.join(home, "user_id", "left")
        .join(travel, "user_id", "left")
        .select("user_id", "act_city", "home_city", "travel_count", "travel_array", "local_time")
    )


def user_mart_history(events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS) -> DataFrame:
    """Current and home place of every user as of every day, to follow changes of home.

    One row per user and day with any user's placed rows, from the user's
    first such day on. A streak counts up to the day only, so on each of its
    days from the ``min_days``-th on it is the best home so far, and the home as
    of a day is a running maximum. All windows run on days, not on events.
    Columns: user_id, day, act_city, home_city (NULL without a home yet).
    """
    per_city = (
        placed_rows(events_city)
        .groupBy("user_id", "city", utc_day("ts").alias("day"))
        .agg(F.max(F.struct("ts", "event_id")).alias("last"))
    )
    by_city = Window.partitionBy("user_id", "city").orderBy("day")
    streak = Window.partitionBy("user_id", "city", "_grp").orderBy("day")
    run = per_city.withColumn("_grp", F.date_sub("day", F.row_number().over(by_city))).withColumn(
        "run", F.row_number().over(streak)
    )
    per_day = run.groupBy("user_id", "day").agg(
        F.max(F.struct("last", "city"))["city"].alias("act_city"),
        F.max(F.when(F.col("run") >= min_days, F.struct("day", "run", "city"))).alias("home"),
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    states = per_day.select(
        "user_id",
        "day",
        "act_city",
        F.max("home").over(by_user)["city"].alias("home_city"),
        F.date_sub(F.lead("day").over(by_user), 1).alias("until"),
    )
    days = per_city.select("day").distinct()
    until = F.coalesce("until", days.agg(F.max("day")).scalar())
    return (
        states.withColumn("day", F.explode(F.sequence("day", until)))
        .join(days, "day", "left_semi")
        .select("user_id", "day", "act_city", "home_city")
    )


def user_city_days(events_city: DataFrame) -> DataFrame:
    """Per user and place: active UTC days, placed rows, first and last time.

    Columns: user_id, city, active_days, events, first_ts, last_ts.
    """
    rows = placed_rows(events_city)
    per_day = rows.groupBy("user_id", "city", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1")
    )
    return per_day.groupBy("user_id", "city").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").alias("events"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )


def home_city_population(events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS) -> DataFrame:
    """Number of users whose home is each place. Columns: city, residents."""
    return (
        home_city(events_city, min_days)
        .groupBy(F.col("home_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("residents"))
    )


def current_city_population(events_city: DataFrame) -> DataFrame:
    """Number of users whose current place is each place. Columns: city, users."""
    return (
        current_city(events_city).groupBy(F.col("act_city").alias("city")).agg(F.count(F.lit(1)).alias("users"))
    )


def city_visitors(
    events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Visitors of each place whose home is elsewhere, and their visits there.

    Columns: city, visitors, visits.
    """
    visits = visit_starts(events_city, hot_rows=hot_rows).groupBy("user_id", "city").agg(
        F.count(F.lit(1)).alias("n")
    )
    home = home_city(events_city, min_days).select("user_id", "home_city")
    return (
        visits.join(home, "user_id")
        .where(F.col("home_city") != F.col("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("visits"))
    )


def city_transitions(events_city: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Moves between places from consecutive visits.

    A move is a visit start whose previous placed row was elsewhere.
    Columns: from_city, to_city, moves, users.
    """
    moves = visit_starts(events_city, hot_rows=hot_rows).where(F.col("prev_city").isNotNull())
    per_user = moves.groupBy(F.col("prev_city").alias("from_city"), F.col("city").alias("to_city"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("from_city", "to_city").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users")
    )


def users_away_from_home(events_city: DataFrame, min_days: int = DEFAULT_HOME_DAYS) -> DataFrame:
    """Users whose current place differs from their home place.

    Columns: user_id, act_city, home_city, local_time.
    """
    current = current_city(events_city)
    home = home_city(events_city, min_days)
    return (
        current.join(home, "user_id")
        .where(F.col("act_city") != F.col("home_city"))
        .select("user_id", "act_city", "home_city", "local_time")
    )


def top_travelers(events_city: DataFrame, k: int = 100, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Users ranked by visit count; every user ranked ``k`` or better, ties kept.

    ``rank`` is 1 plus the number of users with strictly more visits. The
    ranking runs on one row per distinct visit count (a small table), and
    users are joined back to the ranks they reach.
    Columns: user_id, travel_count, rank.
    """
    counts = visit_starts(events_city, hot_rows=hot_rows).groupBy("user_id").agg(F.count(F.lit(1)).alias("travel_count"))
    return rank_with_ties(counts, "travel_count", k).select("user_id", "travel_count", "rank")


def rank_with_ties(df: DataFrame, metric: str, k: int) -> DataFrame:
    """Rows whose competition rank by descending ``metric`` is at most ``k``.

    Distinct metric values are ranked (one row per value, never per user),
    so no single task sorts all rows.
    """
    values = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(metric).desc())
    ranked = values.withColumn("rank", (F.sum("_n").over(w) - F.col("_n") + 1).cast("int")).where(
        F.col("rank") <= k
    )
    return df.join(F.broadcast(ranked.select(metric, "rank")), metric)


def implausible_moves(
    events_city: DataFrame, max_kmh: float = 1000.0, min_km: float = 50.0, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Consecutive located rows of a user implying travel faster than ``max_kmh``.

    Rows with an actor, time and both coordinates are ordered per user by
    (ts, event_id); a pair is flagged when km > ``min_km`` and
    km > ``max_kmh`` * hours, so a jump with no elapsed time counts.
    Columns: user_id, from_event_id, to_event_id, from_ts, to_ts, km.
    """
    rows = (
        with_actor_and_time(events_city)
        .where(
            F.col("user_id").isNotNull()
            & F.col("ts").isNotNull()
            & F.col("lat").isNotNull()
            & F.col("lon").isNotNull()
        )
        .select("user_id", "ts", "event_id", "lat", "lon")
    )
    pairs = with_previous(rows, "user_id", "ts", ["event_id", "lat", "lon"], ["event_id", "ts", "lat", "lon"], hot_rows)
    km = haversine_km("prev_lat", "prev_lon", "lat", "lon")
    hours = (epoch_micros("ts") - epoch_micros("prev_ts")) / 3.6e9
    return (
        pairs.where(F.col("prev_event_id").isNotNull() | F.col("prev_ts").isNotNull())
        .withColumns({"km": km, "_h": hours})
        .where((F.col("km") > min_km) & (F.col("km") > F.lit(max_kmh) * F.col("_h")))
        .select(
            "user_id",
            F.col("prev_event_id").alias("from_event_id"),
            F.col("event_id").alias("to_event_id"),
            F.col("prev_ts").alias("from_ts"),
            F.col("ts").alias("to_ts"),
            "km",
        )
    )
