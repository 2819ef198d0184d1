"""Users as an audience for advertising by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.times import local_wall_clock
from placetrail.operators.events import placed_rows


def ad_audience(users: DataFrame, events_city: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each user's current place, whether they live there, their busiest local hour and their channels.

    ``users`` is the user mart. ``status`` is ``resident``, ``visitor``, or
    ``unknown`` without a home place. The hour counts a user's events wherever
    they happened; the earliest of equally busy hours wins.
    Columns: user_id, act_city, status, best_hour, channels.
    """
    hours = placed_rows(events_city).groupBy("user_id", F.hour(local_wall_clock("ts", "timezone")).alias("hour")).agg(F.count("*").alias("n"))
    best = hours.groupBy("user_id").agg(F.max_by("hour", F.struct("n", -F.col("hour"))).alias("best_hour"))
    joined = memberships.groupBy("user_id").agg(F.sort_array(F.collect_set("channel_id")).alias("channels"))
    at_home = F.col("act_city") == F.col("home_city")
    return (
        users.select("user_id", "act_city", F.when(at_home, "resident").when(~at_home, "visitor").otherwise("unknown").alias("status"))
        .join(best, "user_id", "left")
        .join(joined, "user_id", "left")
        .select("user_id", "act_city", "status", "best_hour", F.coalesce("channels", F.array().cast("array<bigint>")).alias("channels"))
    )
