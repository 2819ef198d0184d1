"""Place activity: registrations, imputed places and the region mart.

The region mart counts messages, reactions, subscriptions and stand-in
registrations per place by Monday-based week and calendar month. Events are
first collapsed to one row per (user, place, week, month), which map-side
aggregation makes cheap even for a user with a third of all rows; only those
counts meet the per-user tables (last message place, registration), and the
week and month totals are computed on the small per-(place, week, month)
grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.times import local_wall_clock, month_start, parse_utc, week_start
from placetrail.operators.events import actor_col, actor_rows, placed_rows
from placetrail.sources.tables import materialize

EVENT_KINDS = ("message", "reaction", "subscription")

# Tasks over which the rows of one user are spread when they meet the user's own data.
USER_PARTS = 16


def _kind_counts(prefix: str) -> list[Column]:
    return [F.count_if(F.col("event_type") == k).alias(f"{prefix}{k}") for k in EVENT_KINDS]


def last_message_city(events_city: DataFrame) -> DataFrame:
    """Each sender's place at their latest placed message by message time.

    Only ``message_ts`` counts; rows with a malformed one are skipped.
    Columns: user_id, act_city, last_message_ts.
    """
    rows = events_city.select(
        F.col("event.message_from").alias("user_id"),
        parse_utc(F.col("event.message_ts")).alias("mts"),
        "event_id",
        "city",
    ).where(F.col("user_id").isNotNull() & F.col("city").isNotNull() & F.col("mts").isNotNull())
    latest = rows.groupBy("user_id").agg(F.max(F.struct("mts", "event_id", "city")).alias("m"))
    return latest.select("user_id", F.col("m.city").alias("act_city"), F.col("m.mts").alias("last_message_ts"))


def _row_tag() -> Column:
    """A hash of the short payload fields, to tell apart rows that tie on time and id.

    The message text is left out so that registration lookups never read it.
    """
    e = "event."
    return F.xxhash64(
        *[F.col(e + f) for f in ("datetime", "message_ts", "message_id", "message_to", "reaction_type", "subscription_channel")],
        "event_type",
    )


def _registration_key() -> Column:
    # First row by date, then time with NULL last, then event_id; the tag and
    # the place only make the choice total.
    return F.struct(
        "date",
        F.col("ts").isNull().alias("no_ts"),
        "ts",
        "event_id",
        _row_tag().alias("h"),
        "city",
    )


def _registrations_raw(events_city: DataFrame) -> DataFrame:
    return actor_rows(events_city).groupBy("user_id").agg(F.min(_registration_key()).alias("r"))


def user_registrations(events_city: DataFrame) -> DataFrame:
    """Each actor's first enriched row as their stand-in registration.

    Columns: user_id, reg_date, reg_week, reg_month, reg_city.
    """
    return _registrations_raw(events_city).select(
        "user_id",
        F.col("r.date").alias("reg_date"),
        week_start("r.date").alias("reg_week"),
        month_start("r.date").alias("reg_month"),
        F.col("r.city").alias("reg_city"),
    )


def _user_places(events_city: DataFrame, require_message: bool) -> DataFrame:
    """Per user: last message place and registration key, one row per user."""
    lmc = last_message_city(events_city).select("user_id", "act_city")
    reg = _registrations_raw(events_city)
    how = "inner" if require_message else "left"
    return reg.join(lmc, "user_id", how)


def events_imputed_city(events_city: DataFrame, require_message: bool = True) -> DataFrame:
    """Every kept actor row with its region: own place, else the last message place.

    With ``require_message`` (the default) users without a placed message
    are dropped with all their rows; otherwise they keep their placed rows.
    ``is_registration`` marks the user's registration row.
    Columns: event_id, user_id, event_type, date, week, month, region_id,
    imputed, is_registration.
    """
    rows = actor_rows(events_city).select(
        "event_id", "user_id", "event_type", "date", "ts", "city", _row_tag().alias("h")
    )
    users = _user_places(events_city, require_message)
    # One user may have a tenth of all rows: they meet one copy of the user in each of several tasks.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(USER_PARTS)))
    users = users.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(USER_PARTS - 1).cast("long"))))
    joined = rows.join(users, ["user_id", "part"], "inner" if require_message else "left")
    region = F.coalesce(F.col("city"), F.col("act_city"))
    is_reg = (
        (F.col("date") == F.col("r.date"))
        & F.col("ts").eqNullSafe(F.col("r.ts"))
        & (F.col("event_id") == F.col("r.event_id"))
        & (F.col("h") == F.col("r.h"))
    )
    return joined.where(region.isNotNull()).select(
        "event_id",
        "user_id",
        "event_type",
        "date",
        week_start("date").alias("week"),
        month_start("date").alias("month"),
        region.alias("region_id"),
        F.col("city").isNull().alias("imputed"),
        F.coalesce(is_reg, F.lit(False)).alias("is_registration"),
    )


def registration_flags(events_city: DataFrame) -> DataFrame:
    """Actor rows with ``week``, ``month`` and ``is_registration`` (the user's first row).

    The flag is set before any row is dropped, on exactly the row
    :func:`user_registrations` picks.
    """
    rows = actor_rows(events_city).withColumn("_tag", _row_tag())
    reg = _registrations_raw(events_city)
    is_reg = (
        (F.col("date") == F.col("r.date"))
        & F.col("ts").eqNullSafe(F.col("r.ts"))
        & (F.col("event_id") == F.col("r.event_id"))
        & (F.col("_tag") == F.col("r.h"))
    )
    return (
        rows.join(reg, "user_id", "left")
        .withColumns(
            {
                "week": week_start("date"),
                "month": month_start("date"),
                "is_registration": F.coalesce(is_reg, F.lit(False)),
            }
        )
        .drop("r", "_tag")
    )


def impute_city(rows: DataFrame, last_message: DataFrame, require_message: bool = True) -> DataFrame:
    """Fill a row's missing ``city`` from the user's last message place as ``region_id``.

    With ``require_message`` users absent from ``last_message`` are dropped
    with all their rows; otherwise only their rows without a place are.
    """
    joined = rows.join(
        last_message.select("user_id", "act_city"), "user_id", "inner" if require_message else "left"
    )
    region = F.coalesce(F.col("city"), F.col("act_city"))
    return joined.where(region.isNotNull()).withColumns(
        {"region_id": region, "imputed": F.col("city").isNull()}
    )


def activity_grid(events_city: DataFrame, require_message: bool = True) -> DataFrame:
    """Counts per (region_id, week, month) of kept rows, by type, and registrations.

    One pass over the actor rows groups them by (user, place, week, month)
    and carries, per group, the type counts, the earliest row (registration
    candidate) and the latest placed message (last message place
    candidate). A window over each user's groups (at most places x weeks
    rows, however active the user) picks the user's registration and last
    message place; the groups are then imputed and summed per region.
    Columns: region_id, week, month, rows, message, reaction, subscription,
    user.
    """
    rows = actor_rows(events_city).withColumn("mts", parse_utc(F.col("event.message_ts")))
    is_last_msg_row = (
        F.col("event.message_from").isNotNull() & F.col("city").isNotNull() & F.col("mts").isNotNull()
    )
    groups = rows.groupBy(
        "user_id", "city", week_start("date").alias("week"), month_start("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        *_kind_counts(""),
        F.min(_registration_key()).alias("reg"),
        F.max(F.when(is_last_msg_row, F.struct("mts", "event_id", "city"))).alias("lm"),
    )
    per_user = Window.partitionBy("user_id")
    groups = groups.withColumns(
        {"_reg": F.min("reg").over(per_user), "act_city": F.max("lm").over(per_user)["city"]}
    )
    kept = groups if not require_message else groups.where(F.col("act_city").isNotNull())
    region = F.coalesce(F.col("city"), F.col("act_city"))
    return (
        kept.where(region.isNotNull())
        .groupBy(region.alias("region_id"), "week", "month")
        .agg(
            *[F.sum(c).alias(c) for c in ("rows", *EVENT_KINDS)],
            F.count_if(F.col("reg").eqNullSafe(F.col("_reg"))).alias("user"),
        )
    )


def _period_activity(grid: DataFrame, period: str) -> DataFrame:
    return grid.groupBy("region_id", period).agg(
        *[F.sum(k).alias(f"{period}_{k}") for k in (*EVENT_KINDS, "user")]
    )


def weekly_city_activity(events_city: DataFrame, require_message: bool = True) -> DataFrame:
    """Messages, reactions, subscriptions and registrations per place and week.

    Columns: region_id, week, week_message, week_reaction,
    week_subscription, week_user.
    """
    return _period_activity(activity_grid(events_city, require_message), "week")


def monthly_city_activity(events_city: DataFrame, require_message: bool = True) -> DataFrame:
    """The same four counts per place and calendar month.

    Columns: region_id, month, month_message, month_reaction,
    month_subscription, month_user.
    """
    return _period_activity(activity_grid(events_city, require_message), "month")


def region_mart(events_city: DataFrame, require_message: bool = True) -> DataFrame:
    """Week and month activity side by side, one row per (region_id, month, week).

    The totals are window sums over the small (region, week, month) grid,
    so the events are read once. A week spanning two months gives two rows
    with the same week values. Columns: month, week, region_id, week_* and
    month_* for message, reaction, subscription and user.
    """
    grid = activity_grid(events_city, require_message)
    by_week = Window.partitionBy("region_id", "week")
    by_month = Window.partitionBy("region_id", "month")
    kinds = (*EVENT_KINDS, "user")
    return grid.select(
        "month",
        "week",
        "region_id",
        *[F.sum(k).over(by_week).cast("long").alias(f"week_{k}") for k in kinds],
        *[F.sum(k).over(by_month).cast("long").alias(f"month_{k}") for k in kinds],
    )


def _stack_totals(totals: DataFrame, metrics: dict[str, str]) -> DataFrame:
    parts = ", ".join(f"'{name}', `{col}`" for name, col in metrics.items())
    return totals.selectExpr("region_id", f"stack({len(metrics)}, {parts}) as (metric, total)")


def top_cities_by_activity(monthly: DataFrame) -> DataFrame:
    """Places with the greatest total of each event type; ties kept.

    Columns: metric, region_id, total.
    """
    totals = monthly.groupBy("region_id").agg(
        *[F.sum(f"month_{k}").alias(k) for k in EVENT_KINDS]
    )
    long = _stack_totals(totals, {k: k for k in EVENT_KINDS})
    best = long.groupBy("metric").agg(F.max("total").alias("total"))
    return long.join(best, ["metric", "total"]).select("metric", "region_id", "total")


def top_cities_by_registrations(monthly: DataFrame) -> DataFrame:
    """Places with the most registrations; ties kept. Columns: region_id, registrations."""
    totals = monthly.groupBy("region_id").agg(F.sum("month_user").alias("registrations"))
    best = totals.agg(F.max("registrations").alias("registrations"))
    return totals.join(best, "registrations").select("region_id", "registrations")


def _actor_city_rows(events_city: DataFrame) -> DataFrame:
    return actor_rows(events_city).where(F.col("city").isNotNull())


def weekly_active_users(events_city: DataFrame) -> DataFrame:
    """Distinct actors per place and week, from rows placed in that place.

    Columns: region_id, week, active_users.
    """
    return (
        _actor_city_rows(events_city)
        .groupBy(F.col("city").alias("region_id"), week_start("date").alias("week"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def user_retention(events_city: DataFrame) -> DataFrame:
    """How many users of each registration place and week are active in each later week.

    Every week from the cohort's own on in which anyone was active has a row,
    with 0 where nobody of the cohort was. Users registered without a place
    form cohorts with a NULL ``region_id``. Columns: region_id, reg_week, week,
    registered, active_users.
    """
    active = actor_rows(events_city).select("user_id", week_start("date").alias("week")).distinct()
    users = user_registrations(events_city).select("user_id", F.col("reg_city").alias("region_id"), "reg_week")
    # One row per calendar week, with the weeks that follow it.
    onwards = Window.orderBy("week").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    calendar = active.select("week").distinct().select(
        F.col("week").alias("reg_week"), F.collect_list("week").over(onwards).alias("weeks")
    )
    cohorts = users.groupBy("region_id", "reg_week").agg(F.count(F.lit(1)).alias("registered"))
    grid = cohorts.join(calendar, "reg_week").select(
        "region_id", "reg_week", F.explode("weeks").alias("week"), "registered", F.lit(0).cast("long").alias("active_users")
    )
    counts = (
        active.join(users, "user_id")
        .groupBy("region_id", "reg_week", "week")
        .agg(F.lit(0).cast("long").alias("registered"), F.count(F.lit(1)).alias("active_users"))
    )
    return (
        grid.unionByName(counts)
        .groupBy("region_id", "reg_week", "week")
        .agg(F.max("registered").alias("registered"), F.max("active_users").alias("active_users"))
    )


def approx_weekly_active_users(events_city: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct actors per place and week from mergeable sketches.

    One HyperLogLog sketch per (place, day) is built map-side and the day
    sketches are unioned into weeks, so the same sketches can be merged into
    any coarser period or group of places without rescanning events.
    Columns: region_id, week, approx_users.
    """
    daily = (
        _actor_city_rows(events_city)
        .groupBy(F.col("city").alias("region_id"), "date")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    return (
        daily.groupBy("region_id", week_start("date").alias("week"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("region_id", "week", F.hll_sketch_estimate("sketch").cast("double").alias("approx_users"))
    )


def local_hour_activity(events_city: DataFrame) -> DataFrame:
    """Placed rows and distinct actors per place and local hour of day.

    Columns: city, local_hour, events, users.
    """
    rows = placed_rows(events_city).withColumn(
        "local_hour", F.hour(local_wall_clock("ts", "timezone")).cast("int")
    )
    return rows.groupBy("city", "local_hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def distance_to_city_quantiles(events_city: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows per place and approximate median and 90th percentile of their distance.

    ``percentile_approx`` keeps a bounded summary per place and merges
    partial summaries, so a place with most of the events costs no more
    than others. Columns: city, events, p50, p90.
    """
    q = F.percentile_approx("dist", [0.5, 0.9], accuracy)
    return (
        events_city.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select("city", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def daily_city_activity(events_city: DataFrame) -> DataFrame:
    """Per place and delivery day: rows by type and distinct actors, no imputation.

    Columns: region_id, date, messages, reactions, subscriptions, users.
    """
    rows = events_city.where(F.col("city").isNotNull()).withColumn("user_id", actor_col())
    return rows.groupBy(F.col("city").alias("region_id"), "date").agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count_distinct("user_id").alias("users"),
    )


def activity_anomalies(events_city: DataFrame, factor: float = 5.0) -> DataFrame:
    """Days on which a place was unusually busy or quiet for that weekday.

    A day is compared with the place's median for its weekday. It is unusual if
    it is off by at least ``factor`` times the place's median deviation (1 at
    least). Days of the table without any event of the place count as 0.
    Columns: region_id, date, events, expected, spread.
    """
    daily = materialize(events_city.groupBy(F.col("city").alias("region_id"), "date").agg(F.count(F.lit(1)).alias("events")))
    days = daily.agg(F.collect_set("date")).scalar()
    every_day = daily.where("region_id is not null").select("region_id").distinct().withColumn("date", F.explode(days))
    place, weekday = Window.partitionBy("region_id"), Window.partitionBy("region_id", F.weekday("date"))
    off = F.abs(F.col("events") - F.col("expected"))
    return (
        every_day.join(daily, ["region_id", "date"], "left")
        .select("region_id", "date", F.coalesce("events", F.lit(0)).cast("long").alias("events"))
        .withColumn("expected", F.median("events").over(weekday))
        .withColumn("spread", F.greatest(F.median(off).over(place), F.lit(1.0)))
        .where(off >= factor * F.col("spread"))
    )
