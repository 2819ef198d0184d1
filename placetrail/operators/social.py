"""Friend recommendations: nearby users who share a channel and never messaged.

The expensive part of suggesting friends is finding pairs of users close to
each other. Instead of pairing every two members of a channel and testing
distance last, positions are turned into Earth-centred coordinates in km and
bucketed into cubes twice as wide as the chord of the search radius. One side of
a pair enters its own cube, the other every cube within the radius (3.4 on
average), so one equi-join finds every candidate exactly once, including pairs
across longitude 180 and near the poles. Channel, place and contact conditions
are then checked on that much smaller set.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.geo import chord_km_for_arc, haversine_km, xyz_km
from placetrail.functions.times import epoch_micros, utc_day, week_start
from placetrail.operators.channels import channel_memberships, message_edges
from placetrail.operators.events import actor_col, actor_rows, event_time_col
from placetrail.sources.tables import materialize

# Smallest cube side in km; keeps the grid finite for a zero radius.
MIN_CELL_KM = 1e-3

# Members of a channel in one place above which its pairs are not compared with those of other channels.
CROWDED_CHANNEL = 200

# Members of a channel in one place that are paired in one step, on average.
PAIRED_MEMBERS = 2000

# Users of one cube that are compared with those around it in one step, on average.
NEIGHBOURS_AT_ONCE = 200

# Users brought to such steps in one task, on average, and the largest number of tasks.
NEIGHBOURS_A_TASK = 5_000
MOST_TASKS = 2000


def last_position(events_city: DataFrame, skip_unlocated: bool = False) -> DataFrame:
    """Each user's position at their latest row of any type.

    Latest is the greatest (ts, event_id), a NULL ts ranking below any set
    one. By default a user whose latest row has no position has none;
    ``skip_unlocated`` takes their latest located row instead.
    Columns: user_id, lat, lon, last_ts.
    """
    rows = actor_rows(events_city)
    if skip_unlocated:
        rows = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = rows.groupBy("user_id").agg(
        F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"), "ts", "event_id", "lat", "lon")).alias("m")
    )
    return latest.where(F.col("m.lat").isNotNull() & F.col("m.lon").isNotNull()).select(
        "user_id", F.col("m.lat").alias("lat"), F.col("m.lon").alias("lon"), F.col("m.ts").alias("last_ts")
    )


def _cell_size(max_km: float) -> float:
    # A hair above the chord of the radius, so rounding in the coordinates
    # cannot move a qualifying pair two cubes apart.
    return max(chord_km_for_arc(max_km) * (1 + 1e-9) + 1e-9, MIN_CELL_KM)


def pairs_within(
    points: DataFrame, max_km: float = 1.0, same: tuple[str, ...] = (), payload: tuple[str, ...] = ()
) -> DataFrame:
    """Unordered pairs of rows of ``points`` at most ``max_km`` apart.

    ``points`` has one row per ``user_id`` with ``lat`` and ``lon``. Columns
    in ``same`` must also be equal on both sides (they join too, narrowing
    each cube). Output: user_left < user_right, km, and each ``payload``
    column as ``l_<c>`` and ``r_<c>``; these travel with the positions, so that a
    condition on them is checked where a pair is found and no pair is shuffled for it.
    """
    reach = _cell_size(max_km)
    axes = dict(zip(("_cx", "_cy", "_cz"), xyz_km("lat", "lon")))

    def side(user: str, name: str) -> list[Column]:
        own = [F.col("user_id").alias(user), *[F.col(c).alias(f"{name}_{c}") for c in ("lat", "lon", *payload)]]
        return [*own, *[F.col(c).alias(f"k_{c}") for c in same]]

    left = points.select(*side("user_left", "l"), *[F.floor(v / (2 * reach)).alias(c) for c, v in axes.items()])
    right = points
    for cell, v in axes.items():
        right = right.withColumn(cell, F.explode(F.sequence(F.floor((v - reach) / (2 * reach)), F.floor((v + reach) / (2 * reach)))))
    right = right.select(*side("user_right", "r"), *axes)
    return (
        left.join(right, [*axes, *[f"k_{c}" for c in same]])
        .where(F.col("user_left") < F.col("user_right"))
        .withColumn("km", haversine_km("l_lat", "l_lon", "r_lat", "r_lon"))
        .where(F.col("km") <= F.lit(float(max_km)))
        .select(
            "user_left", "user_right", "km", *[F.col(f"k_{c}").alias(c) for c in same], *[f"{s}_{c}" for s in "lr" for c in payload]
        )
    )


def nearby_pairs(pairs: DataFrame, positions: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Keep the (user_left, user_right) pairs whose positions are at most ``max_km`` apart.

    For a given pair list; recommendations instead search space first with
    :func:`pairs_within`, which never builds the unfiltered pairs.
    """
    left = positions.select(F.col("user_id").alias("user_left"), F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"))
    right = positions.select(F.col("user_id").alias("user_right"), F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"))
    km = haversine_km("l_lat", "l_lon", "r_lat", "r_lon")
    return (
        pairs.join(left, "user_left")
        .join(right, "user_right")
        .where(km <= F.lit(float(max_km)))
        .drop("l_lat", "l_lon", "r_lat", "r_lon")
    )


def nearby_users(positions: DataFrame, max_km: float = 1.0) -> DataFrame:
    """All unordered pairs of users whose positions are at most ``max_km`` apart.

    Columns: user_left, user_right, km.
    """
    return pairs_within(positions, max_km).select("user_left", "user_right", "km")


def user_encounters(events_city: DataFrame, max_km: float = 1.0, max_minutes: float = 30) -> DataFrame:
    """Pairs of users who were close to each other at about the same time.

    Two rows of different users meet when they are at most ``max_km`` and
    ``max_minutes`` apart; the meeting's time is the later one. Space and time
    are cut into cells twice as wide as these limits. The earlier row enters
    every cell in which a later row could meet it, five on average, and the
    later row only its own, so each meeting is found once.
    Columns: user_left < user_right, days, first_met, last_met.
    """
    reach, wait = _cell_size(max_km), int(max_minutes * 60_000_000)
    rows = actor_rows(events_city).where("ts is not null and lat is not null and lon is not null")
    seen = rows.select("user_id", "ts", "lat", "lon").distinct()
    axes = dict(zip(("_cx", "_cy", "_cz"), xyz_km("lat", "lon")))
    later = seen.select(
        F.col("user_id").alias("l_user"),
        F.col("ts").alias("l_ts"),
        F.col("lat").alias("l_lat"),
        F.col("lon").alias("l_lon"),
        *[F.floor(v / (2 * reach)).alias(c) for c, v in axes.items()],
        F.floor(epoch_micros("ts") / (2 * wait + 1)).alias("_slot"),
    )
    spans = {c: (v - reach, v + reach, 2 * reach) for c, v in axes.items()}
    spans["_slot"] = (epoch_micros("ts"), epoch_micros("ts") + wait, 2 * wait + 1)
    earlier = seen
    for cell, (low, high, width) in spans.items():
        earlier = earlier.withColumn(cell, F.explode(F.sequence(F.floor(low / width), F.floor(high / width))))
    u, v = F.col("l_user"), F.col("user_id")
    gap = epoch_micros("l_ts") - epoch_micros("ts")
    met = later.join(earlier, [*spans]).where(
        (u != v)
        & ((gap > 0) | ((gap == 0) & (u < v)))
        & (gap <= wait)
        & (haversine_km("l_lat", "l_lon", "lat", "lon") <= F.lit(float(max_km)))
    )
    per_day = met.groupBy(
        F.least(u, v).alias("user_left"), F.greatest(u, v).alias("user_right"), utc_day("l_ts").alias("day")
    ).agg(F.min("l_ts").alias("first_met"), F.max("l_ts").alias("last_met"))
    return per_day.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("days"), F.min("first_met").alias("first_met"), F.max("last_met").alias("last_met")
    )


def channel_recommendations(nearby: DataFrame, memberships: DataFrame) -> DataFrame:
    """Channels that users nearby have joined and the user has not.

    ``nearby`` has unordered pairs ``user_left``, ``user_right``, each once.
    Columns: user_id, channel_id, nearby_members (users nearby who are members).
    """
    left, right = F.col("user_left"), F.col("user_right")
    ways = F.array(F.struct(left.alias("to"), right.alias("near")), F.struct(right.alias("to"), left.alias("near")))
    neighbours = nearby.select(F.explode(ways).alias("w")).select(F.col("w.to").alias("to"), F.col("w.near").alias("user_id"))
    return (
        neighbours.join(memberships, "user_id")
        .groupBy(F.col("to").alias("user_id"), "channel_id")
        .agg(F.count(F.lit(1)).alias("nearby_members"))
        .join(memberships, ["user_id", "channel_id"], "left_anti")
    )


def channels_nearby(positions: DataFrame, memberships: DataFrame, max_km: float = 1.0) -> DataFrame:
    """:func:`channel_recommendations` for all users at most ``max_km`` apart.

    Users go to their own cube, and those around it are brought there with their
    channels. So channels are counted where users meet, and neither pairs nor the
    channels of pairs are shuffled. Crowded cubes are split by user.
    """
    reach = _cell_size(max_km)
    axes = dict(zip(("_cx", "_cy", "_cz"), xyz_km("lat", "lon")))
    points = materialize(positions.select("user_id", "lat", "lon").join(_channel_sets(memberships), "user_id", "left"))
    own = points.select(
        F.col("user_id").alias("to"),
        F.col("lat").alias("l_lat"),
        F.col("lon").alias("l_lon"),
        F.coalesce("channels", F.array().cast("array<bigint>")).alias("joined"),
        *[F.floor(v / (2 * reach)).alias(c) for c, v in axes.items()],
    )
    near = points.where("channels is not null")
    for cell, v in axes.items():
        near = near.withColumn(cell, F.explode(F.sequence(F.floor((v - reach) / (2 * reach)), F.floor((v + reach) / (2 * reach)))))
    sizes = own.groupBy(*axes).agg(F.ceil(F.count(F.lit(1)) / NEIGHBOURS_AT_ONCE).alias("parts"))
    sizes = materialize(sizes.join(near.groupBy(*axes).agg(F.count(F.lit(1)).alias("around")), [*axes]))
    work = sizes.agg(F.sum(F.col("parts") * F.col("around"))).first()[0] or 0
    tasks = min(MOST_TASKS, 1 + work // NEIGHBOURS_A_TASK)
    key = [*axes, "_part"]
    own = own.join(sizes, [*axes]).withColumn("_part", F.pmod(F.xxhash64("to"), "parts")).repartition(tasks, *key)
    near = near.join(sizes, [*axes]).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).repartition(tasks, *key)
    return (
        own.select(*key, "to", "l_lat", "l_lon", "joined")
        .join(near.select(*key, "user_id", "lat", "lon", "channels").hint("merge"), key)
        .where((F.col("to") != F.col("user_id")) & (haversine_km("l_lat", "l_lon", "lat", "lon") <= F.lit(float(max_km))))
        .select(*key, "to", F.explode(F.array_except("channels", "joined")).alias("channel_id"))
        .groupBy(*key, "to", "channel_id")
        .agg(F.count(F.lit(1)).alias("nearby_members"))
        .select(F.col("to").alias("user_id"), "channel_id", "nearby_members")
    )


def _channel_sets(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("user_id").agg(F.array_sort(F.collect_set("channel_id")).alias("channels"))


def _alike(pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """Pairs whose users have an element in common in every array of ``traits``, which has one row per user_id."""
    arrays, columns = [c for c in traits.columns if c != "user_id"], pairs.columns
    for user, side in (("user_left", "l"), ("user_right", "r")):
        pairs = pairs.join(traits.select(F.col("user_id").alias(user), *[F.col(c).alias(f"{side}_{c}") for c in arrays]), user)
    return pairs.where(reduce(Column.__and__, [F.arrays_overlap(f"l_{c}", f"r_{c}") for c in arrays])).select(*columns)


def _partners(pairs: DataFrame, *carry: str) -> DataFrame:
    """Each pair of ``pairs`` in the list of one of its users, the one with fewer pairs.

    So no list gets long, even if one user has a pair with everyone.
    Columns: user_id, partners (array of structs: user, and the ``carry`` columns).
    """
    pairs = materialize(pairs)
    known = pairs.select(F.explode(F.array("user_left", "user_right")).alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    for user, n in (("user_left", "l_n"), ("user_right", "r_n")):
        pairs = pairs.join(known.select(F.col("user").alias(user), F.col("n").alias(n)), user)
    left_has_fewer = F.col("l_n") <= F.col("r_n")
    partner = F.when(left_has_fewer, F.col("user_right")).otherwise(F.col("user_left")).alias("user")
    return pairs.groupBy(F.when(left_has_fewer, F.col("user_left")).otherwise(F.col("user_right")).alias("user_id")).agg(
        F.collect_list(F.struct(partner, *carry)).alias("partners")
    )


def _contacts(events: DataFrame) -> DataFrame:
    return message_edges(events).select(F.col("user_a").alias("user_left"), F.col("user_b").alias("user_right"))


def exclude_contacts(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Drop pairs with a message between the two users in either direction."""
    return pairs.join(_contacts(events), ["user_left", "user_right"], "left_anti")


def _run_time(processed_at: _dt.datetime | None) -> Column:
    if processed_at is None:
        processed_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(processed_at.isoformat(sep=" ")).cast("timestamp_ntz")


def friend_recommendations(
    events_city: DataFrame,
    users: DataFrame,
    max_km: float = 1.0,
    same_city: bool = True,
    skip_unlocated: bool = False,
    processed_at: _dt.datetime | None = None,
) -> DataFrame:
    """Suggested pairs: shared channel, never messaged, last positions within ``max_km``.

    ``users`` is the user mart (user_id, act_city, local_time). With
    ``same_city`` both users must share their current place; without it the
    left user's place is reported. ``skip_unlocated`` falls back to a user's
    latest located row. Columns: user_left, user_right, processed_dttm,
    zone_id, local_time (the left user's).
    """
    channels = _channel_sets(channel_memberships(events_city))
    points = (
        last_position(events_city, skip_unlocated)
        .join(users.select("user_id", "act_city", "local_time"), "user_id")
        .join(channels, "user_id")
    )
    same = ("act_city",) if same_city else ()
    payload = ("channels", "local_time") if same_city else ("channels", "local_time", "act_city")
    near = pairs_within(points, max_km, same=same, payload=payload)
    zone = F.col("act_city") if same_city else F.col("l_act_city")
    candidates = near.where(F.arrays_overlap("l_channels", "r_channels")).select(
        "user_left", "user_right", zone.alias("zone_id"), F.col("l_local_time").alias("local_time")
    )
    return exclude_contacts(candidates, events_city).select(
        "user_left", "user_right", _run_time(processed_at).alias("processed_dttm"), "zone_id", "local_time"
    )


def _weekly_states(rows: DataFrame) -> DataFrame:
    """Each user's last position and current place as of every Monday, from earlier rows alone.

    Columns: user_id, run_date, lat, lon, act_city; users without a place or
    whose latest row has no position are left out.
    """
    placed = F.col("city").isNotNull() & F.col("timezone").isNotNull()
    weekly = rows.where("user_id is not null").groupBy("user_id", week_start(utc_day("ts")).alias("week")).agg(
        F.max(F.struct("ts", "event_id", "lat", "lon")).alias("at"),
        F.max(F.when(placed, F.struct("ts", "event_id", "city"))).alias("place"),
    )
    by_user = Window.partitionBy("user_id").orderBy("week")
    last_week = rows.agg(F.max(week_start(utc_day("ts")))).scalar()
    states = weekly.select(
        "user_id",
        "at.lat",
        "at.lon",
        F.max("place").over(by_user)["city"].alias("act_city"),
        F.date_add("week", 7).alias("first_run"),
        F.coalesce(F.lead("week").over(by_user), last_week).alias("last_run"),
    )
    runs = F.when(
        F.col("first_run") <= F.col("last_run"), F.sequence("first_run", "last_run", F.expr("interval 7 days"))
    )
    return states.where("lat is not null and lon is not null and act_city is not null").select(
        "user_id", F.explode(runs).alias("run_date"), "lat", "lon", "act_city"
    )


def recommendation_outcomes(events_city: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Back-test of weekly friend suggestions: how many pairs message each other within a week.

    Each Monday's suggestions follow the rules of :func:`friend_recommendations`
    on the rows before it. All Mondays are computed together. Positions carry the
    user's channels and contacts as of each Monday, so pairs are counted where they
    are found and never shuffled. Columns: run_date, suggested, messaged.
    """
    rows = events_city.withColumn("ts", event_time_col()).where("ts is not null")
    states = materialize(_weekly_states(rows.withColumn("user_id", actor_col())))
    joined = materialize(
        rows.where("event_type = 'subscription' and event.user is not null and event.subscription_channel is not null")
        .groupBy(F.col("event.user").alias("user_id"), F.col("event.subscription_channel").alias("channel"))
        .agg(F.min("ts").alias("since"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("channel", "since")).alias("joined"))
    )
    sender, to = F.col("event.message_from"), F.col("event.message_to")
    first_message = (
        rows.where(sender != to)
        .groupBy(F.least(sender, to).alias("user_left"), F.greatest(sender, to).alias("user_right"))
        .agg(F.min("ts").alias("at"))
    )
    traits = states.groupBy("user_id").agg(F.collect_set("act_city").alias("cities")).join(
        joined.select("user_id", F.col("joined.channel").alias("channels")), "user_id"
    )
    contacts = _partners(_alike(first_message, traits), "at")

    run = F.col("run_date").cast("timestamp_ntz")
    next_run = F.date_add("run_date", 7).cast("timestamp_ntz")
    partners = F.coalesce("partners", F.array().cast("array<struct<user: bigint, at: timestamp_ntz>>"))
    points = states.join(joined, "user_id").join(contacts, "user_id", "left").select(
        *states.columns,
        F.filter("joined", lambda c: c["since"] < run)["channel"].alias("channels"),
        F.filter(partners, lambda p: p["at"] < run)["user"].alias("before"),
        F.filter(partners, lambda p: (p["at"] >= run) & (p["at"] < next_run))["user"].alias("soon"),
    )
    near = pairs_within(materialize(points), max_km, same=("run_date", "act_city"), payload=("channels", "before", "soon"))

    def listed(contacts: str) -> Column:
        return F.array_contains(f"l_{contacts}", F.col("user_right")) | F.array_contains(f"r_{contacts}", F.col("user_left"))

    suggested = near.where(F.arrays_overlap("l_channels", "r_channels") & ~listed("before"))
    counts = suggested.groupBy("run_date").agg(F.count(F.lit(1)).alias("suggested"), F.count_if(listed("soon")).alias("messaged"))
    runs = rows.select(week_start(utc_day("ts")).alias("run_date")).distinct()
    return runs.join(counts, "run_date", "left").select(
        "run_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("suggested", "messaged")]
    )


def _pairs_of_members(members: DataFrame) -> DataFrame:
    """Pairs of users with one channel and place, once for each such channel that is not ruled out.

    The members of a channel and place are cut into blocks, and every two blocks
    are paired by themselves. Pairs with a channel in ``crowded`` in common belong
    to that channel, the smallest if there are several. A pair is left out if one
    user is among the ``apart`` of the other.
    """
    spread = members.withColumn("_k", F.pmod(F.xxhash64("user_id"), F.ceil(F.col("n") / PAIRED_MEMBERS)))
    key = ["channel_id", "act_city", "_i", "_j"]
    blocks = F.ceil(F.col("n") / PAIRED_MEMBERS)
    left = spread.withColumns({"_i": F.col("_k"), "_j": F.explode(F.sequence("_k", blocks - 1))})
    right = spread.withColumns({"_j": F.col("_k"), "_i": F.explode(F.sequence(F.lit(0).cast("long"), "_k"))})
    u, v = F.col("l_user"), F.col("r_user")
    carried = {"user_id": "user", "crowded": "crowded", "apart": "apart"}
    return (
        left.select(*key, *[F.col(c).alias(f"l_{n}") for c, n in carried.items()])
        .join(right.select(*key, *[F.col(c).alias(f"r_{n}") for c, n in carried.items()]), key)
        .where((u < v) | ((u > v) & (F.col("_i") < F.col("_j"))))
        .where(~F.arrays_overlap("l_crowded", "r_crowded"))
        .where(~F.array_contains("l_apart", v) & ~F.array_contains("r_apart", u))
        .select(F.least(u, v).alias("user_left"), F.greatest(u, v).alias("user_right"), F.col("act_city").alias("zone_id"))
    )


def candidate_pairs(
    memberships: DataFrame, users: DataFrame, crowd: int = CROWDED_CHANNEL, without: DataFrame | None = None
) -> DataFrame:
    """Unordered pairs of users with a common channel and the same current place.

    ``memberships`` has each user and channel once. Pairs sharing several
    channels are given once: those found in channels with more than ``crowd``
    members in a place, nearly all, are told apart where they are found, and only
    the others are compared with each other. Pairs in ``without`` (user_left,
    user_right) are left out where they would be found, so that no pair is shuffled
    to look it up. Columns: user_left, user_right, zone_id.
    """
    nobody = F.array().cast("array<bigint>")
    members = memberships.join(users.select("user_id", "act_city"), "user_id").withColumn("apart", nobody)
    if without is not None:
        members = materialize(members.drop("apart"))
        traits = members.groupBy("user_id").agg(F.collect_set("act_city").alias("cities"), F.collect_set("channel_id").alias("channels"))
        apart = _partners(_alike(without, traits)).select("user_id", F.col("partners.user").alias("apart"))
        members = members.join(apart, "user_id", "left").withColumn("apart", F.coalesce("apart", nobody))
    sizes = members.groupBy("channel_id", "act_city").agg(F.count(F.lit(1)).alias("n"))
    sized = members.join(sizes, ["channel_id", "act_city"])
    crowded = sized.where(F.col("n") > crowd)
    theirs = crowded.groupBy("user_id").agg(F.collect_list("channel_id").alias("crowded"))
    smaller = F.filter("crowded", lambda c: c < F.col("channel_id"))
    few = sized.where(F.col("n") <= crowd).join(theirs, "user_id", "left")
    return (
        _pairs_of_members(few.withColumn("crowded", F.coalesce("crowded", F.array().cast("array<bigint>"))))
        .distinct()
        .unionByName(_pairs_of_members(crowded.join(theirs, "user_id").withColumn("crowded", smaller)))
    )


def uncontacted_pairs(memberships: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Candidate pairs with no message between the two users at any time."""
    return candidate_pairs(memberships, users, without=_contacts(events))


def shared_channel_counts(recommendations: DataFrame, memberships: DataFrame) -> DataFrame:
    """Number of channels both users of each recommended pair belong to.

    Columns: user_left, user_right, shared_channels.
    """
    sets = _channel_sets(memberships)
    left = sets.select(F.col("user_id").alias("user_left"), F.col("channels").alias("lc"))
    right = sets.select(F.col("user_id").alias("user_right"), F.col("channels").alias("rc"))
    return (
        recommendations.select("user_left", "user_right")
        .join(left, "user_left")
        .join(right, "user_right")
        .select("user_left", "user_right", F.size(F.array_intersect("lc", "rc")).cast("long").alias("shared_channels"))
    )


def recommendations_per_user(recommendations: DataFrame) -> DataFrame:
    """Suggestions per user, counting both sides of each pair. Columns: user_id, suggestions."""
    sides = recommendations.select(F.explode(F.array("user_left", "user_right")).alias("user_id"))
    return sides.groupBy("user_id").agg(F.count(F.lit(1)).alias("suggestions"))
