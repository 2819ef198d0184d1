"""How users act over time and with each other: sessions, replies, shared contacts and influence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.times import epoch_micros
from placetrail.operators.channels import message_contacts
from placetrail.operators.enrich import dedupe_events
from placetrail.operators.events import with_actor_and_time
from placetrail.operators.graph import influence


def user_sessions(events: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Runs of a user's events in which each follows the one before within ``max_gap``.

    Copies of an event count once. Columns: user_id, started, ended, events.
    """
    acts = with_actor_and_time(dedupe_events(events)).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    gap = f"{max_gap // dt.timedelta(microseconds=1)} microseconds"
    return (
        acts.select("user_id", "ts")
        .groupBy("user_id", F.session_window("ts", gap))
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("events"))
        .select("user_id", "started", "ended", "events")
    )


def message_replies(events: DataFrame) -> DataFrame:
    """Each message between two users with the first later message back.

    A pair's messages of both directions are merged in time order, latest
    first, so that one pass carries along the earliest later message of either
    side. Replies at one time are settled by the smaller event_id. Copies of a
    message count once. Columns: event_id, sender, recipient, sent_at,
    reply_event_id, replied_at; the last two are NULL without a reply.
    """
    messages = with_actor_and_time(dedupe_events(events)).select(
        "event_id", F.col("event.message_from").alias("sender"), F.col("event.message_to").alias("recipient"), F.col("ts").alias("sent_at")
    ).where("sender <> recipient and sent_at is not null")
    upward = F.col("sender") < F.col("recipient")
    later = (
        Window.partitionBy(F.least("sender", "recipient"), F.greatest("sender", "recipient"))
        .orderBy(epoch_micros("sent_at").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    message = F.struct("sent_at", "event_id")
    both = messages.withColumns({"up": F.min(F.when(upward, message)).over(later), "down": F.min(F.when(~upward, message)).over(later)})
    reply = F.when(upward, F.col("down")).otherwise(F.col("up"))
    return both.select(
        "event_id", "sender", "recipient", "sent_at", reply["event_id"].alias("reply_event_id"), reply["sent_at"].alias("replied_at")
    )


def mutual_contacts(events: DataFrame) -> DataFrame:
    """For each two users who exchanged messages, how many users both exchanged messages with.

    Three users who are all contacts form a triangle, which adds one to each of
    its pairs. Every pair points to its user with more contacts, so even a user
    with contacts everywhere starts few pairs, and each triangle is found once,
    from its user with the fewest. Columns: user_a, user_b, mutual.
    """
    pairs = message_contacts(events).select("user_a", "user_b")
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user"))
    contacts = ends.groupBy("user").agg(F.count("*").alias("n"))
    ranked = (
        pairs.join(contacts.select(F.col("user").alias("user_a"), F.struct("n", "user").alias("a")), "user_a")
        .join(contacts.select(F.col("user").alias("user_b"), F.struct("n", "user").alias("b")), "user_b")
        .select(F.least("a", "b").alias("few"), F.greatest("a", "b").alias("many"))
    )
    second = ranked.select("few", F.col("many").alias("third"))
    closing = ranked.select(F.col("few").alias("many"), F.col("many").alias("third"))
    triangles = ranked.join(second, "few").where("many < third").join(closing, ["many", "third"])
    u, v, w = F.col("few.user"), F.col("many.user"), F.col("third.user")
    sides = triangles.select(F.explode(F.array(*[F.struct(F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b")) for x, y in ((u, v), (u, w), (v, w))])).alias("side"))
    counts = sides.groupBy("side.user_a", "side.user_b").agg(F.count("*").alias("mutual"))
    return pairs.join(counts, ["user_a", "user_b"], "left").select("user_a", "user_b", F.coalesce("mutual", F.lit(0)).cast("long").alias("mutual"))


def contact_influence(events: DataFrame) -> DataFrame:
    """How central each user is in the network of who messages whom.

    A user counts for more the more users write to them, and the more those
    count themselves and the fewer others they write to. Repeated messages
    change nothing. Columns: user_id, influence (all values sum to 1).
    """
    sender, recipient = F.col("event.message_from"), F.col("event.message_to")
    links = events.where(sender != recipient).select(sender.alias("sender"), recipient.alias("recipient")).distinct()
    return influence(links).withColumnRenamed("node", "user_id")
