"""Channels and messaging: memberships, channel reach, contacts, top senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.times import week_start
from placetrail.operators.events import row_digest
from placetrail.operators.mobility import rank_with_ties


def _subscriptions(events: DataFrame) -> DataFrame:
    return events.where(
        (F.col("event_type") == "subscription")
        & F.col("event.user").isNotNull()
        & F.col("event.subscription_channel").isNotNull()
    ).select(
        F.col("event.user").alias("user_id"),
        F.col("event.subscription_channel").alias("channel_id"),
        "date",
    )


def channel_memberships(events: DataFrame) -> DataFrame:
    """Distinct (user_id, channel_id) from subscription rows; nothing unsubscribes."""
    return _subscriptions(events).select("user_id", "channel_id").distinct()


def channel_sizes(memberships: DataFrame) -> DataFrame:
    """Distinct members per channel. Columns: channel_id, members."""
    return memberships.groupBy("channel_id").agg(F.count_distinct("user_id").alias("members"))


def channel_city_reach(memberships: DataFrame, current: DataFrame) -> DataFrame:
    """Members of each channel currently in each place.

    Columns: channel_id, city, members.
    """
    return (
        memberships.join(current.select("user_id", "act_city"), "user_id")
        .groupBy("channel_id", F.col("act_city").alias("city"))
        .agg(F.count_distinct("user_id").alias("members"))
    )


def channel_weekly_new_members(events: DataFrame) -> DataFrame:
    """New members per channel and week of their first subscription.

    Columns: channel_id, week, new_members.
    """
    first = _subscriptions(events).groupBy("user_id", "channel_id").agg(F.min("date").alias("first_day"))
    return first.groupBy("channel_id", week_start("first_day").alias("week")).agg(
        F.count(F.lit(1)).alias("new_members")
    )


def message_edges(events: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different users with a message between them.

    Columns: user_a, user_b with user_a < user_b. Used to exclude contacts.
    """
    f, t = F.col("event.message_from"), F.col("event.message_to")
    return (
        events.where(f.isNotNull() & t.isNotNull() & (f != t))
        .select(F.least(f, t).alias("user_a"), F.greatest(f, t).alias("user_b"))
        .distinct()
    )


def message_contacts(events: DataFrame) -> DataFrame:
    """Pairs of users who exchanged messages, with distinct payloads per direction.

    Columns: user_a, user_b, a_to_b, b_to_a.
    """
    f, t = F.col("event.message_from"), F.col("event.message_to")
    messages = events.where(f.isNotNull() & t.isNotNull() & (f != t))
    payloads = messages.select(f.alias("sender"), t.alias("recipient"), row_digest("event").alias("payload")).distinct()
    pf, pt = F.col("sender"), F.col("recipient")
    return (
        payloads.select(
            F.least(pf, pt).alias("user_a"),
            F.greatest(pf, pt).alias("user_b"),
            (pf < pt).alias("forward"),
        )
        .groupBy("user_a", "user_b")
        .agg(F.count_if("forward").alias("a_to_b"), F.count_if(~F.col("forward")).alias("b_to_a"))
    )


def top_senders(events: DataFrame, k: int = 100) -> DataFrame:
    """Senders ranked by distinct message payloads; every sender ranked ``k`` or better.

    Columns: user_id, messages, recipients, rank.
    """
    msgs = (
        events.where((F.col("event_type") == "message") & F.col("event.message_from").isNotNull())
        .select(F.col("event.message_from").alias("user_id"), F.col("event.message_to").alias("recipient"), row_digest("event").alias("payload"))
        .distinct()
    )
    per_sender = msgs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("recipient").alias("recipients")
    )
    return rank_with_ties(per_sender, "messages", k).select("user_id", "messages", "recipients", "rank")
